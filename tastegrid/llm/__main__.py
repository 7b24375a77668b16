"""Run a corpus job on a data directory: ``python -m tastegrid.llm JOB DATA_FOLDER [RESULT]``."""

import argparse
from collections.abc import Sequence

from tastegrid.llm.queries import JOBS
from tastegrid.session import build_session
from tastegrid.sources.parquet import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Show the result of the named job, or write it as Parquet."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m tastegrid.llm",
        epilog="\n".join(
            f"{name}\n  {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument("result", nargs="?", help="where to write the result")
    args = parser.parse_args(argv)

    result = jobs[args.job](build_session(args.job), args.data_dir)
    if args.result:
        write_table(result, args.result)
    else:
        result.show()


if __name__ == "__main__":
    main()
