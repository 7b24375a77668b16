"""The command line: one command per job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastegrid.catalog import discover_queries
from tastegrid.functions.sampling import FOLDS, SEED
from tastegrid.functions.times import DATE_FORMAT, TIMESTAMP_FORMAT
from tastegrid.model import tuning
from tastegrid.model.als import MLLIB, SOLVERS, Settings, train
from tastegrid.model.factors import FactorModel
from tastegrid.plans.dataset.ratings import filter_rated_reviews, write_dataset
from tastegrid.plans.ingest.conversion import convert
from tastegrid.plans.profiling.report import write_profiles
from tastegrid.plans.profiling.users import user_profiles
from tastegrid.plans.serving.catalogue import get_latest_businesses
from tastegrid.plans.serving.requests import (
    format_responses,
    create_single_request,
    serve_requests,
)
from tastegrid.plans.training.end_to_end import EndToEndPipeline
from tastegrid.plans.training.experiments import tune
from tastegrid.plans.upkeep.store import Store
from tastegrid.session import build_session
from tastegrid.sources.lines import DEFAULT_INPUT_PARTITIONS, read_export, read_lines
from tastegrid.sources.parquet import (
    DEFAULT_FILES,
    FILE_PER_TASK,
    repartition_for_write,
    write_table,
)
from tastegrid.sources.schemas import ENTITIES
from tastegrid.sources.site import Site
from tastegrid.sources.versions import read_table

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def _convert(spark: SparkSession, args: Arguments) -> None:
    """Convert a JSON-lines file to a Parquet table."""
    declared = None
    if args.schema:
        known = ENTITIES.get(args.schema)
        declared = known.schema if known else StructType.fromDDL(args.schema)
    convert(
        read_lines(spark, args.input, args.input_partitions),
        args.output,
        declared=declared,
        id_column=args.id_column,
        dates=dict.fromkeys(args.date_column, args.date_format),
        timestamps=dict.fromkeys(args.timestamp_column, args.timestamp_format),
        drop_corrupt=args.drop_corrupt,
        files=args.files,
    )


def _dataset(spark: SparkSession, args: Arguments) -> None:
    """Join reviews, users and businesses into the ratings dataset."""
    tables = (
        read_table(spark, path) for path in (args.reviews, args.users, args.businesses)
    )
    write_dataset(*tables, args.output, args.files)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Choose settings by cross-validation, then save and test the best model."""
    ratings = filter_rated_reviews(read_table(spark, args.dataset))
    grid = tuning.settings_grid(
        args.ranks, args.iterations, args.penalties, args.seed, args.solver
    )
    tune(ratings, args.model, grid, args.folds, args.seed, args.parallel_fits).show(
        len(grid)
    )


def _fit(spark: SparkSession, args: Arguments) -> None:
    """Fit one model to all ratings of a dataset, and save it."""
    settings = Settings(
        args.rank, args.iterations, args.penalty, args.seed, solver=args.solver
    )
    model = train(filter_rated_reviews(read_table(spark, args.dataset)), settings).save(
        args.model
    )
    log.info("saved version %d in %s: %s", model.version, args.model, model.notes)


def _import_model(spark: SparkSession, args: Arguments) -> None:
    """Take over a saved MLlib ALS model, given the dataset that it was trained on."""
    model = FactorModel.from_mllib(ALSModel.load(args.mllib_model))
    model.with_text_ids(read_table(spark, args.dataset)).save(args.model)
    log.info("saved the model in %s", args.model)


def _serve_requests(
    spark: SparkSession,
    args: Arguments,
    requests: DataFrame,
    user_id: str | None = None,
) -> DataFrame:
    model = FactorModel.load(spark, args.model)
    dataset = read_table(spark, args.dataset)
    if user_id is not None:
        model = model.of_user(user_id)
        dataset = dataset.filter(dataset["user_id"] == user_id)
    return serve_requests(
        requests,
        model,
        get_latest_businesses(read_table(spark, args.businesses)),
        dataset,
        filter_first=args.filter_first,
        exclude_seen=args.exclude_seen,
    )


def _recommend(spark: SparkSession, args: Arguments) -> None:
    """Answer a table of requests (request_id, user_id, count, state)."""
    requests = read_table(spark, args.requests)
    answers = _serve_requests(spark, args, requests)
    _write_output(format_responses(requests, answers) if args.json else answers, args)


def _ask(spark: SparkSession, args: Arguments) -> None:
    """Print the JSON response to one request, reading no other user's rows."""
    request = create_single_request(spark, args.user_id, args.count, args.state)
    answers = _serve_requests(spark, args, request, args.user_id)
    response = format_responses(request, answers).first()["response"]
    print(json.dumps(json.loads(response), indent=2, ensure_ascii=False))


def _all(spark: SparkSession, args: Arguments) -> None:
    """Go from a folder of JSON-lines files to recommendations, resuming after a stop."""
    settings = Settings(solver=args.solver)
    run = EndToEndPipeline(
        read_export(spark, args.export), args.output, settings, args.files
    )
    run.recommendations(args.count).show(args.count)


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Merge a folder of JSON-lines files into stored tables that start from a data folder."""
    Store(Site(spark, args.data_dir), args.store).apply(read_export(spark, args.export))


def _profile(spark: SparkSession, args: Arguments) -> None:
    """Write the standard profiles of a folder of supplied, converted or merged tables."""
    site = Site(spark, args.tables)
    tables = site.reviews, site.users, site.businesses
    write_profiles(*tables, args.output, args.files)
    write_table(user_profiles(*tables, args.user_id), f"{args.output}/user_profiles")


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run any named job on a data folder, and show or write its result."""
    result = discover_queries()[args.name](spark, args.data_dir, **dict(args.set))
    if args.output:
        _write_output(result, args)
    else:
        result.show()


def _write_output(table: DataFrame, args: Arguments) -> None:
    _, counts = write_table(repartition_for_write(table, args.files), args.output)
    log.info("wrote %d rows to %s", counts["rows"], args.output)


def _parameter(text: str) -> tuple[str, object]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. The chosen one's function is stored as ``job``."""
    parser = argparse.ArgumentParser(
        prog="tastegrid", description="Recommender jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, *locations: str, writes: bool = False, trains: bool = False
    ) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        added.set_defaults(job=job)
        for location in locations:
            added.add_argument(location)
        added.add_argument("--log-level", default="INFO", type=str.upper)
        if writes:
            meaning = f"files per table (default {DEFAULT_FILES}); {FILE_PER_TASK} for one per task"
            added.add_argument("--files", type=int, default=DEFAULT_FILES, help=meaning)
        if trains:
            meaning = "joins is slower, but takes users and businesses with any number of ratings"
            added.add_argument("--solver", choices=SOLVERS, default=MLLIB, help=meaning)
        return added

    job = command(_convert, "input", "output", writes=True)
    job.add_argument("--input-partitions", type=int, default=DEFAULT_INPUT_PARTITIONS)
    job.add_argument(
        "--schema", help=f"declared types: DDL, or one of {', '.join(ENTITIES)}"
    )
    job.add_argument(
        "--id-column", help="add ID_COLUMN_numeric, numbering the lines from 1"
    )
    job.add_argument("--date-column", action="append", default=[])
    job.add_argument("--date-format", default=DATE_FORMAT)
    job.add_argument("--timestamp-column", action="append", default=[])
    job.add_argument("--timestamp-format", default=TIMESTAMP_FORMAT)
    job.add_argument(
        "--drop-corrupt", action="store_true", help="leave out unreadable lines"
    )

    command(_dataset, "reviews", "users", "businesses", "output", writes=True)

    job = command(_train, "dataset", "model", trains=True)
    job.add_argument("--seed", type=int, default=SEED)
    job.add_argument("--folds", type=int, default=FOLDS)
    job.add_argument("--ranks", type=int, nargs="+", default=tuning.RANKS)
    job.add_argument("--iterations", type=int, nargs="+", default=tuning.ITERATIONS)
    job.add_argument("--penalties", type=float, nargs="+", default=tuning.PENALTIES)
    job.add_argument("--parallel-fits", type=int, default=tuning.PARALLEL_FITS)

    job = command(_fit, "dataset", "model", trains=True)
    for name, kind in (
        ("rank", int),
        ("iterations", int),
        ("penalty", float),
        ("seed", int),
    ):
        job.add_argument(f"--{name}", type=kind, default=getattr(Settings, name))

    command(_import_model, "mllib_model", "dataset", "model")

    served_from = "model", "businesses", "dataset"
    recommend = command(_recommend, *served_from, "requests", "output", writes=True)
    recommend.add_argument(
        "--json", action="store_true", help="one JSON response per request"
    )
    ask = command(_ask, *served_from, "user_id")
    ask.add_argument("--count", type=int, default=5)
    ask.add_argument("--state")
    for job in recommend, ask:
        job.add_argument(
            "--filter-first", action="store_true", help="rank within the state"
        )
        job.add_argument(
            "--exclude-seen", action="store_true", help="skip reviewed businesses"
        )

    job = command(_all, "export", "output", writes=True, trains=True)
    job.add_argument("--count", type=int, default=5)
    command(_deliver, "data_dir", "export", "store")
    job = command(_profile, "tables", "output", writes=True)
    job.add_argument("--user-id", help="describe only this user")

    queries = discover_queries()
    job = command(_query, writes=True)
    job.formatter_class = argparse.RawDescriptionHelpFormatter
    job.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    job.add_argument("name", choices=queries, metavar="name")
    job.add_argument("data_dir")
    job.add_argument(
        "output", nargs="?", metavar="result", help="where to write the result"
    )
    job.add_argument(
        "--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(message)s")
    logging.getLogger("tastegrid").setLevel(args.log_level)
    args.job(build_session(f"tastegrid{args.job.__name__}"), args)
