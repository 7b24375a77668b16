"""Write the standard profiles of converted or merged tables concurrently."""

from pyspark.sql import DataFrame

from tastegrid.plans.dataset.ratings import write_dataset
from tastegrid.plans.profiling.places import build_state_bubbles
from tastegrid.plans.profiling.ratings import count_stars
from tastegrid.plans.profiling.users import get_top_reviewers
from tastegrid.session import run_concurrently
from tastegrid.sources.parquet import DEFAULT_FILES, write_table

TOP_REVIEWERS = 10


def write_profiles(
    reviews: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    output_dir: str,
    files: int = DEFAULT_FILES,
) -> None:
    """Write the ``dataset``, ``star_histogram``, ``state_map`` and ``top_reviewers`` tables."""

    def write_dataset_and_histogram() -> None:
        dataset = write_dataset(
            reviews, users, businesses, f"{output_dir}/dataset", files
        )
        write_table(count_stars(dataset), f"{output_dir}/star_histogram")

    run_concurrently(
        reviews.sparkSession,
        write_dataset_and_histogram,
        lambda: write_table(build_state_bubbles(businesses), f"{output_dir}/state_map"),
        lambda: write_table(
            get_top_reviewers(reviews, TOP_REVIEWERS), f"{output_dir}/top_reviewers"
        ),
    )
