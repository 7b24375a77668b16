"""The recommender's versioned tables, stored in one directory and kept in sync across exports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.plans.upkeep.merging import merge_dimension, merge_reviews
from tastegrid.plans.upkeep.refresh import extend_ids, refresh_ratings
from tastegrid.session import in_parallel, run_concurrently
from tastegrid.sources.schemas import BUSINESS, USER
from tastegrid.sources.site import Site
from tastegrid.sources.versions import VersionedTable

log = logging.getLogger(__name__)


class Store:
    """Businesses, users, reviews, ratings and id mappings, initialized from a site's tables."""

    def __init__(self, site: Site, store_dir: str) -> None:
        self._site = site
        self.model_folder = f"{store_dir}/model"
        self.businesses, self.users, self.reviews, self.ratings, self.ids = (
            VersionedTable(site.spark, f"{store_dir}/{name}")
            for name in ("businesses", "users", "reviews", "ratings", "ids")
        )

    def apply(self, export: DataFrame) -> dict[str, dict[str, int]]:
        """Merge an export into every table and return each table's row counts by outcome.

        If a run is interrupted, reapply the same export before applying the next one.
        """
        site = self._site
        ids = extend_ids(self.ids, site.users, site.businesses, export)
        # Refresh the ratings first: detecting new ids requires the pre-merge dimension tables.
        ratings = refresh_ratings(
            self.ratings,
            self.reviews.read_or(site.reviews),
            self.users.read_or(site.users),
            self.businesses.read_or(site.businesses),
            export,
            ids,
        )
        businesses, users, reviews = run_concurrently(
            site.spark,
            lambda: merge_dimension(self.businesses, site.businesses, export, BUSINESS),
            lambda: merge_dimension(self.users, site.users, export, USER),
            lambda: merge_reviews(self.reviews, site.reviews, export),
        )
        id_outcome = F.when(F.col("is_new"), "inserted").otherwise("unchanged")
        results = {
            "ids": ids.withColumn("outcome", id_outcome),
            "businesses": businesses,
            "users": users,
            "reviews": reviews,
            "ratings": ratings,
        }
        counts = dict(
            zip(results, in_parallel(site.spark, _count_outcomes, results.values()))
        )
        log.info("rows per table and outcome: %s", counts)
        return counts


def _count_outcomes(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy("outcome").count().collect())
