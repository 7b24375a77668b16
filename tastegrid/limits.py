"""Size limits for individual tasks and broadcasts.

Limits control how work is partitioned. They never change the algorithm or cause rows to be dropped.
Each can be overridden in the session config as ``spark.tastegrid.<name>``.
"""

from enum import Enum

from pyspark.sql import SparkSession


class Limit(Enum):
    """A session config key and its default value."""

    # One in this many rows is sampled to detect hot keys.
    ROWS_PER_SAMPLE = "rowsPerSample", 100
    # Maximum size of a search candidate set that is broadcast.
    SEARCH_BROADCAST_BYTES = "searchBroadcastBytes", 64 << 20
    # Candidates, and queries, per task when the candidate set is too large to broadcast.
    SEARCH_TILE_ROWS = "searchTileRows", 100_000
    # Maximum total hits requested by the queries in one such task.
    SEARCH_TILE_HITS = "searchTileHits", 500_000
    # Vectors per cell when partitioning a large candidate set for nearest-neighbour search.
    NEIGHBOUR_CELL_ROWS = "neighbourCellRows", 10_000
    # Ratings per MLlib ALS block. The random initialization depends on the block layout.
    BLOCK_RATINGS = "blockRatings", 5_000_000
    # Remaining edge count at which a contracted graph is finished in a single task.
    FINAL_LINKS = "finalLinks", 100_000
    # Items per row of a member's basket when counting co-occurrences.
    BASKET_ITEMS = "basketItems", 2_000
    # Basket entries sorted together for one item when counting co-occurrences.
    OVERLAP_ENTRIES = "overlapEntries", 250_000
    # Average basket entries per task, across all of its items.
    OVERLAP_TASK_ENTRIES = "overlapTaskEntries", 5_000_000
    # Maximum 64-bit words in the Bloom filter that finds stored rows an incoming batch may affect.
    SIEVE_WORDS = "sieveWords", 1 << 23
    # Changed rows kept in a delta layer before the stored table is fully rewritten.
    LAYER_ROWS = "layerRows", 1_000_000
    # Input size below which a table may have too few splits to use all cores.
    SMALL_INPUT_BYTES = "smallInputBytes", 256 << 20
    # Number of distinct JSON fields at which a conversion fails.
    SCHEMA_FIELDS = "schemaFields", 10_000
    # Input bytes per streaming micro-batch.
    BATCH_BYTES = "batchBytes", 32 << 30

    def __init__(self, setting: str, default: int) -> None:
        self.setting = f"spark.tastegrid.{setting}"
        self.default = default

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured in this session, falling back to the default."""
        limit = int(spark.conf.get(self.setting, str(self.default)))
        if limit < 1:
            raise ValueError(f"{self.setting} must be positive, not {limit}")
        return limit
