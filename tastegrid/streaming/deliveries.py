"""Streaming ingestion of export lines into the six entity tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.json_values import is_blank, parse_record
from tastegrid.session import in_parallel
from tastegrid.sources.lines import typed_fields, with_variants
from tastegrid.sources.schemas import ENTITIES
from tastegrid.sources.sizes import repartition_if_small
from tastegrid.streaming.feed import Feed
from tastegrid.streaming.sinks import AppendTable

QUARANTINE = "quarantine"


def _parse_by_entity(export_df: DataFrame) -> DataFrame:
    """Parse each line once, into a struct column named after its target table."""
    line = F.col("line")
    parsed_columns = {}
    typed_columns = {}
    for entity in ENTITIES.values():
        parsed = parse_record(line, with_variants(entity.schema, [entity.key]))
        parsed_columns[entity.table] = F.when(F.col("entity") == entity.name, parsed)
        fields = typed_fields(F.col(entity.table), entity.schema, [entity.key])
        typed_columns[entity.table] = F.when(
            F.col(entity.table).isNotNull(), F.struct("line_id", *fields)
        )
    is_routed = F.coalesce(
        *(F.col(table)["line_id"] for table in typed_columns)
    ).isNotNull()
    corrupt_record = F.when(~is_routed, F.struct("line_id", "entity", "line")).alias(
        QUARANTINE
    )
    lines_df = repartition_if_small(export_df.filter(~is_blank(line)), "line_id")
    return (
        lines_df.withColumns(parsed_columns)
        .withColumns(typed_columns)
        .select(*typed_columns, corrupt_record)
    )


def ingest_continuously(export_feed: Feed, output_dir: str) -> dict[str, AppendTable]:
    """Append each entity's records to its table, using its declared schema plus ``line_id``.

    Returns:
        The tables keyed by name. ``QUARANTINE`` holds the raw corrupt lines.
    """
    spark = export_feed.rows.sparkSession
    tables = {
        field.name: AppendTable(spark, f"{output_dir}/{field.name}", field.dataType)
        for field in _parse_by_entity(export_feed.rows).schema
    }

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed_df = _parse_by_entity(batch_df).persist()

        def write_table(name: str) -> None:
            tables[name].write(
                routed_df.filter(F.col(name).isNotNull()).select(f"{name}.*"), batch_id
            )

        first_table, *other_tables = tables
        try:
            # Populate the cache with one write; concurrent writes would each parse uncached rows.
            write_table(first_table)
            in_parallel(spark, write_table, other_tables)
        finally:
            routed_df.unpersist()

    export_feed.run(export_feed.rows, append_batch, output_dir)
    return tables
