from pyspark import SparkContext

from tastegrid.catalog import get_reference_sql
from tastegrid.plans.serving.queries import explain_recommendations
from tests.support import assert_matches_sql


def test_search_broadcasts_only_scoring_columns(spark, odd, monkeypatch):
    broadcast_tables = []
    broadcast = SparkContext.broadcast
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda self, value: broadcast_tables.append(value) or broadcast(self, value),
    )
    assert_matches_sql(
        explain_recommendations(spark, odd),
        get_reference_sql(explain_recommendations),
        odd,
    )
    assert [table.column_names for table in broadcast_tables] == [
        ["business_id", "features", "pool"]
    ]
