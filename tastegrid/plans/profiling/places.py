"""Geographic statistics of businesses, for bubble maps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.numbering import number_rows

# Fallback for groups with a zero-area bounding box, so that their bubbles stay visible.
POINT_AREA = 0.1
# The rank error of an approximate median of m values is at most m / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 20_000

_AXES = {"lat": "latitude", "lon": "longitude"}
_STAT_COLUMNS = [
    f"{stat}_{axis}" for axis in _AXES for stat in ("min", "max", "avg", "median")
]


def _coordinate_aggregates() -> list[Column]:
    aggregates = [F.count("latitude").alias("n")]
    for axis, column in _AXES.items():
        aggregates += [
            F.min(column).alias(f"min_{axis}"),
            F.max(column).alias(f"max_{axis}"),
            F.avg(column).alias(f"avg_{axis}"),
        ]
    return aggregates


def _compute_exact_medians(businesses: DataFrame) -> DataFrame:
    """Select the lower median per ``group`` and axis by row number, without collecting values."""
    values = businesses.unpivot("group", list(_AXES.values()), "axis", "value")
    ranked = number_rows(
        values.dropna(subset="value"), ["group", "axis", "value"], "place"
    )
    median_rank = F.min("place") + F.ceil(F.count("*") / 2) - 1
    median_ranks = ranked.groupBy("group", "axis").agg(median_rank.alias("place"))
    medians = [
        F.max(F.when(F.col("axis") == column, F.col("value"))).alias(f"median_{axis}")
        for axis, column in _AXES.items()
    ]
    return ranked.join(median_ranks, "place", "semi").groupBy("group").agg(*medians)


def build_geo_profile(
    businesses: DataFrame, group_cols: Sequence[str], exact: bool = False
) -> DataFrame:
    """Compute the min, max, mean and median coordinates per group, plus ``n`` and ``area``.

    ``n`` counts non-null latitudes, and ``area`` is the bounding box area in square degrees. Null
    keys form their own group. Medians are approximated in the same pass unless ``exact`` is set.
    """
    grouped = businesses.withColumn("group", F.struct(*group_cols))
    if exact:
        profile = grouped.groupBy("group").agg(*_coordinate_aggregates())
        profile = profile.join(_compute_exact_medians(grouped), "group", "left")
    else:
        medians = [
            F.percentile_approx(column, 0.5, MEDIAN_ACCURACY).alias(f"median_{axis}")
            for axis, column in _AXES.items()
        ]
        profile = grouped.groupBy("group").agg(*_coordinate_aggregates(), *medians)
    bbox_area = (F.col("max_lat") - F.col("min_lat")) * (
        F.col("max_lon") - F.col("min_lon")
    )
    area = F.when(bbox_area == 0, POINT_AREA).otherwise(bbox_area)
    return profile.select("group.*", "n", *_STAT_COLUMNS, area.alias("area"))


def build_state_bubbles(businesses: DataFrame) -> DataFrame:
    """Build the geographic profile of each state, with a ``label`` for its map bubble."""
    label = F.format_string("%d businesses", "n")
    return build_geo_profile(businesses, ["state"]).withColumn("label", label)
