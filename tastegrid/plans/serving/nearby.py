"""Recommendations near each user's most recently reviewed business (the anchor).

Locations are bucketed into grid cells a few search radii wide. Each business is replicated to
every cell that its radius overlaps, so only the user's own cell needs to be searched.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions import geo
from tastegrid.functions.times import parse_timestamp
from tastegrid.model.factors import FactorModel
from tastegrid.operators.block_scoring import Scoring
from tastegrid.operators.skew_join import skew_join
from tastegrid.operators.vector_search import VectorSearch
from tastegrid.plans.serving.catalogue import recommendation_columns, get_candidates

_RADII_PER_CELL = 4


def _get_anchor_businesses(
    reviews: DataFrame, business_locations: DataFrame
) -> DataFrame:
    """Return each user's most recently reviewed business that has a location.

    Reviews with invalid dates are ignored. Ties are broken by the smallest business id.
    """
    review_time = parse_timestamp(F.col("date")).alias("time")
    dated_reviews = reviews.select("user_id", "business_id", review_time).dropna()
    recency_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("time"), "business_id")
    )
    return (
        skew_join(dated_reviews, business_locations, "business_id", sample_from=reviews)
        .withColumn("age", recency_rank)
        .filter(F.col("age") == 1)
        .select("user_id", "business_id", "latitude", "longitude")
        .toDF("user_id", "anchor_id", "anchor_lat", "anchor_lon")
    )


def recommend_within_radius(
    model: FactorModel,
    businesses: DataFrame,
    reviews: DataFrame,
    radius_km: float,
    count: int,
) -> DataFrame:
    """Return each user's top businesses within ``radius_km`` of their anchor, excluding it."""
    if not 0 < radius_km < geo.EARTH_RADIUS_KM:
        raise ValueError(
            f"the radius must lie between 0 and the Earth's, not {radius_km} km"
        )
    cell_km = _RADII_PER_CELL * radius_km
    business_coords = F.col("latitude"), F.col("longitude")
    anchor_coords = F.col("anchor_lat"), F.col("anchor_lon")
    business_locations = businesses.select("business_id", *business_coords).filter(
        geo.has_valid_coordinates(*business_coords)
    )

    users = (
        model.user_vectors.join(
            _get_anchor_businesses(reviews, business_locations), "user_id"
        )
        .withColumn("place", geo.to_unit_sphere(*anchor_coords))
        .withColumn("pool", geo.grid_cell_id(F.col("place"), cell_km))
    )
    candidates = (
        get_candidates(model, business_locations, "latitude", "longitude")
        .withColumn("place", geo.to_unit_sphere(*business_coords))
        .withColumn(
            "pool", F.explode(geo.nearby_cell_ids(F.col("place"), radius_km, cell_km))
        )
    )
    scoring = Scoring(max_angle=radius_km / geo.EARTH_RADIUS_KM)
    search = VectorSearch(candidates, "business_id", scoring)
    hits = search.top(users, "user_id", count, exclude=F.col("anchor_id"))
    hits = hits.withColumn(
        "distance_km", geo.distance_km(*anchor_coords, *business_coords)
    )
    return hits.select("user_id", "anchor_id", *recommendation_columns("distance_km"))
