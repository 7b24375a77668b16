"""Baseline bias model: rating = global mean + user bias + business bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.model.matrix import RatingMatrix
from tastegrid.sources.scratch import materialize

# Maximum steps chained into one job; beyond this, query planning costs more than execution.
_STEPS_PER_JOB = 4


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_ratings`` and ``bias`` per user and per business, by alternating damped means.

    Each iteration updates the business biases, then the user biases. ``damping`` acts as that many
    extra zero-bias ratings, shrinking biases estimated from few ratings toward zero.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    with RatingMatrix(ratings) as matrix:
        global_mean = matrix.cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
        residual_sum = F.sum(
            F.col("total") - F.col("n") * (F.col("bias") + global_mean)
        )
        bias = residual_sum / (F.sum("n") + damping)

        steps = ["business_id", "user_id"] * iterations
        cells, biases = matrix.cells.withColumn("bias", F.lit(0.0)), {}
        for step, key in enumerate(steps, start=1):
            biases[key] = cells.groupBy(key).agg(
                F.sum("n").alias("n_ratings"), bias.alias("bias")
            )
            remaining_steps = len(steps) - step
            if remaining_steps == 0 or remaining_steps % _STEPS_PER_JOB == 1:
                biases[key] = materialize(biases[key], "biases")
            cells = matrix.cells_with(biases[key].select(key, "bias"), key)
    return biases["user_id"], biases["business_id"]
