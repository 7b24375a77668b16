"""Error metrics for predicted ratings, and baseline predictors for comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.sampling import held_out
from tastegrid.functions.times import day_of
from tastegrid.model.errors import rmse

# Maps each baseline mean predictor to its grouping column.
MEAN_PREDICTORS = {
    "global_mean": None,
    "user_mean": "user_id",
    "business_mean": "business_id",
}


def compute_overall_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the rating count, ``prediction`` count, coverage and RMSE."""
    n_scored = F.count("prediction")
    return predictions.agg(
        F.count("*").alias("n_ratings"),
        n_scored.alias("n_scored"),
        F.try_divide(n_scored, F.count("*")).alias("coverage"),
        rmse(F.col("prediction")).alias("rmse"),
    )


def _activity_bucket(n_ratings: Column) -> Column:
    return F.when(n_ratings < 5, "1-4").when(n_ratings < 20, "5-19").otherwise("20+")


def compute_error_by_segment(predictions: DataFrame) -> DataFrame:
    """Compute RMSE and MAE by business ``state``, review year and user rating count.

    Errors are pre-aggregated by user, state and year. Even the most active user then has few
    rows, so a window function can compute their activity level without a join.
    """
    error = F.col("prediction") - F.col("stars")
    year = F.when(day_of(F.col("date")).isNotNull(), F.substring("date", 1, 4))
    error_sums = predictions.groupBy("user_id", "state", year.alias("year")).agg(
        F.count("*").alias("n_ratings"),
        F.count(error).alias("n_scored"),
        F.sum(error * error).alias("squared"),
        F.sum(F.abs(error)).alias("absolute"),
    )
    activity = _activity_bucket(F.sum("n_ratings").over(Window.partitionBy("user_id")))
    metric_columns = ["n_ratings", "n_scored", "squared", "absolute"]
    n_scored = F.sum("n_scored")
    return (
        error_sums.withColumn("activity", activity)
        .unpivot(metric_columns, ["state", "year", "activity"], "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            n_scored.alias("n_scored"),
            F.sqrt(F.try_divide(F.sum("squared"), n_scored)).alias("rmse"),
            F.try_divide(F.sum("absolute"), n_scored).alias("mae"),
        )
    )


def evaluate_mean_predictors(ratings: DataFrame) -> DataFrame:
    """Compute each mean predictor's RMSE on the fixed test set, in one pass without a join.

    A group's mean squared error is the variance of its test ratings plus the squared difference
    between its test mean and training mean.
    """
    stars = F.col("stars")
    is_test = F.col("tested")
    predictor = F.col("predictor")
    groups = [
        F.struct(
            F.lit(name).alias("predictor"),
            (F.col(key) if key else F.lit("")).alias("id"),
        )
        for name, key in MEAN_PREDICTORS.items()
    ]
    test_stars = F.when(is_test, stars)
    bias = F.avg(test_stars) - F.avg(F.when(~is_test, stars))
    group_errors = (
        ratings.withColumn("tested", held_out(F.col("review_id")))
        .select(stars, is_test, F.inline(F.array(*groups)))
        .groupBy(predictor, "id")
        .agg(
            F.count(test_stars).alias("n"),
            (F.var_pop(test_stars) + bias * bias).alias("mse"),
        )
    )

    def summarize(name: str) -> Column:
        n_test = F.when(predictor == name, F.col("n"))
        n_scored = F.sum(F.when(F.col("mse").isNotNull(), n_test))
        return F.struct(
            F.lit(name).alias("predictor"),
            F.zeroifnull(F.sum(n_test)).alias("test_rows"),
            F.zeroifnull(n_scored).alias("scored_rows"),
            F.sqrt(F.try_divide(F.sum(n_test * F.col("mse")), n_scored)).alias("rmse"),
        )

    summaries = group_errors.agg(
        F.array(*map(summarize, MEAN_PREDICTORS)).alias("summaries")
    )
    return summaries.select(F.inline("summaries"))
