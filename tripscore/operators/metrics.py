"""Regression quality over complete (actual, predicted) pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson_expr(actual: str, predicted: str) -> Column:
    """Sample covariance over the product of sample standard deviations.

    NULL below two pairs or when either side is constant; never an error.
    """
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    denom = F.stddev_samp(a) * F.stddev_samp(p)
    return F.when((F.count(F.lit(1)) >= 2) & (denom > 0), F.covar_samp(a, p) / denom)


def rmse_expr(actual: str, predicted: str) -> Column:
    """Square root of the mean squared difference; NULL without rows."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    return F.sqrt(F.avg((a - p) * (a - p)))


def complete_pairs(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Rows where both the actual and the predicted value are present."""
    return df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())


def pearson_correlation(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: n_pairs and Pearson r over complete pairs."""
    pairs = complete_pairs(df, actual, predicted)
    return pairs.agg(F.count(F.lit(1)).cast("long").alias("n_pairs"),
                     pearson_expr(actual, predicted).alias("pearson_r"))


def rmse(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: n_pairs and RMSE over complete pairs."""
    pairs = complete_pairs(df, actual, predicted)
    return pairs.agg(F.count(F.lit(1)).cast("long").alias("n_pairs"),
                     rmse_expr(actual, predicted).alias("rmse"))


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: n_pairs, pearson_r, rmse over complete pairs."""
    pairs = complete_pairs(df, actual, predicted)
    return pairs.agg(F.count(F.lit(1)).cast("long").alias("n_pairs"),
                     pearson_expr(actual, predicted).alias("pearson_r"),
                     rmse_expr(actual, predicted).alias("rmse"))


def metrics_by_split(df: DataFrame, actual: str, predicted: str, run_id: str,
                     splits: tuple[str, ...] = ("train", "valid", "test")) -> DataFrame:
    """Rows (run_id, split, metric, value) per split and for all rows together.

    Metrics: n_pairs, pearson_r, rmse.  Splits without pairs still get rows
    (n_pairs 0, the others NULL).
    """
    pairs = complete_pairs(df, actual, predicted)
    per_split = pairs.groupBy("split").agg(
        F.count(F.lit(1)).cast("double").alias("n_pairs"),
        pearson_expr(actual, predicted).alias("pearson_r"),
        rmse_expr(actual, predicted).alias("rmse"))
    overall = pairs.agg(
        F.count(F.lit(1)).cast("double").alias("n_pairs"),
        pearson_expr(actual, predicted).alias("pearson_r"),
        rmse_expr(actual, predicted).alias("rmse")).withColumn("split", F.lit("all"))
    spark = df.sparkSession
    names = spark.createDataFrame([(s,) for s in (*splits, "all")], "split STRING")
    wide = names.join(per_split.unionByName(overall), on="split", how="left")
    metric_rows = F.array(
        F.struct(F.lit("n_pairs").alias("metric"), F.coalesce(F.col("n_pairs"), F.lit(0.0)).alias("value")),
        F.struct(F.lit("pearson_r").alias("metric"), F.col("pearson_r").alias("value")),
        F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
    )
    return wide.select(F.lit(run_id).alias("run_id"), "split", F.inline(metric_rows)) \
               .select("run_id", "split", "metric", F.col("value").cast("double"))
