"""Cluster profit-and-loss accounts into a few representative monthly phasing curves."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ledgerloom.functions.labels import is_dated_in_statement
from ledgerloom.operators.lookup import lookup
from ledgerloom.schemas import PROFIT_AND_LOSS
from ledgerloom.storage.scratch import materialize


class SeasonClusters(NamedTuple):
    """Each account's cluster and centroid distance, and each centroid (a `curve` of 12 shares)."""

    accounts: DataFrame
    curves: DataFrame


def build_seasonal_profiles(actuals: DataFrame, min_lines: int = 24) -> DataFrame:
    """Compute monthly shares of the gross amount for accounts with at least `min_lines` lines."""
    monthly_sums_sql = ", ".join(
        f"sum(if(month_no = {month}, size, 0))" for month in range(1, 13)
    )
    return (
        actuals.filter(is_dated_in_statement(PROFIT_AND_LOSS))
        .filter("account_id IS NOT NULL AND balance != 0")
        .selectExpr("account_id", "month(date) AS month_no", "abs(balance) AS size")
        .groupBy("account_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("size").alias("all_year"),
            expr(f"array({monthly_sums_sql})").alias("sizes"),
        )
        .filter(col("line_count") >= min_lines)
        .selectExpr(
            "account_id",
            "line_count",
            "int(array_position(sizes, array_max(sizes))) AS peak_month",
            "transform(sizes, size -> double(size) / double(all_year)) AS profile",
        )
    )


def cluster_seasonal_profiles(
    actuals: DataFrame, max_clusters: int = 4, seed: int = 0
) -> SeasonClusters:
    """Cluster the accounts' seasonal profiles with k-means."""
    assigned = _assign_clusters(
        materialize(build_seasonal_profiles(actuals)), max_clusters, seed
    )
    means_sql = ", ".join(f"avg(profile[{index}])" for index in range(12))
    curves = materialize(
        assigned.groupBy("cluster_id").agg(
            count("*").alias("account_count"),
            expr(f"array({means_sql})").alias("curve"),
        )
    )
    squared_diffs_sql = "zip_with(profile, curve, (own, usual) -> pow(own - usual, 2))"
    accounts = lookup(assigned, curves, "cluster_id").selectExpr(
        "account_id",
        "line_count",
        "peak_month",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (so_far, square) -> so_far + square)) AS distance",
    )
    return SeasonClusters(accounts, curves)


def _assign_clusters(profiles: DataFrame, max_clusters: int, seed: int) -> DataFrame:
    # Spark's k-means fails unless initialisation finds k distinct centres, so cap k at the number
    # of distinct profiles and allow one initialisation step per centre.
    k = profiles.select("profile").distinct().limit(max_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    model = KMeans(k=k, initSteps=k, seed=seed, predictionCol="cluster_id").fit(
        features_df
    )
    return model.transform(features_df)
