"""Predefined model runs on the ledger dataset in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import LedgerDataset
from ledgerloom.models import anomalies, categories, forecasting, seasons
from ledgerloom.storage.store import TableStore


def account_trend(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Fit a linear trend to each profit-and-loss account's monthly actuals."""
    return forecasting.fit_account_trend(LedgerDataset(spark, data_dir).actuals, as_of)


def seasonal_forecast(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast each category's monthly result for the year of `as_of`, using only earlier years."""
    year = (as_of or date.today()).year
    return forecasting.seasonal_forecast(LedgerDataset(spark, data_dir).actuals, year)


def category_suggestions(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Suggest categories for unmapped and new lines, training on the years before `as_of`."""
    year_start = (as_of or date.today()).replace(month=1, day=1)
    return categories.suggest_categories(
        LedgerDataset(spark, data_dir).actuals, trained_before=year_start
    )


def account_season_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster profit-and-loss accounts by seasonal profile, and store each cluster's curve."""
    clusters = seasons.cluster_seasonal_profiles(LedgerDataset(spark, data_dir).actuals)
    TableStore(spark, target).replace("season_curves", clusters.curves)
    return clusters.accounts


def unusual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entries by an anomaly score based on their accounts, amount, wording and timing."""
    return anomalies.rank_entries(LedgerDataset(spark, data_dir).actuals)
