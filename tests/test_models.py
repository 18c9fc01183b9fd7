"""Tests that the models beat naive baselines on held-out data without data leakage."""

import math
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, mode

from ledgerloom.books import LedgerDataset
from ledgerloom.functions.labels import is_dated_in_statement
from ledgerloom.models import queries
from ledgerloom.models.categories import suggest_categories
from ledgerloom.models.forecasting import seasonal_forecast
from ledgerloom.schemas import PROFIT_AND_LOSS
from tests.support.compare import collect_sorted_rows
from tests.support.tables import AS_OF, line, write_input_tables
from tests.support.worked_example import WORKED_EXAMPLE

NEW_YEAR = date(2025, 1, 1)


def write_example_with_lines(directory, lines: list[dict]) -> str:
    return write_input_tables(directory, **{**WORKED_EXAMPLE, "journal_lines": lines})


class TestSeasonalForecast:
    @pytest.mark.parametrize(
        "scale, limit", [("sf0.001", 1.25), ("sf0.01", 1.25), ("sf0.1", 1)]
    )
    def test_error_relative_to_seasonal_naive_baseline(
        self, spark, data_root, scale, limit
    ):
        forecast_df = queries.seasonal_forecast(spark, str(data_root / scale), AS_OF)
        holdout_df = forecast_df.filter("month(month) <= 6")
        relative_error_df = holdout_df.selectExpr(
            "sum(abs(predicted - actual)) / sum(abs(last_year - actual))"
        )
        assert relative_error_df.first()[0] < limit

    def test_recovers_trend_and_seasonality(self, spark, tmp_path):
        lines = [
            line(
                year * 100 + month,
                "70",
                -month * 1.5 ** (year - 2023),
                f"{year}-{month:02d}-10",
            )
            for year in (2023, 2024)
            for month in range(1, 13)
        ]
        forecast_df = queries.seasonal_forecast(
            spark, write_example_with_lines(tmp_path, lines * 2000), AS_OF
        )
        for row in forecast_df.collect():
            assert (row.actual, row.last_year) == (0, 3000 * row.month.month)
            assert row.predicted == pytest.approx(4500 * row.month.month, rel=0.01)
        assert forecast_df.count() == 12

    @pytest.mark.parametrize("growth", [3, 0.25])
    def test_preserves_steep_trend_for_high_volume_history(
        self, spark, tmp_path, growth
    ):
        lines = [
            line(
                year * 100 + month,
                "70",
                -16 * growth ** (year - 2022),
                f"{year}-{month:02d}-10",
            )
            for year in (2022, 2023, 2024)
            for month in range(1, 13)
        ]
        data_dir = write_example_with_lines(tmp_path, lines * 2000)
        predictions = collect_sorted_rows(
            queries.seasonal_forecast(spark, data_dir, AS_OF), "predicted"
        )
        assert predictions == [(pytest.approx(32_000 * growth**3, rel=0.02),)] * 12

    def test_predicts_zero_when_historical_amounts_are_null(self, spark, tmp_path):
        data_dir = write_example_with_lines(
            tmp_path, [line(1, "70", None), line(2, "60", 1, "2025-01-01")]
        )
        forecast_df = queries.seasonal_forecast(spark, data_dir, AS_OF)
        assert (
            collect_sorted_rows(forecast_df, "category", "predicted")
            == [("Ventes", 0)] * 12
        )


class TestCategorySuggestions:
    @pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
    def test_outperforms_majority_class_baseline(self, spark, data_root, scale):
        dataset = LedgerDataset(spark, str(data_root / scale))
        training_df = dataset.actuals.distinct().filter(
            "category != '' AND year(date) < 2025"
        )
        majority_class = training_df.agg(mode("category")).first()[0]
        suggestions_df = queries.category_suggestions(spark, dataset.data_dir, AS_OF)
        labelled_df = suggestions_df.filter("known_category != ''")
        error_count = labelled_df.filter("suggested_category != known_category").count()
        assert (
            error_count
            <= labelled_df.filter(col("known_category") != majority_class).count() / 2
        )

    def test_handles_single_training_row(self, spark, tmp_path):
        data_dir = write_example_with_lines(
            tmp_path, [line(1, "70", None), line(2, None, None)]
        )
        suggestions_df = queries.category_suggestions(spark, data_dir, AS_OF)
        assert collect_sorted_rows(suggestions_df) == [(2, "", "Ventes", 1)]


class TestSeasonClusters:
    def test_matches_python_reference_profiles(self, spark, sample_dir, store):
        lines_df = LedgerDataset(spark, sample_dir).actuals.filter(
            is_dated_in_statement(PROFIT_AND_LOSS)
        )
        monthly_totals = defaultdict(lambda: np.zeros(12))
        line_counts = defaultdict(int)
        for account_id, day, balance in collect_sorted_rows(
            lines_df, "account_id", "date", "balance"
        ):
            if account_id is not None and balance:
                monthly_totals[account_id][day.month - 1] += float(abs(balance))
                line_counts[account_id] += 1
        profiles = {
            key: totals / totals.sum()
            for key, totals in monthly_totals.items()
            if line_counts[key] >= 24
        }

        assignments = queries.account_season_clusters(
            spark, sample_dir, str(store.root)
        ).collect()
        centroids = dict(
            collect_sorted_rows(store.read("season_curves"), "cluster_id", "curve")
        )
        assert sorted(row.account_id for row in assignments) == sorted(profiles)
        assert set(centroids) == {0, 1, 2, 3}
        for cluster_id, centroid in centroids.items():
            members = [
                profiles[row.account_id]
                for row in assignments
                if row.cluster_id == cluster_id
            ]
            assert centroid == pytest.approx(np.mean(members, axis=0))
        for row in assignments:
            profile = profiles[row.account_id]
            assert row.line_count == line_counts[row.account_id]
            assert row.peak_month == profile.argmax() + 1
            assert row.distance == pytest.approx(
                np.linalg.norm(profile - centroids[row.cluster_id])
            )
        total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(
            profiles
        )
        assert (
            sum(row.distance**2 for row in assignments) <= 0.75 * total_sum_of_squares
        )

    @pytest.mark.parametrize("peaks", [[3, 3], [3, 3, 4], [1, 2, 3, 4, 4]])
    def test_small_input_gets_one_cluster_per_distinct_profile(
        self, spark, tmp_path, peaks
    ):
        lines = [
            line(
                account_id * 10 + month,
                "70",
                5,
                f"2024-0{month}-01",
                account_id=account_id,
            )
            for account_id, peak in enumerate(peaks)
            for month in (7, peak)
        ]
        assignments = collect_sorted_rows(
            queries.account_season_clusters(
                spark, write_example_with_lines(tmp_path, lines * 12)
            )
        )
        _, line_counts, peak_months, cluster_ids, distances = zip(*assignments)
        assert (set(line_counts), list(peak_months), set(distances)) == (
            {24},
            peaks,
            {0},
        )
        assert len(set(cluster_ids)) == len(set(peaks))


class TestUnusualEntries:
    def test_injected_anomalies_rank_first_with_expected_reasons(self, spark, tmp_path):
        def make_entry(move_id, code="606", amount=50, name="Facture 12", hour=10):
            common_fields = {
                "move_id": move_id,
                "name": name,
                "write_date": datetime(2024, 1, 16, hour),
            }
            sides = [(2 * move_id, code, amount), (2 * move_id + 1, "512", -amount)]
            return [line(*side, **common_fields) for side in sides]

        anomalies = [
            make_entry(1, code="164"),
            make_entry(2, amount=900_000),
            make_entry(3, name="Cadeau"),
            make_entry(4, hour=3),
        ]
        entries = [make_entry(move_id) for move_id in range(10, 300)] + anomalies
        data_dir = write_example_with_lines(
            tmp_path, [row for lines in entries for row in lines]
        )
        top_df = queries.unusual_entries(spark, data_dir).filter("place <= 4")
        assert collect_sorted_rows(top_df, "move_id", "main_reason") == [
            (1, "accounts"),
            (2, "amount"),
            (3, "wording"),
            (4, "timing"),
        ]


@pytest.mark.parametrize(
    "query",
    [
        queries.seasonal_forecast,
        queries.category_suggestions,
        queries.account_season_clusters,
        queries.unusual_entries,
    ],
)
def test_empty_journal_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
