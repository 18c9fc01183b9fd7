"""Tests that physical plans and partitioning scale to large, skewed datasets."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, spark_partition_id

from ledgerloom.books import LedgerDataset
from ledgerloom.catalog import get_all_queries
from ledgerloom.controls.accruals import pair_reversals
from ledgerloom.ledger.statements import statement_lines
from ledgerloom.mapping.labelling import label_by_prefix
from ledgerloom.operators import lookup as lookups
from ledgerloom.operators.lookup import lookup
from ledgerloom.reports.accounts import running_balance
from ledgerloom.reports.settlement import match_payments
from ledgerloom.schemas import BALANCE_SHEET
from ledgerloom.storage.paths import SharedPath
from ledgerloom.storage.scratch import scratch_scope, materialize

QUERIES = get_all_queries()
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def session_with(spark):
    def create_session(conf: dict[str, str]):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return session

    return create_session


def test_labelling_does_not_shuffle_journal(spark, sample_dir, capsys):
    plan = get_executed_plan(
        LedgerDataset(spark, sample_dir).actuals.select("category", "balance"), capsys
    )
    assert plan.count("BroadcastHashJoin") == 4
    assert plan.count("ReusedExchange") == 3
    assert plan.count("Exchange hashpartitioning") == plan.count(
        "hashpartitioning(account_number"
    )
    assert "ReadSchema: struct<account_code:string,balance:decimal(18,4)>" in plan
    assert "Python" not in plan


def test_statement_filter_is_pushed_down_to_ledger_scan(
    spark, worked_dir, store, capsys
):
    stored_df = store.replace("ledger", LedgerDataset(spark, worked_dir).ledger())
    plan = get_executed_plan(statement_lines(stored_df, BALANCE_SHEET), capsys)
    assert "EqualTo(statement,Bilan)" in plan


@pytest.mark.parametrize("label_length, broadcast", [(1, True), (1000, False)])
def test_broadcast_decision_uses_uncompressed_size(
    session_with, monkeypatch, capsys, label_length, broadcast
):
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT", 1_000_000)
    session = session_with(NO_BROADCAST)
    lookup_df = session.range(10_000).withColumn("label", lit("x" * label_length))
    plan = get_executed_plan(lookup(session.range(5), lookup_df, "id"), capsys)
    assert ("Broadcast" in plan) == broadcast


def test_highly_compressed_large_table_is_not_broadcast(spark, capsys):
    lookup_df = materialize(
        spark.range(0, 3600, 1, 1).selectExpr("id", "repeat('x', 100000) AS name")
    )
    assert "Broadcast" not in get_executed_plan(
        lookup(spark.range(5), lookup_df, "id", "left"), capsys
    )


def test_mapping_shuffle_join_distributes_skewed_account_code(
    session_with, monkeypatch, worked_dir
):
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT", 0)
    session = session_with(
        {**NO_BROADCAST, **NO_COALESCING, "spark.sql.shuffle.partitions": "16"}
    )
    code_expr = "string(if(id % 3 = 0, 606110, 600000 + id)) AS account_code"
    lines_df = session.range(0, 96_000, 1, 64).selectExpr(code_expr)

    labelled_df = label_by_prefix(lines_df, LedgerDataset(session, worked_dir).mapping)

    partition_counts = (
        labelled_df.groupBy(spark_partition_id()).agg(F.count("category")).collect()
    )
    assert sum(count for _, count in partition_counts) == 96_000
    assert max(count for _, count in partition_counts) <= 2 * 96_000 / 16


def test_matching_scales_linearly_when_all_lines_share_account_and_amount(spark):
    def make_journal(code: str) -> DataFrame:
        balance_expr = "CAST(if(id < 100000, -250, 250) AS decimal(18,4)) AS balance"
        literal_exprs = [
            "1L AS account_id",
            f"'{code}' AS account_code",
            "'2024-01-31' AS date",
        ]
        return spark.range(200_000).selectExpr("id", balance_expr, *literal_exprs)

    reversals = pair_reversals({"books": make_journal("408000")}).groupBy(
        expr("reversal_id - id")
    )
    payments = match_payments(make_journal("401000")).groupBy(
        expr("payment_id - invoice_id")
    )
    assert (
        reversals.count().collect()
        == payments.count().collect()
        == [(100_000, 100_000)]
    )


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_lookup_shuffle_join_distributes_hot_key(session_with, monkeypatch, hot_key):
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT", 0)
    session = session_with(
        {**NO_BROADCAST, **NO_COALESCING, "spark.sql.shuffle.partitions": "32"}
    )
    lines_df = session.range(0, 32_000, 1, 32).selectExpr(
        f"if(id % 2 = 0, id, {hot_key}) AS k"
    )
    joined_df = lookup(
        lines_df, session.range(32_000).selectExpr("int(id) AS k", "id"), "k", "left"
    )

    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(expr("k <=> id"))
    )
    row_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(row_counts) == 32_000
    assert max(row_counts) < 32_000 / 6


@pytest.mark.parametrize(
    "line_id", ["id", "1L"], ids=["one account and day", "one line's copies"]
)
def test_running_balance_distributes_skewed_group_across_partitions(
    session_with, line_id
):
    session = session_with(NO_COALESCING)
    journal_df = session.range(0, 64_000, numPartitions=64).selectExpr(
        f"{line_id} AS id", "1L AS account_id", "'2024-01-01' AS date", "1.0 AS balance"
    )
    by_partition = running_balance(journal_df).groupBy(spark_partition_id())
    _, row_counts, max_balances = zip(
        *by_partition.agg(F.count("*"), F.max("running_balance")).collect()
    )
    assert max(row_counts) < 64_000 / 4
    assert sum(row_counts) == max(max_balances) == 64_000


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_file = materialize(spark.range(3)).inputFiles()[0]
        assert SharedPath(spark, scratch_file).exists()

    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(SharedPath(spark, scratch_file).uri()).is_relative_to(
        SharedPath(spark, checkpoint_dir).uri()
    )
    assert not SharedPath(spark, scratch_file).exists()
    assert outer_scope_df.count() == 3
