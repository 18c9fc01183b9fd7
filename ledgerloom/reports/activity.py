"""Journal activity reports: late postings, quantiles, distinct counts and frequent line names.

The approximate reports use Spark's mergeable sketches, so they scan the journal once and shuffle
only summaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    last_day,
    lit,
    spark_partition_id,
)

from ledgerloom.functions.dates import month_of
from ledgerloom.functions.labels import wording
from ledgerloom.functions.money import total
from ledgerloom.schemas import MONEY

# Sketch sizes. Their errors are about 0.04 % of rank, 0.8 % of a distinct count (one standard
# deviation), and at most 0.03 % of all lines for a line name's count.
_QUANTILE_SKETCH_K = 8192
_DISTINCT_SKETCH_LOG_K = 14
_MAX_TRACKED_LINE_NAMES = 10_000

_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    """Return a bucket for two-stage merging, so no task merges a sketch from every input split."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def late_postings(actuals: DataFrame, closing_day: int = 10) -> DataFrame:
    """Summarize postings made after each month's close (end of the next month's `closing_day`)."""
    write_date = col("write_date").cast("date")
    is_late = write_date > date_add(last_day("date"), closing_day)
    return (
        actuals.filter("date IS NOT NULL")
        .groupBy("statement", month_of())
        .agg(
            count("*").alias("line_count"),
            count_if(is_late).alias("late_lines"),
            total("balance", where=~is_late).alias("amount_at_close"),
            total("balance", where=is_late).alias("late_amount"),
            F.max(datediff(write_date, "date")).alias("max_delay_days"),
        )
    )


def amount_quantiles(actuals: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of absolute posting amounts per category.

    Amounts are sketched as integer ten-thousandths, so each quantile is an exact observed value.
    """
    sketch = expr(f"kll_sketch_agg_bigint(bigint(size * 10000), {_QUANTILE_SKETCH_K})")
    quantiles = [
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) * 0.0001 AS {MONEY})"
        f" AS p{percentile}"
        for percentile in (50, 90, 99)
    ]
    return (
        actuals.filter("balance IS NOT NULL")
        .select(
            "statement", "category", _merge_bucket(), F.abs("balance").alias("size")
        )
        .groupBy("statement", "category", "lane")
        .agg(
            count("*").alias("lines"),
            F.max("size").alias("size"),
            sketch.alias("sketch"),
        )
        .groupBy("statement", "category")
        .agg(
            F.sum("lines").alias("line_count"),
            F.max("size").alias("max_size"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_K).alias("sketch"),
        )
        .selectExpr("statement", "category", "line_count", *quantiles, "max_size")
    )


def monthly_activity(actuals: DataFrame) -> DataFrame:
    """Return line counts and HLL sketches of accounts and entries per statement and month."""
    return actuals.groupBy("statement", month_of()).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("account_id", _DISTINCT_SKETCH_LOG_K).alias("accounts"),
        hll_sketch_agg("move_id", _DISTINCT_SKETCH_LOG_K).alias("entries"),
    )


def activity_by_period(monthly: DataFrame) -> DataFrame:
    """Estimate distinct accounts and entries per month, year and 'all' from `monthly_activity`."""
    periods = expr(
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    return (
        monthly.withColumn("period", explode(array_compact(periods)))
        .groupBy("statement", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("account_count"),
            hll_sketch_estimate(hll_union_agg("entries")).alias("entry_count"),
        )
    )


def frequent_wordings(journal: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return line names estimated to appear on at least `min_share` of the lines that have one."""
    return (
        journal.select(wording().alias("wording"))
        .filter("wording IS NOT NULL")
        .select("wording", _merge_bucket())
        .groupBy("lane")
        .agg(
            count("*").alias("lines"),
            expr(
                f"approx_top_k_accumulate(wording, {_MAX_TRACKED_LINE_NAMES}) AS sketch"
            ),
        )
        # A global aggregate emits a row even on empty input, and Spark can't combine zero sketches.
        .groupBy(lit("all lanes"))
        .agg(
            F.sum("lines").alias("total_lines"),
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_LINE_NAMES}) AS sketch"),
        )
        .selectExpr(
            "total_lines",
            f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_LINE_NAMES}))",
        )
        .filter(col("count") >= min_share * col("total_lines"))
        .selectExpr("item AS wording", "count AS line_estimate", "total_lines")
    )
