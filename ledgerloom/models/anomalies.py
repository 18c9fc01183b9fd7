"""Rank journal entries by anomaly score relative to the rest of the journal.

Each feature of an entry scores -log2 of its frequency: 10 bits means one in a thousand. The scores
are summed, as in histogram-based outlier scoring (Goldstein and Dengel, 2012), and the largest
component indicates what to review.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    get,
    greatest,
    left,
    lit,
    log2,
    negative,
    signum,
    sort_array,
)

from ledgerloom.functions.codes import code_stem
from ledgerloom.functions.labels import words
from ledgerloom.functions.money import total
from ledgerloom.operators.cumulative import add_cumulative_measures, running_count
from ledgerloom.operators.lookup import lookup
from ledgerloom.storage.scratch import materialize

SCORE_COMPONENTS = ("accounts", "amount", "wording", "timing")


def rank_entries(actuals: DataFrame) -> DataFrame:
    """Return each entry's `place` (1 is most anomalous), `score`, `main_reason` and components.

    accounts: the set of two-digit account families that it debits and credits.
    amount: its order of magnitude and whether it balances, among entries on those families.
    wording: the rarest first word of any of its lines, among lines of the same category.
    timing: when it was written (time of day, weekday or weekend) and the lag from its date.
    """
    entries = materialize(_build_entry_features(actuals))
    entry_count = lit(entries.count())
    family_entry_count = F.sum("count").over(Window.partitionBy("families"))
    histogram = entries.groupBy("families", "magnitude").count()
    histogram = histogram.withColumns(
        {
            "accounts_bits": _bits(family_entry_count, entry_count),
            "amount_bits": _bits(col("count"), family_entry_count),
        }
    )
    timing_scores = entries.groupBy("moment").agg(
        _bits(F.count("*"), entry_count).alias("timing_bits")
    )

    score_cols = [f"{component}_bits" for component in SCORE_COMPONENTS]
    score_structs = [
        expr(f"({component}_bits AS bits, '{component}' AS name)")
        for component in SCORE_COMPONENTS
    ]
    scored = (
        lookup(entries, histogram, ["families", "magnitude"])
        .transform(lookup, timing_scores, "moment")
        .select(
            "move_id",
            F.round(expr(" + ".join(score_cols)), 4).alias("score"),
            greatest(*score_structs)["name"].alias("main_reason"),
            *score_cols,
            "date",
            "line_count",
            "gross_amount",
        )
    )
    with_sort_key = materialize(scored).withColumn("usualness", negative("score"))
    ranked = add_cumulative_measures(
        with_sort_key, by=[], order_by=["usualness", "move_id"], place=running_count()
    )
    return ranked.select("place", *scored.columns)


def _bits(count: Column, total_count: Column) -> Column:
    return F.round(log2(total_count / count), 4)


def _build_entry_features(actuals: DataFrame) -> DataFrame:
    family = concat_ws(":", left(code_stem(), lit(2)), signum("balance").cast("int"))
    lines = materialize(
        actuals.select(
            "id",
            "move_id",
            "date",
            "write_date",
            "balance",
            "category",
            family.alias("family"),
            coalesce(get(words(), 0), lit("")).alias("first_word"),
        ).distinct()
    )
    category_counts = lines.groupBy("category").agg(
        F.count("*").alias("category_lines")
    )
    word_scores = (
        lines.groupBy("category", "first_word")
        .count()
        .transform(lookup, category_counts, "category")
        .withColumn("bits", _bits(col("count"), col("category_lines")))
    )
    # There are only a few hundred family/sign pairs, which bounds the collect_set size per entry.
    return (
        lookup(lines, word_scores, ["category", "first_word"])
        .groupBy("move_id")
        .agg(
            F.min("date").alias("date"),
            F.count("*").alias("line_count"),
            total(F.abs("balance")).alias("gross_amount"),
            (total("balance") == 0).alias("balanced"),
            array_join(sort_array(collect_set("family")), " ").alias("families"),
            F.max("bits").alias("wording_bits"),
            F.max("write_date").alias("written"),
        )
        .withColumn("delay", expr("datediff(written, date)"))
        .selectExpr(
            "* EXCEPT (balanced, written, delay)",
            "concat_ws(':', floor(log10(gross_amount)), balanced) AS magnitude",
            """concat_ws(':', hour(written) div 3, weekday(written) >= 5,
                         signum(delay) * floor(log(4, abs(delay) + 1)) + 0) AS moment""",
        )
    )
