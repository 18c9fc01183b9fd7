"""Join mapping labels to journal lines by code prefix and to plan lines by exact account number."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, inline, struct

from ledgerloom.functions.codes import PREFIX_DEPTHS, STEM_LENGTH, code_stem
from ledgerloom.operators.lookup import lookup, apply_broadcast_hint, salted_join
from ledgerloom.schemas import LABELS

_LEVEL_ALIASES = [f"level{depth}" for depth in PREFIX_DEPTHS]


def label_by_prefix(
    df: DataFrame,
    mapping: DataFrame,
    labels: Sequence[str] = LABELS,
    default: str = "''",
    as_dated: bool = False,
) -> DataFrame:
    """Add each label by longest prefix match, falling back to the SQL literal `default`.

    Labels resolve independently, skipping nulls, so a line may take its description from 60611 and
    its category from 60. This lets the mapping define a label once for a whole account family.
    """
    label_exprs = {
        label: f"coalesce({', '.join(f'{level}.{label}' for level in _LEVEL_ALIASES)}, {default})"
        for label in labels
    }
    return _with_prefix_columns(df, mapping, label_exprs, as_dated)


def label_by_effective_date(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Label lines with a point-in-time join on `date`. Undated lines use the initial mapping."""
    return label_by_prefix(lines, history, as_dated=True)


def label_by_number(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add labels by exact match on `account_number`. Unmatched rows get nulls."""
    return lookup(df, mapping, "account_number", "left").select(*df.columns, *LABELS)


def trace_labels(journal: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return label lineage: the mapping row that each account code matches at each prefix depth."""
    codes = journal.groupBy("account_code").agg(count("*").alias("line_count"))
    match_exprs = [
        f"struct({depth} AS depth, {level}.*)"
        for depth, level in zip(PREFIX_DEPTHS, _LEVEL_ALIASES)
    ]
    labels = mapping.select("account_number", *LABELS)
    return (
        _with_prefix_columns(
            codes, labels, {"found": f"array({', '.join(match_exprs)})"}
        )
        .select(*codes.columns, inline("found"))
        .filter("account_number IS NOT NULL")
    )


def _with_prefix_columns(
    df: DataFrame,
    mapping: DataFrame,
    column_exprs: dict[str, str],
    as_dated: bool = False,
) -> DataFrame:
    """Add columns defined as SQL expressions over the matched mapping rows (`_LEVEL_ALIASES`).

    The four joins normally reuse one broadcast, which avoids shuffling `df`. A mapping too large
    to broadcast is joined to the distinct code stems (at most 111,110), and the results are joined
    back to `df` with a single salted join. A streaming DataFrame cannot be counted in advance, so
    it uses plain joins instead.
    """
    mapping, is_broadcast = apply_broadcast_hint(mapping)
    select_exprs = [
        f"{expression} AS {name}" for name, expression in column_exprs.items()
    ]
    if is_broadcast or df.isStreaming:
        return _join_prefixes(df, mapping, as_dated).selectExpr("line.*", *select_exprs)
    key_cols = [code_stem().alias("account_code"), *(["date"] if as_dated else [])]
    keyed = df.withColumn("_key", struct(*key_cols))
    stems = keyed.select("_key").distinct().select("_key", "_key.*")
    stem_lookup = _join_prefixes(stems, mapping, as_dated).selectExpr(
        "_key", *select_exprs
    )
    return salted_join(keyed, stem_lookup.hint("merge"), "_key").drop("_key")


def _join_prefixes(df: DataFrame, mapping: DataFrame, as_dated: bool) -> DataFrame:
    """Left-join `df` (aliased `line`) to the mapping once per prefix, using `_LEVEL_ALIASES`."""
    prefix_mapping = mapping.filter(
        f"account_number BETWEEN 0 AND {10**STEM_LENGTH - 1}"
    )
    # Parse the stem once, then derive each prefix by integer division by a power of ten.
    joined = (
        df.alias("line")
        .withColumn("_stem", code_stem())
        .selectExpr(
            "line.*", "bigint(_stem) AS _number", "octet_length(_stem) AS _digits"
        )
    )
    for depth, level in zip(PREFIX_DEPTHS, _LEVEL_ALIASES):
        divisors = [10 ** max(digits - depth, 0) for digits in range(STEM_LENGTH + 1)]
        condition = (
            f"{level}.account_number = _number div get(array{tuple(divisors)}, _digits)"
        )
        if as_dated:
            condition += f""" AND ({level}.valid_from IS NULL OR {level}.valid_from <= line.date)
                            AND ({level}.valid_to <= line.date) IS NOT TRUE"""
        joined = joined.join(prefix_mapping.alias(level), expr(condition), "left")
    return joined
