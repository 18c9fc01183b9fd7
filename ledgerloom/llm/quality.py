"""Quality filters with adaptive thresholds per language and source. No Python runs on executors.

Each signal's distribution is stored as a DDSketch (Masson, Rim and Lee, VLDB 2019), a histogram
with logarithmic buckets. Sketches merge by addition, so they are aggregated map-side before the
shuffle, hot sources cause no skew, and the result is independent of row order. The thresholds are
Tukey's fences around the quartiles. Unlike a fixed percentile cutoff, they reject nothing from a
source that has no outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    greatest,
    length,
    lit,
    log,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    min_by,
    posexplode,
    regexp_count,
    size,
    split,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.llm.corpus import nest_as_struct, split_by_bloom_filter
from ledgerloom.operators.lookup import lookup
from ledgerloom.storage.scratch import materialize

# Word separators, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Buckets grow by this factor, and the lowest one holds all values up to _SMALLEST_VALUE.
_BUCKET_GROWTH = 1.02
_SMALLEST_VALUE = 1e-4


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts that indicates low quality when too high (or too low, if `two_sided`).

    `min_spread` is a floor on the interquartile range. Without it, even tiny deviations would be
    rejected when a signal is almost always zero or a source consists mostly of duplicates.
    """

    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Signal("n_symbols", "n_words", 0.03),
    "capitals": Signal("n_capitals", "word_chars", 0.08),
    "non_letters": Signal("n_non_letters", "word_chars", 0.06),
    "duplicate_lines": Signal("dup_line_chars", "text_chars", 0.1),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.15),
}


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. A document fails the base checks if it has fewer than `min_words`
    words, or more than `max_repeat_percent` of its words are in repeated trigrams.

    Thresholds are computed from the remaining documents, at `fence` interquartile ranges beyond
    the quartiles for each language and source. Groups with fewer than `min_docs` documents fall
    back to language-level thresholds, then to corpus-level thresholds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_docs: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the `compute_metrics` columns plus `base_failed`, `failed` (signal names) and `kept`.

    Null text is treated as empty, and a null `lang` or `source` forms its own group. Duplicate rows
    and rows with a null id are assessed by content and count towards the quartiles like any other.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    metrics = materialize(compute_metrics(docs)).withColumn("base_failed", base_failed)
    thresholds = compute_thresholds(sketch(metrics.filter("NOT base_failed")), rules)
    joined = lookup(
        metrics.withColumn("scope", _scope_keys()[0]), thresholds, "scope", "left"
    )

    def is_outlier(name: Column, value: Column) -> Column:
        return ~value.between(col("fences")[name]["low"], col("fences")[name]["high"])

    return (
        joined.withColumn("failed", map_keys(map_filter(_signal_ratios(), is_outlier)))
        .withColumn("kept", ~col("base_failed") & (size("failed") == 0))
        .drop("scope", "fences")
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, preserving all columns."""
    rejected = materialize(
        assess_quality(docs, rules)
        .filter("NOT kept")
        .select("doc_id", "row_hash")
        .distinct()
    )
    maybe_rejected, accepted = split_by_bloom_filter(docs, rejected, "doc_id")
    rejections, rejection = nest_as_struct(docs, rejected)
    same_id = rejection["doc_id"].eqNullSafe(col("doc_id"))
    join_condition = same_id & (rejection["row_hash"] == _row_hash())
    return accepted.union(maybe_rejected.join(rejections, join_condition, "left_anti"))


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id, lang, source, content `row_hash` and the counts used by SIGNALS.

    Words are split on WHITE_SPACE. `n_dup_lines` counts non-blank lines that duplicate an earlier
    line, and `n_repeat_words` counts words in trigrams that occur more than once.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    tokenized = docs.select(
        col("doc_id").cast("long"),
        "lang",
        "source",
        _row_hash().alias("row_hash"),
        text.alias("text"),
        array_remove(split(text, f"[{WHITE_SPACE}]+"), "").alias("words"),
        lines.alias("lines"),
    )

    def count_chars(strings: Column | str) -> Column:
        return length(concat_ws("", strings))

    counts = {
        "text_chars": length("text"),
        "n_words": size("words"),
        "word_chars": count_chars("words"),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("text", lit(rf"[^\p{{L}}{WHITE_SPACE}\p{{M}}]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "dup_line_chars": count_chars("lines") - count_chars(array_distinct("lines")),
        "n_repeat_words": size("repeated"),
    }
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return _with_repeated_words(tokenized).select(
        "doc_id", "lang", "source", "row_hash", *count_cols
    )


def sketch(metrics: DataFrame) -> DataFrame:
    """Count documents by lang, source, `signal` and `bucket`.

    The union of two sketches covers both corpora, so stored sketches can be updated incrementally.
    """
    values = metrics.select(
        "lang", "source", explode(_signal_ratios()).alias("signal", "value")
    )
    bucket = ceil(log(_BUCKET_GROWTH, greatest("value", lit(_SMALLEST_VALUE))))
    return values.groupBy("lang", "source", "signal", bucket.alias("bucket")).count()


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `fences` (each signal's `low` and `high`) per `scope` (lang and source as JSON)."""
    merged = (
        sketches.withColumn("basis", explode(_scope_keys()))
        .groupBy("basis", "signal", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    window = Window.partitionBy("basis", "signal")
    ranked = merged.withColumns(
        {
            "n_docs": F.sum("count").over(window),
            "rank": F.sum("count").over(window.orderBy("bucket")),
        }
    )

    def estimate_quantile(q: float) -> Column:
        bucket = F.min(when(col("rank") >= q * col("n_docs"), col("bucket")))
        return F.pow(_BUCKET_GROWTH, bucket - 0.5)

    def get_signal_setting(name: str) -> Column:
        values = [getattr(signal, name) for signal in SIGNALS.values()]
        return map_from_arrays(lit(list(SIGNALS)), lit(values))[col("signal")]

    q1 = estimate_quantile(0.25)
    q3 = estimate_quantile(0.75)
    margin = rules.fence * greatest(q3 - q1, get_signal_setting("min_spread"))
    low = when(get_signal_setting("two_sided"), q1 - margin).otherwise(0.0)
    thresholds = (
        ranked.groupBy("basis", "signal", "n_docs")
        .agg(struct(low.alias("low"), (q3 + margin).alias("high")).alias("fence"))
        .groupBy("basis", "n_docs")
        .agg(map_from_entries(collect_list(struct("signal", "fence"))).alias("fences"))
        .filter((col("n_docs") >= rules.min_docs) | (col("basis") == "[]"))
    )
    groups = sketches.select("lang", "source").distinct()
    levels = posexplode(_scope_keys()).alias("breadth", "basis")
    candidates = lookup(
        groups.select(_scope_keys()[0].alias("scope"), levels), thresholds, "basis"
    )
    return candidates.groupBy("scope").agg(min_by("fences", "breadth").alias("fences"))


def _scope_keys() -> Column:
    """Return grouping keys at the (language, source), language and corpus levels."""
    return array(to_json(array("lang", "source")), to_json(array("lang")), lit("[]"))


def _signal_ratios() -> Column:
    ratios = [
        try_divide(signal.numerator, signal.denominator) for signal in SIGNALS.values()
    ]
    return map_from_arrays(lit(list(SIGNALS)), array(*ratios))


def _row_hash() -> Column:
    return xxhash64("text", _scope_keys()[0])


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add `repeated`: the positions in `words` covered by a trigram that occurs more than once.

    Sorting groups equal trigrams in O(n log n) for any text. The first sort is on integers that
    pack a trigram's hash in the high bits and its position in the low bits. Only trigrams that
    share a hash are then sorted and compared as strings, which rules out hash collisions.
    """
    steps = {
        "codes": """sort_array(transform(slice(words, 3, size(words)), (word, i) ->
            shiftleft(xxhash64(words[i], words[i + 1], word), 31) + i))""",
        "suspects": """sort_array(transform(
            transform(
                filter(codes, (code, i) -> shiftright(code ^ get(codes, i - 1), 31) = 0
                                        OR shiftright(code ^ get(codes, i + 1), 31) = 0),
                code -> int(code & 2147483647)),
            i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS text, i)))""",
        "repeated": """array_distinct(flatten(transform(
            filter(suspects, (one, i) -> one.text = get(suspects, i - 1).text
                                      OR one.text = get(suspects, i + 1).text),
            one -> array(one.i, one.i + 1, one.i + 2))))""",
    }
    for name, expression in steps.items():
        df = df.withColumn(name, expr(expression))
    return df
