"""Helpers for building and checking small synthetic test corpora."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.storage.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names chosen to collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "text_hash",
    "digest",
    "count",
    "node",
    "keep",
    "kept",
    "rank",
    "ids",
    "_salt",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "One  TWO",
    "12345 ...",
    "日本語の文章には空白がない。" * 60,
    "naïve ÉTÉ x\u0085y \U0001f600\U0001f600 é \x00 \x1f",
    "x" * 5000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, varied enough to avoid accidental n-gram overlap between texts."""
    rng = random.Random(seed)
    word_lengths = (rng.randint(2, 8) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices("abdefghiklmnoprstué", k=length)) for length in word_lengths
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"new{seed}x{edit_index}"], [], [words[pos]] * 2]
        )
    return " ".join(words)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return (doc_id, text) rows for `texts` and EDGE_CASE_TEXTS, plus duplicates and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=-2))
    return [*rows, rows[0], rows[1], rows[1], (None, texts[0]), (None, None)]


def create_corpus(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Materialize (doc_id, text) or (doc_id, text, lang, source) rows, adding COLLIDING_COLUMNS."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    extra_cols = [lit(name).alias(name) for name in COLLIDING_COLUMNS]
    return materialize(
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA)
        .select("*", *extra_cols)
        .coalesce(n_partitions)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_columns_untouched(result_df: DataFrame, docs_df: DataFrame) -> None:
    assert result_df.dtypes == docs_df.dtypes
    assert set(
        collect_row_counts(result_df, *(f"`{name}`" for name in COLLIDING_COLUMNS))
    ) == {tuple(COLLIDING_COLUMNS)}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
