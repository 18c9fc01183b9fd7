"""Language identification by cross-parsing (Ziv and Merhav, IEEE Trans. Inf. Theory 1993).

A text is greedily parsed into the longest phrases that occur in a language's training text, using
a suffix automaton that takes one step per byte. With c phrases and m training bytes, c log m
estimates the bits needed to encode the text in that language. The language with the fewest bits
is predicted.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    row_number,
    when,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    slice_batches,
    with_columns,
)
from ledgerloom.llm.words import Words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The training text is assembled from excerpts of this many characters.
_EXCERPT_CHARS = 128
# Texts are split into lanes of this many bytes for vectorized parsing. Each lane starts a new
# phrase, which affects all languages equally.
_LANE_BYTES = 256
_PADDING = 0


def fit_languages(
    labeled_docs: DataFrame, sample_docs: int = 2000, text_chars: int = 32_768
) -> list:
    """Build one automaton per non-null `lang` from at most `text_chars` characters of its texts.

    Training uses distinct excerpts, sampled by hash from anywhere in about `sample_docs` documents
    per language, so duplicates add nothing. Texts with no letters are ignored. The model takes
    under 2 MB per language. Raises ValueError if there are more than MAX_LANGUAGES languages.
    """
    texts = labeled_docs.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter("text")
    )
    doc_counts = dict(texts.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if not doc_counts:
        return []
    doc_count = map_from_arrays(lit(list(doc_counts)), lit(list(doc_counts.values())))[
        col("lang")
    ]
    sampled_df = labeled_docs.filter(
        pmod(xxhash64("doc_id", "text"), doc_count) < sample_docs
    )
    excerpt_array = regexp_extract_all("text", lit(f"(?s).{{1,{_EXCERPT_CHARS}}}"), 0)
    lang_window = Window.partitionBy("lang").orderBy(xxhash64("excerpt"), "excerpt")
    excerpts = (
        sampled_df.select("lang", explode(excerpt_array).alias("excerpt"))
        .filter(_has_letter("excerpt"))
        .distinct()
        .withColumn("place", row_number().over(lang_window))
        .filter(col("place") <= max(text_chars // _EXCERPT_CHARS, 1))
    )
    schema = "lang string, n_bytes long, edges binary"
    automata = excerpts.groupBy("lang").applyInArrow(_build_automaton, schema)
    return sorted(
        (row.lang, row.n_bytes, bytes(row.edges)) for row in automata.collect()
    )


def identify_languages(docs: DataFrame, model: list) -> DataFrame:
    """Return each row's doc_id, `lang_pred` and `score`, the fraction of bits saved over the runner-up.

    Predictions use the full text and no other column. The result is UNDETERMINED with score 0 if
    the text is null or has no letters, or if the model is empty. Ties go to the language that
    sorts first.
    """
    automata = docs.sparkSession.sparkContext.broadcast(model)
    text = when(_has_letter("text"), col("text")).alias("text")
    texts = docs.select(col("doc_id").cast("long"), text)
    schema = "doc_id long, lang_pred string, score double"
    return texts.mapInArrow(partial(_predict_batches, automata), schema)


def suffix_automaton(text: bytes) -> np.ndarray:
    """Return the edges (state, byte, next state) of the suffix automaton of `text`. Paths from
    state 0 match exactly the substrings of `text` (Blumer et al., 1985)."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, depths, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, depth: int) -> int:
        edges.append(outgoing)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(edges) - 1

    for byte in text:
        state, last = last, add_state({}, 0, depths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    edge_list = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return np.array(edge_list, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Count the phrases in each column of `lanes`. An unknown byte counts as its own phrase.

    The automaton is compiled into one transition table that also handles mismatches. Its first rows
    are copies of the states reachable in one byte, and are entered only when a new phrase starts.
    """
    alphabet = np.unique(edges[:, 1])
    unknown = len(alphabet)
    padding = len(alphabet) + 1
    width = len(alphabet) + 2
    symbols = np.full(256, unknown, np.uint8)
    symbols[alphabet], symbols[_PADDING] = np.arange(len(alphabet)), padding

    transitions = np.tile(
        np.arange(width, dtype=np.int32), (width + edges[:, 2].max(initial=0) + 1, 1)
    )
    transitions[width + edges[:, 0], symbols[edges[:, 1]]] = width + edges[:, 2]
    transitions[:unknown] = transitions[transitions[width, :unknown]]
    transitions[:, padding] = width
    transitions *= width

    state = np.full(lanes.shape[1], unknown * width, np.int32)
    phrase_counts = np.zeros(lanes.shape[1], np.int16)
    for row in lanes:
        state = transitions.take(state + symbols.take(row))
        phrase_counts += state < width * width
    return phrase_counts


def _has_letter(column: str) -> Column:
    return col(column).rlike(r"\p{L}")


def _normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased words as bytes, each followed by one space, and the text offsets."""
    words = Words.of_letters(texts)
    word_offsets = lengths_to_offsets(words.ends - words.starts)
    data = np.insert(words.data[words.inside], word_offsets[1:], ord(" "))
    return data, word_offsets[words.first] + words.first


def _build_automaton(excerpts: pa.Table) -> pa.Table:
    text, _ = _normalise(excerpts.sort_by("place")["excerpt"].combine_chunks())
    edges = suffix_automaton(text.tobytes()).tobytes()
    return pa.table(
        {"lang": excerpts["lang"][:1], "n_bytes": [len(text)], "edges": [edges]}
    )


def _split_into_lanes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded lanes. Return a matrix with one lane per column and each lane's text index."""
    sizes = np.diff(offsets)
    lane_offsets = lengths_to_offsets(-(-sizes // _LANE_BYTES))
    text_indices = parent_indices(lane_offsets)
    bytes_left = (
        sizes[text_indices]
        - (np.arange(len(text_indices)) - lane_offsets[text_indices]) * _LANE_BYTES
    )
    lanes = np.full((len(text_indices), _LANE_BYTES), _PADDING, np.uint8)
    lanes[np.arange(_LANE_BYTES) < bytes_left[:, None]] = data
    return np.ascontiguousarray(lanes.T), text_indices


def _predict_batches(
    automata: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labels = pa.array(
        [UNDETERMINED, UNDETERMINED, *(lang for lang, _, _ in automata.value)]
    )
    for batch in slice_batches(batches):
        lanes, text_indices = _split_into_lanes(*_normalise(batch["text"]))
        # The first two rows are infinite-cost sentinels for a missing best or second-best language.
        bits = np.full((len(labels), len(batch)), np.inf)
        for row, (_, n_bytes, edges) in enumerate(automata.value, start=2):
            phrase_counts = count_phrases(
                np.frombuffer(edges, np.int32).reshape(-1, 3), lanes
            )
            bits[row] = np.bincount(text_indices, phrase_counts, len(batch)) * np.log2(
                n_bytes + 256
            )
        bits[:, batch["text"].is_null().to_numpy(zero_copy_only=False)] = np.inf
        best, second = np.partition(bits, 1, axis=0)[:2]
        ratio = np.divide(
            best, second, np.ones(len(batch)), where=np.isfinite(best) & (second > 0)
        )
        predictions = labels.take(bits.argmin(axis=0))
        yield with_columns(
            batch.select(["doc_id"]), lang_pred=predictions, score=1 - ratio
        )
