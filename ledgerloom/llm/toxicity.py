"""Detect toxic passages as maximal-scoring segments and compute calibrated document scores.

A word's score is its log-odds of coming from a toxic rather than a clean document, minus a small
penalty. A linear-time scan (Ruzzo and Tompa, ISMB 1999) finds all maximal-scoring segments, so a
short passage is not diluted by a long clean text. Clean text of n words contains about
K n exp(-lambda s) segments that score at least s (Karlin and Altschul, PNAS 1990). This
extreme-value distribution, fitted to the clean training documents, determines which segments are
significant. Their negative log E-values are summed to derive the document's evidence score, which
logistic regression calibrates to a probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    exp,
    expr,
    lit,
    log1p,
    pmod,
    transform,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    columns_to_numpy,
    parent_indices,
    run_start_mask,
    slice_batches,
    with_columns,
)
from ledgerloom.llm.corpus import bounded_sample
from ledgerloom.llm.words import Words, hash_bytes, mix64
from ledgerloom.storage.scratch import materialize

# Use byte prefixes as features alongside the whole word, so other forms of a stem also match.
_STEM_BYTES = range(4, 9)
_PSEUDO_COUNT = 1.0
# Prior estimate of how many features discriminate between the labels.
_INFORMATIVE_FEATURES = 10
_MIN_LOG_ODDS = 1.0
_WORD_PENALTY = 0.05
_FOLDS = 4
_NUM_MINHASHES = 4

_PASSAGES_SCHEMA = "array<struct<start: int, end: int, score: double>>"
_PASSAGE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds per feature hash, extreme-value parameters and logistic calibration coefficients.

    `rate` is K and `decay` is lambda. A segment is significant if its E-value (the expected number
    of segments scoring at least as high in clean text of the same length) is at most `max_expected`.
    """

    features: np.ndarray
    log_odds: np.ndarray
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0
    max_expected: float = 0.05


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 100_000,
    max_features: int = 100_000,
) -> ToxicityModel:
    """Fit a model on at most `sample_docs` documents listed in `labels` (doc_id, toxic 0 or 1).

    Null labels are ignored, and a document with both labels is treated as toxic. Exact and near
    duplicates count once; otherwise every rare word in them would look toxic. The extreme-value
    distribution and the calibration are fitted on out-of-fold scores. With no labels, the model
    flags nothing as toxic.
    """
    labels_by_doc = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id")
    sampled_labels = bounded_sample(
        labels_by_doc.agg(F.max("toxic").alias("toxic")), "doc_id", sample_docs
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    fold = pmod(xxhash64("text"), lit(_FOLDS)).alias("fold")
    id_and_label = [col("doc_id").cast("long"), col("toxic").cast("int")]
    sample = _deduplicate_by_minhash(
        materialize(texts.select(*id_and_label, fold, "text"))
    )

    features, out_of_fold_log_odds, log_odds = _fit_log_odds(sample, max_features)
    scored = materialize(
        _with_passages(sample.drop("doc_id"), features, out_of_fold_log_odds)
    )
    scores = aggregate("passages.score", lit(0.0), lambda total, score: total + score)
    clean_totals = scored.where("toxic = 0").agg(
        F.sum("n_words"), F.sum(F.size("passages")), F.sum(scores)
    )
    n_words, n_segments, total_score = (
        1 + (total or 0) for total in clean_totals.first()
    )
    model = ToxicityModel(
        features, log_odds, n_segments / n_words, n_segments / total_score
    )

    evidence = F.round(_evidence_score(_significant_passages(model)), 2)
    histogram = scored.groupBy(evidence, "toxic").count().collect()
    intercept, slope = _fit_logistic(*np.array(histogram, float).reshape(-1, 3).T)
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, `score` (the toxicity probability) and all significant `passages` for each row.

    Each passage has `start` and `end` code point offsets, a `score`, and `log_expected`, the log of
    the expected number of such segments in clean text. Results depend only on the text. Null or
    empty text has no passages and gets the lowest score.
    """
    texts = docs.select(col("doc_id").cast("long"), lit(0).alias("fold"), "text")
    scored = _with_passages(texts, model.features, model.log_odds[None, :])
    significant = scored.select(
        "doc_id", _significant_passages(model).alias("passages")
    )
    logit = model.intercept + model.slope * _evidence_score(col("passages"))
    return significant.select(
        "doc_id", (1 / (1 + exp(-logit))).alias("score"), "passages"
    )


def find_maximal_segments(
    cumsum_before: list[float], cumsum_after: list[float]
) -> list[tuple[int, int]]:
    """Return the first and last item index of every maximal-scoring segment, in order.

    The inputs cover only positive-scoring items and give the cumulative score before and after each.
    """
    stack: list[tuple[int, int, int]] = []
    for last in range(len(cumsum_before)):
        first, predecessor = last, len(stack) - 1
        while True:
            # Each segment links to the nearest earlier one that starts at a lower cumulative score.
            while (
                predecessor >= 0
                and cumsum_before[stack[predecessor][0]] >= cumsum_before[first]
            ):
                predecessor = stack[predecessor][2]
            if (
                predecessor < 0
                or cumsum_after[stack[predecessor][1]] >= cumsum_after[last]
            ):
                break
            first, _, next_predecessor = stack[predecessor]
            del stack[predecessor:]
            predecessor = next_predecessor
        stack.append((first, last, predecessor))
    return [(first, last) for first, last, _ in stack]


def _significant_passages(model: ToxicityModel) -> Column:
    def add_log_expected(passage: Column) -> Column:
        log_expected = (
            F.log(model.rate * col("n_words")) - model.decay * passage["score"]
        )
        return passage.withField("log_expected", log_expected)

    passages = transform("passages", add_log_expected)
    return F.filter(
        passages, lambda passage: passage["log_expected"] <= log(model.max_expected)
    )


def _evidence_score(passages: Column) -> Column:
    return log1p(
        aggregate(
            passages, lit(0.0), lambda total, passage: total - passage["log_expected"]
        )
    )


def _fit_logistic(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method, with a weak prior that zero evidence is clean."""
    design = np.column_stack([np.ones(len(x)), x])
    prior = np.array([-2.0, 1.0])
    weights = np.zeros(2)
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (counts * (y - predicted)) + prior - weights
        hessian = (design.T * (counts * predicted * (1 - predicted))) @ design + np.eye(
            2
        )
        weights += np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Keep documents that share no MinHash value with a document that has a smaller doc_id."""
    min_hashes = sample.mapInArrow(_compute_minhashes, "doc_id long, min_hash long")
    first_doc_per_hash = min_hashes.groupBy("min_hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    originals = (
        first_doc_per_hash.groupBy("doc_id")
        .count()
        .where(col("count") >= _NUM_MINHASHES)
    )
    # Safe to broadcast because the sample size is bounded.
    return sample.join(broadcast(materialize(originals)), "doc_id", "left_semi")


def _fit_log_odds(sample: DataFrame, max_features: int) -> tuple[np.ndarray, ...]:
    """Return the top features by chi-square, their out-of-fold log-odds and their overall log-odds."""
    count_columns = [f"n_{toxic}_{fold}" for toxic in (0, 1) for fold in range(_FOLDS)]
    schema = ", ".join(f"{name} long" for name in ["feature", *count_columns])
    sums = [F.sum(name).alias(name) for name in count_columns]
    counts = materialize(
        sample.mapInArrow(partial(_count, count_columns), schema)
        .groupBy("feature")
        .agg(*sums)
    )
    n_features, *totals = (n or 0 for n in counts.agg(count("*"), *sums).first())
    totals = np.reshape(totals, (2, _FOLDS, 1)) + 1.0

    n_clean, n_toxic = (
        expr(" + ".join(names))
        for names in (count_columns[:_FOLDS], count_columns[_FOLDS:])
    )
    toxic_fraction = float(totals[1].sum() / totals.sum())
    chi_square = (n_toxic - toxic_fraction * (n_clean + n_toxic)) ** 2 / (
        n_clean + n_toxic
    )
    candidates = counts.where(n_clean + n_toxic > 1)
    top_features = (
        candidates.orderBy(chi_square.desc(), "feature").limit(max_features).toArrow()
    )
    fold_counts = np.reshape(
        columns_to_numpy(top_features, *count_columns), (2, _FOLDS, len(top_features))
    )
    overall_counts = fold_counts.sum(1, keepdims=True)
    overall_totals = totals.sum(1, keepdims=True)
    out_of_fold_log_odds = _log_odds(
        overall_counts - fold_counts, overall_totals - totals, n_features
    )
    overall_log_odds = _log_odds(overall_counts, overall_totals, n_features)[0]
    is_nonzero = (overall_log_odds != 0) | out_of_fold_log_odds.any(axis=0)
    return (
        top_features["feature"].to_numpy()[is_nonzero],
        out_of_fold_log_odds[:, is_nonzero],
        overall_log_odds[is_nonzero],
    )


def _log_odds(counts: np.ndarray, totals: np.ndarray, n_features: int) -> np.ndarray:
    """Compute log-odds from clean and toxic counts, under a Dirichlet prior centred on equal rates.

    Each value is weighted by the posterior probability that the rates differ, which corrects for
    multiple comparisons across `n_features`. Magnitudes below `_MIN_LOG_ODDS` are then set to 0.
    """
    class_fractions = totals / totals.sum(axis=0)
    log_clean, log_toxic = np.log(counts / class_fractions + _PSEUDO_COUNT)
    expected = np.maximum(counts.sum(axis=0), 1) * class_fractions
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=0
    )
    null_hypothesis_odds = (
        n_features / _INFORMATIVE_FEATURES * np.exp(-log_likelihood_ratio)
    )
    weighted = (log_toxic - log_clean) / (1 + null_hypothesis_odds)
    return np.where(abs(weighted) >= _MIN_LOG_ODDS, weighted, 0.0)


def _with_passages(
    texts: DataFrame, features: np.ndarray, log_odds: np.ndarray
) -> DataFrame:
    """Replace `text` with `n_words` and all `passages`, scoring each row with `log_odds[fold]`."""
    broadcast_weights = texts.sparkSession.sparkContext.broadcast((features, log_odds))
    schema = f"{texts.drop('text').schema.toDDL()}, n_words long, passages {_PASSAGES_SCHEMA}"
    return texts.mapInArrow(partial(_score_batches, broadcast_weights), schema)


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Factorize the words and return each word's id and a feature matrix with one row per id."""
    word_ids, unique_hashes = pd.factorize(words.hashes)
    representatives = np.empty(len(unique_hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    starts = words.starts[representatives]
    sizes = (words.ends - words.starts)[representatives]
    stems = [
        np.where(
            sizes > size,
            ~hash_bytes(words.data, starts, np.minimum(sizes, size)),
            unique_hashes,
        )
        for size in _STEM_BYTES
    ]
    return word_ids, np.column_stack([unique_hashes, *stems]).view(np.int64)


def _compute_minhashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of_letters(batch["text"])
        position = np.arange(len(words.starts))
        remaining_words = words.first[1:][parent_indices(words.first)] - position
        shingle_hashes = words.hash_runs(position, np.minimum(remaining_words, 5))
        doc_indices = np.flatnonzero(words.counts)
        min_hashes = [
            np.minimum.reduceat(
                mix64(shingle_hashes + seed), words.first[doc_indices]
            ).view(np.int64)
            for seed in range(_NUM_MINHASHES)
        ]
        ids = batch.select(["doc_id"]).take(np.tile(doc_indices, _NUM_MINHASHES))
        yield with_columns(ids, min_hash=np.concatenate(min_hashes))


def _count(
    cells: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each feature's document frequency by label and fold. `cells` names the count columns."""
    for batch in slice_batches(batches):
        words = Words.of_letters(batch["text"])
        word_ids, features = _extract_features(words)
        codes, unique_features = pd.factorize(features.ravel())
        pairs = (
            codes.reshape(features.shape)[word_ids] * len(batch)
            + parent_indices(words.first)[:, None]
        )
        pairs = np.sort(pairs, axis=None)
        feature_indices, doc_indices = np.divmod(
            pairs[run_start_mask(pairs)], len(batch)
        )
        toxic, fold = columns_to_numpy(batch, "toxic", "fold")
        column_indices = (toxic * _FOLDS + fold)[doc_indices]
        counts = np.bincount(
            column_indices * len(unique_features) + feature_indices,
            minlength=len(cells) * len(unique_features),
        )
        yield pa.record_batch(
            [unique_features, *np.split(counts, len(cells))], ["feature", *cells]
        )


def _score_batches(
    table: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Unknown features get index -1, which selects the padded column of zeros.
    feature_index = pd.Index(table.value[0])
    log_odds = np.pad(table.value[1], ((0, 0), (0, 1)))
    for batch in slice_batches(batches):
        words = Words.of_letters(batch["text"])
        word_ids, features = _extract_features(words)
        weights = log_odds[
            :, feature_index.get_indexer(features.ravel()).reshape(features.shape)
        ]
        max_weights = weights.max(axis=2)
        min_weights = weights.min(axis=2)
        word_weights = np.where(max_weights >= -min_weights, max_weights, min_weights)
        scores = (
            word_weights[
                batch["fold"].to_numpy()[parent_indices(words.first)], word_ids
            ]
            - _WORD_PENALTY
        )
        passages = [
            _find_passages(words, doc_index, scores[start:stop])
            for doc_index, (start, stop) in enumerate(pairwise(words.first))
        ]
        passages_array = pa.array(passages, pa.list_(_PASSAGE_TYPE))
        yield with_columns(
            batch.drop_columns("text"), n_words=words.counts, passages=passages_array
        )


def _find_passages(
    words: Words, doc_index: int, scores: np.ndarray
) -> list[tuple[int, int, float]]:
    positive_indices = np.flatnonzero(scores > 0)
    if not len(positive_indices):
        return []
    cumsum_after = np.cumsum(scores)[positive_indices]
    cumsum_before = cumsum_after - scores[positive_indices]
    first, last = np.transpose(
        find_maximal_segments(cumsum_before.tolist(), cumsum_after.tolist())
    )
    word_indices = words.first[doc_index] + positive_indices
    starts = words.characters(doc_index, words.starts[word_indices[first]])
    ends = words.characters(doc_index, words.ends[word_indices[last]])
    return list(zip(starts, ends, cumsum_after[last] - cumsum_before[first]))
