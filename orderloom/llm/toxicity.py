"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

1. Score each token by its log-odds between toxic and clean documents, under Dirichlet priors. Rare
   words fall back to their stem's score, which also covers unseen inflections.
2. Find all maximal-scoring segments of a text in one linear scan (Ruzzo and Tompa, 1999).
3. Fit an extreme-value distribution (Karlin and Altschul, 1990) to the segment scores of clean
   documents, to estimate how many such segments a text of a given length would have by chance.
4. Sum the surprisal of a document's segments and convert it to a probability by logistic calibration.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.folders import Workspace
from orderloom.llm.arrays import (
    SPACE,
    NormalizedText,
    SpanHasher,
    Spans,
    changes,
    normalize_texts,
    offsets_to_parent_indices,
    find_true_runs,
    split_text_batches,
)
from orderloom.llm.corpus import (
    deduplicate_by_id,
    configure_session,
    text_or_empty,
    select_texts,
)

# A term gets its own score if it is at least ten times as frequent in toxic documents as in clean ones
# and passes a likelihood-ratio test at the 0.1% level. All other terms share a background score.
MIN_LOG_ODDS = math.log(10)
MIN_DEVIANCE = 10.83

STEM_CHARS = 5

# Prior (intercept, slope) for the logistic calibration.
_CALIBRATION_PRIOR = (-4.0, 2.5)

_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)
_SCAN_SCHEMA = pa.schema({"n_tokens": pa.int64(), "segments": pa.list_(_SEGMENT_TYPE)})


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class Tokens(NamedTuple):
    """Row index, word hash and stem hash for each token in a batch of texts."""

    rows: np.ndarray
    words: np.ndarray
    stems: np.ndarray


class Lexicon:
    """Toxic and clean document frequencies per hashed word, and their sums per stem.

    The totals sum the frequencies of all words, including those not in the lexicon.
    """

    def __init__(self, counts: pa.Table, toxic_total: int, clean_total: int):
        self._terms = counts["term"].combine_chunks()
        self._toxic = counts["toxic"].to_numpy()
        self._clean = counts["clean"].to_numpy()
        self._share = _smoothed_toxic_rate(toxic_total, clean_total)
        is_scored = self._log_odds(self._toxic, self._clean) > 0
        is_stem = counts["is_stem"].to_numpy()
        # Unscored words are rarer in toxic text by at least the probability mass taken by scored terms.
        self._background = min(
            math.log1p(-self._toxic[mask].sum() / (toxic_total + 1))
            - math.log1p(-self._clean[mask].sum() / (clean_total + 1))
            for mask in (is_scored & is_stem, is_scored & ~is_stem)
        )

    def scores(self, tokens: Tokens, labels: np.ndarray | None = None) -> np.ndarray:
        """Return each token's log-odds, using leave-one-out counts if the texts' ``labels`` are given."""
        scores = np.full(len(tokens.rows), self._background)
        for terms in (tokens.stems, tokens.words):
            term_indices = pc.index_in(terms, self._terms).fill_null(-1).to_numpy()
            matched = np.flatnonzero(term_indices >= 0)
            toxic = self._toxic[term_indices[matched]]
            clean = self._clean[term_indices[matched]]
            if labels is not None:
                rows = tokens.rows[matched]
                held_out = (
                    pd.Series(tokens.words[matched])
                    .groupby([rows, terms[matched]])
                    .transform("nunique")
                )
                toxic = toxic - held_out.values * labels[rows]
                clean = clean - held_out.values * (1 - labels[rows])
            log_odds = self._log_odds(toxic, clean)
            scores[matched[log_odds > 0]] = log_odds[log_odds > 0]
        return scores

    def _log_odds(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return log-odds, or 0 if not significant. The prior is one document per term, split by class size."""
        toxic_rate = self._share
        total = np.maximum(toxic + clean, 1)
        log_odds = np.log1p(toxic / toxic_rate) - np.log1p(clean / (1 - toxic_rate))
        deviance = 2 * toxic * np.log(np.maximum(toxic, 1) / (total * toxic_rate))
        deviance += (
            2 * clean * np.log(np.maximum(clean, 1) / (total * (1 - toxic_rate)))
        )
        return np.where(
            (log_odds >= MIN_LOG_ODDS) & (deviance >= MIN_DEVIANCE), log_odds, 0
        )


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model for clean text: ``rate`` segments per token, with exponential score ``decay``."""

    rate: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return the segment's surprisal, defined as its negative log E-value.

        The E-value is the expected number of segments scoring this high in a clean text of ``n_tokens``.
        """
        excess = segment["log_odds"] - MIN_LOG_ODDS
        return self.decay * excess - log(self.rate * col("n_tokens"))

    def p_value(self, segment: Column) -> Column:
        return -expm1(-exp(-self.surprise(segment)))

    def evidence(self) -> Column:
        """Sum the surprisal of the row's ``segments`` that have an E-value below 1."""
        return aggregate(
            "segments",
            lit(0.0),
            lambda acc, segment: acc + greatest(self.surprise(segment), lit(0.0)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float

    def score(self, docs: DataFrame, significance: float = 0.05) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of being toxic) and ``passages`` for each row.

        Passages are the segments whose ``p_value`` is at most ``significance``, with their ``log_odds``
        and their ``start`` and ``end`` character offsets. Texts are scanned in full, regardless of
        length. A null or empty text has no passages and gets the minimum score. Each row is scored
        independently from its text alone, even if its id is null or duplicated.
        """

        def with_p_value(segment: Column) -> Column:
            return segment.withField("p_value", self.law.p_value(segment))

        passages = transform("segments", with_p_value)
        return _scan_segments(select_texts(docs), self.lexicon).select(
            "doc_id",
            self._probability().alias("score"),
            F.filter(
                passages, lambda passage: passage["p_value"] <= significance
            ).alias("passages"),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Apply ``deduplicate_by_id`` and keep documents scoring below ``threshold``, with all columns.

        Scoring runs map-side, so it does not shuffle any text.
        """
        configure_session(docs.sparkSession)
        wrapped = deduplicate_by_id(docs).select(
            struct("*").alias("row"), text_or_empty()
        )
        return (
            _scan_segments(wrapped, self.lexicon)
            .where(self._probability() < threshold)
            .select("row.*")
        )

    def _probability(self) -> Column:
        return 1 / (1 + exp(-self.intercept - self.slope * log1p(self.law.evidence())))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 200_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_documents`` labels are used, sampled by a hash of the id. This limit and
    ``max_terms``, the maximum lexicon size, bound all data that is collected or broadcast.
    Calibration uses leave-one-out scores, which exclude each document from the counts.

    Null labels are ignored, and an id with conflicting labels is treated as toxic. Unless both
    classes are present, no term is significant and the model rejects nothing.
    """
    labels = labels.where(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(F.max("toxic").cast("int").alias("toxic"))
    sample = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        examples = select_texts(docs).join(broadcast(workspace.store(sample)), "doc_id")
        lexicon = _fit_lexicon(
            workspace.store(_count_document_frequencies(examples)), max_terms
        )
        scanned = workspace.store(_scan_segments(examples, lexicon, label="toxic"))
        law = _fit_extreme_value_law(scanned.where("toxic = 0"))
        calibration_data = scanned.select(log1p(law.evidence()), "toxic").toArrow()
    return ToxicityModel(
        lexicon,
        law,
        *_fit_logistic_calibration(*(c.to_numpy() for c in calibration_data.columns)),
    )


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments, ordered by position (Ruzzo-Tompa).

    These are the highest-scoring segment and, recursively, those to its left and right. Each
    candidate points to the nearest earlier one that starts at a lower prefix sum, which keeps the
    scan linear. Ties are resolved in favor of the shorter segment.
    """
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    candidates: list[tuple[int, int, int]] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start, end, prev_index = position, position + 1, len(candidates) - 1
        while True:
            while (
                prev_index >= 0
                and prefix_sums[candidates[prev_index][0]] >= prefix_sums[start]
            ):
                prev_index = candidates[prev_index][2]
            if (
                prev_index < 0
                or prefix_sums[candidates[prev_index][1]] >= prefix_sums[end]
            ):
                break
            merge_index = prev_index
            start, _, prev_index = candidates[merge_index]
            del candidates[merge_index:]
        candidates.append((start, end, prev_index))
    return [
        Segment(start, end, prefix_sums[end] - prefix_sums[start])
        for start, end, _ in candidates
    ]


def _tokenize(batch: pa.RecordBatch) -> tuple[NormalizedText, Spans, Tokens]:
    text = normalize_texts(batch["text"].to_pylist())
    starts, ends, offsets = word_spans = find_true_runs(
        text.chars != SPACE, text.offsets
    )
    hasher = SpanHasher(text.chars)
    hashes = hasher(starts, ends), ~hasher(
        starts, np.minimum(ends, starts + STEM_CHARS)
    )
    return (
        text,
        word_spans,
        Tokens(offsets_to_parent_indices(offsets), *(h.view(np.int64) for h in hashes)),
    )


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the toxic and clean documents containing each word, ignoring repeats within a document."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            *_, tokens = _tokenize(batch)
            codes, words = pd.factorize(tokens.words)
            stems = np.empty_like(words)
            stems[codes] = tokens.stems
            pairs = np.sort(codes * len(batch) + tokens.rows)
            codes, rows = np.divmod(pairs[changes(pairs)], len(batch))
            bins = 2 * codes + batch["toxic"].to_numpy()[rows]
            clean, toxic = np.bincount(bins, minlength=2 * len(words)).reshape(-1, 2).T
            yield pa.record_batch(
                {"word": words, "stem": stems, "toxic": toxic, "clean": clean}
            )

    partial_counts = examples.mapInArrow(
        count_partition, "word long, stem long, toxic long, clean long"
    )
    return _sum_counts(partial_counts, "word", "stem")


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _smoothed_toxic_rate(toxic_total: int, clean_total: int) -> float:
    return (toxic_total + 1) / (toxic_total + clean_total + 2)


def _fit_lexicon(word_counts: DataFrame, max_terms: int) -> Lexicon:
    """Build a lexicon of potentially significant terms, allowing for one held-out clean document."""
    totals = [total or 0 for total in _sum_counts(word_counts).first()]
    stem_counts = _sum_counts(word_counts, "stem").selectExpr(
        "stem AS term", "toxic", "clean", "true AS is_stem"
    )
    counts = stem_counts.union(
        word_counts.selectExpr("word", "toxic", "clean", "false")
    )
    toxic_rate = _smoothed_toxic_rate(*totals)
    clean = greatest(col("clean") - 1, lit(0))
    log_odds = log1p(col("toxic") / toxic_rate) - log1p(clean / (1 - toxic_rate))
    max_deviance = -2 * math.log(toxic_rate) * col("toxic")
    candidates = counts.where(
        (log_odds >= MIN_LOG_ODDS) & (max_deviance >= MIN_DEVIANCE)
    )
    top_terms = candidates.orderBy((col("toxic") * log_odds).desc(), "term").limit(
        max_terms
    )
    return Lexicon(top_terms.toArrow(), *totals)


def _scan_segments(
    docs: DataFrame, lexicon: Lexicon, label: str | None = None
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and all maximal ``segments``, given as character offsets."""
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    def scan_batch(batch: pa.RecordBatch) -> pa.Array:
        text, word_spans, tokens = _tokenize(batch)
        scores = broadcast_lexicon.value.scores(
            tokens, batch["label"].to_numpy() if label else None
        )
        segments = [[] for _ in range(len(batch))]
        for row in np.unique(tokens.rows[scores > 0]):
            row_start, row_end = word_spans.offsets[row : row + 2]
            for start, end, score in maximal_segments(scores[row_start:row_end]):
                span = (
                    word_spans.starts[row_start + start],
                    word_spans.ends[row_start + end - 1],
                )
                segments[row].append((*text.original_span(row, *span), score))
        return pa.record_batch(
            [np.diff(word_spans.offsets), segments], schema=_SCAN_SCHEMA
        ).to_struct_array()

    @arrow_udf(from_arrow_schema(_SCAN_SCHEMA))
    def scan(texts: pa.Array, labels: pa.Array) -> pa.Array:
        batches = split_text_batches(
            [pa.record_batch({"text": texts, "label": labels})]
        )
        return pa.concat_arrays(list(map(scan_batch, batches)))

    scanned = docs.withColumn("text", scan("text", label or lit(0)))
    return scanned.select(*docs.drop("text").columns, "text.*")


def _fit_extreme_value_law(clean_docs: DataFrame) -> ExtremeValueLaw:
    """Fit by maximum likelihood, adding one pseudo-segment with decay 1 (the value for true log-odds)."""
    excess = aggregate(
        "segments.log_odds", lit(0.0), lambda acc, x: acc + x - MIN_LOG_ODDS
    )
    sums = clean_docs.agg(
        F.sum("n_tokens"), F.sum(size("segments")), F.sum(excess)
    ).first()
    n_tokens, n_segments, total_excess = (1 + (value or 0) for value in sums)
    return ExtremeValueLaw(rate=n_segments / n_tokens, decay=n_segments / total_excess)


def _fit_logistic_calibration(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with weak L2 regularization toward the prior.

    Uses Newton's method with steps clipped to unit norm.
    """
    if len(np.unique(labels)) < 2:
        return _CALIBRATION_PRIOR
    features = np.column_stack((np.ones(len(labels)), evidence))
    l2_penalty = 0.1
    weights = np.array(_CALIBRATION_PRIOR)
    for _ in range(100):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (predicted - labels) + l2_penalty * (
            weights - _CALIBRATION_PRIOR
        )
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return float(weights[0]), float(weights[1])
