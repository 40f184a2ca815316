"""Toxicity scoring based on maximum-scoring segments.

Each token is scored by its log-odds (``lexicon``). A linear scan finds all maximal segments of a text, and
extreme-value statistics determine which are significant for its length (``segments``). The sum of their
surprisals is calibrated to a probability using out-of-fold scores.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from againcast.llm.arrays import mix64, split_batches
from againcast.llm.corpus import doc_id, texts, hash_to_uniform
from againcast.llm.lexicon import (
    BATCH_BYTES,
    Lexicon,
    ScanResult,
    FeatureSelectionSettings,
    fit_lexicons,
)
from againcast.llm.segments import ChanceSegments
from againcast.llm.shingles import SimilaritySettings, build_shingle_sets
from againcast.llm.staging import materialize
from againcast.validation import require_columns

# Maximum p-value of a significant passage: the probability that a text of the same length contains
# a passage scoring at least as high by chance.
SIGNIFICANCE_LEVEL = 0.05

NUM_FOLDS = 5
NUM_MINHASHES = 4

_PASSAGE_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "log_odds": pa.float64(),
    "p_value": pa.float64(),
}
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "passages": pa.list_(pa.struct(_PASSAGE_FIELDS)),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: ChanceSegments
    intercept: float
    slope: float

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and the significant ``passages`` for each input row.

        A passage has ``start`` and ``end`` (code points, end exclusive), ``log_odds`` and a ``p_value``.
        Scores depend only on the text; null, empty or wordless texts score 0. Duplicate rows and null
        IDs are preserved. No shuffle is required.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, BATCH_BYTES):
                scans = list(self.lexicon.scan(batch["text"]))
                scores = list(map(self._probability, scans))
                passages = list(map(self._significant, scans))
                yield pa.record_batch(
                    [batch["doc_id"], scores, passages], _SCORES_SCHEMA
                )

        passage_ddl = (
            "struct<start: long, end: long, log_odds: double, p_value: double>"
        )
        return texts(docs_df).mapInArrow(
            score_batches, f"doc_id long, score double, passages array<{passage_ddl}>"
        )

    def _probability(self, scan: ScanResult) -> float:
        if not scan.n_tokens:
            return 0.0
        evidence = _compute_evidence(
            [passage.log_odds for passage in scan.passages], scan.n_tokens, self.chance
        )
        return float(_sigmoid(self.intercept + self.slope * evidence))

    def _significant(self, scan: ScanResult) -> list[tuple]:
        candidates = [
            (passage, self.chance.p_value(passage.log_odds, scan.n_tokens))
            for passage in scan.passages
        ]
        return [
            (*passage, p_value)
            for passage, p_value in candidates
            if p_value <= SIGNIFICANCE_LEVEL
        ]


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 20_000,
    selection: FeatureSelectionSettings = FeatureSelectionSettings(),
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled in ``labels_df`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_documents`` documents are sampled by hash. Label rows containing a null are ignored. An ID
    with multiple labels is toxic if any label is toxic; if it has multiple texts, the lexicographically
    smallest is used. Unless both classes are present, the lexicon is empty and no passages are detected.
    """
    sample_df = _deduplicate_by_minhash(
        _sample_labelled_documents(docs_df, labels_df, max_documents)
    )
    *fold_lexicons, lexicon = fit_lexicons(sample_df, NUM_FOLDS, selection)
    examples = _scan_out_of_fold(sample_df, fold_lexicons)
    non_toxic = [example for example in examples if not example.toxic]
    background_scores = np.array(
        [score for example in non_toxic for score in example.scores]
    )
    null_model = ChanceSegments.fit(
        background_scores, sum(example.n_tokens for example in non_toxic)
    )
    evidence = np.array(
        [
            _compute_evidence(example.scores, example.n_tokens, null_model)
            for example in examples
        ]
    )
    is_toxic = np.array([example.toxic for example in examples], bool)
    return ToxicityModel(lexicon, null_model, *_calibrate(evidence, is_toxic))


def _sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int
) -> DataFrame:
    require_columns(labels_df, ["doc_id", "toxic"], "The table of labels")
    valid_labels_df = labels_df.select(
        doc_id(), F.col("toxic").cast("boolean")
    ).dropna()
    doc_labels_df = materialize(
        valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sample_key = hash_to_uniform("doc_id")
    sampled_labels_df = F.broadcast(
        doc_labels_df.where(sample_key * doc_labels_df.count() < max_documents)
        .orderBy(sample_key)
        .limit(max_documents)
    )
    sample_df = (
        texts(docs_df)
        .join(sampled_labels_df, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    return materialize(
        sample_df.withColumn("fold", F.pmod(F.hash("doc_id"), F.lit(NUM_FOLDS)))
    )


def _deduplicate_by_minhash(sample_df: DataFrame) -> DataFrame:
    """Keep a document only if it has the smallest ``doc_id`` for each of its MinHash values.

    Otherwise, duplicates of a single toxic text would make all of its rare words appear toxic.
    """

    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            shingles, offsets = build_shingle_sets(
                batch["text"], SimilaritySettings.shingle_words
            )
            has_words = np.diff(offsets) > 0
            for _ in range(NUM_MINHASHES):
                shingles = mix64(shingles)
                minhashes = np.minimum.reduceat(shingles, offsets[:-1][has_words]).view(
                    np.int64
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].filter(has_words), "sketch": minhashes}
                )

    minhashes_df = sample_df.mapInArrow(compute_minhashes, "doc_id long, sketch long")
    min_ids_df = minhashes_df.groupBy("sketch").agg(F.min("doc_id").alias("doc_id"))
    canonical_ids_df = (
        min_ids_df.groupBy("doc_id").count().where(F.col("count") == NUM_MINHASHES)
    )
    return materialize(
        sample_df.join(F.broadcast(canonical_ids_df), "doc_id", "left_semi")
    )


def _scan_out_of_fold(sample_df: DataFrame, lexicons: Sequence[Lexicon]) -> list[Row]:
    """Collect the out-of-fold segment ``scores`` of each document in the size-bounded sample."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            for fold, lexicon in enumerate(lexicons):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                scans = list(lexicon.scan(fold_batch["text"]))
                scores = [
                    [passage.log_odds for passage in scan.passages] for scan in scans
                ]
                yield (
                    fold_batch.select(["doc_id", "toxic"])
                    .append_column(
                        "n_tokens",
                        pa.array([scan.n_tokens for scan in scans], pa.int64()),
                    )
                    .append_column("scores", pa.array(scores, pa.list_(pa.float64())))
                )

    scores_df = sample_df.mapInArrow(
        scan_batches, "doc_id long, toxic boolean, n_tokens long, scores array<double>"
    )
    return sorted(scores_df.where("n_tokens > 0").collect())


def _compute_evidence(
    scores: Sequence[float], n_tokens: int, null_model: ChanceSegments
) -> float:
    """Sum the surprisal of the significant segments (or the best one if none); asinh compresses large sums."""
    significant_scores = [
        score
        for score in scores
        if null_model.p_value(score, n_tokens) <= SIGNIFICANCE_LEVEL
    ]
    selected_scores = significant_scores or [max(scores, default=0.0)]
    return math.asinh(
        sum(null_model.surprise(score, n_tokens) for score in selected_scores)
    )


def _calibrate(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return its intercept and slope.

    The prior assigns even odds to a borderline significant passage and only matters for small samples.
    """
    design_matrix = np.column_stack([np.ones(len(evidence)), evidence])
    prior_mean = np.array([-4.0, 2.0])
    prior_precision = np.array([0.5, 4.0])
    weights = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (is_toxic - probabilities) - prior_precision * (
            weights - prior_mean
        )
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + np.diag(prior_precision)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))
