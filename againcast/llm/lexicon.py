"""Token log-odds between toxic and clean documents, under an informative Dirichlet prior.

The prior is the pooled distribution of both classes (Monroe, Colaresi and Quinn 2008). A token is
scored by its full form or by a stem, so unseen forms of a known word still match. All tokens that are
not significantly associated with the toxic class share one negative background score.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from againcast.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffers,
    run_start_mask,
    lengths_to_parent_indices,
    split_batches,
)
from againcast.llm.segments import find_maximal_segments
from againcast.llm.shingles import TokenizedTexts, tokenize_words
from againcast.llm.staging import materialize
from againcast.operators.keyed import top_per_key

STEM_LENGTHS = range(3, 9)
WORD_END = "$"

# Cap each word's count per document so that no single document dominates its log-odds.
MAX_COUNT_PER_DOCUMENT = 3

# A stem is dropped if a single longer form accounts for at least this share of its toxic occurrences.
DOMINANT_SHARE = 0.9

BATCH_BYTES = 4_000_000

_TOKEN_BYTE_MASK = np.array(
    [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
)


@dataclass(frozen=True)
class FeatureSelectionSettings:
    """Settings for selecting up to ``max_features`` words and stems for a lexicon.

    ``prior_share`` is the weight of the prior relative to the sample. A feature needs log-odds of at least
    ``least_log_odds``, at least two toxic documents, and a G-statistic that almost no toxic token would
    reach by chance.
    """

    max_features: int = 20_000
    prior_share: float = 0.02
    least_log_odds: float = 2.0


class Passage(NamedTuple):
    """A maximal scoring segment of a text. Offsets are in code points, and ``end`` is exclusive."""

    start: int
    end: int
    log_odds: float


class ScanResult(NamedTuple):
    n_tokens: int
    passages: list[Passage]


@dataclass(frozen=True)
class Lexicon:
    """Words and stems sorted by descending G-statistic.

    A token gets the log-odds of the first feature it matches, or ``background`` if there is no match.
    """

    features: Sequence[str]
    log_odds: Sequence[float]
    background: float

    def scan(self, texts: pa.Array) -> Iterator[ScanResult]:
        tokens, (data, text_offsets) = _tokenize(texts), to_byte_buffers(texts)
        feature_indices = self._entries(tokens.vocabulary)[tokens.ids]
        match_positions = np.flatnonzero(feature_indices < len(self.features))
        scores = np.asarray(self.log_odds)[feature_indices[match_positions]]
        match_offsets = np.searchsorted(match_positions, tokens.bounds)
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

        def count_code_points(start: int, end: int) -> int:
            return int(
                end
                - start
                - continuation_bytes.searchsorted(end)
                + continuation_bytes.searchsorted(start)
            )

        for i, n_tokens in enumerate(np.diff(tokens.bounds).tolist()):
            match_slice, base = (
                slice(match_offsets[i], match_offsets[i + 1]),
                text_offsets[i],
            )
            segments = find_maximal_segments(
                match_positions[match_slice].tolist(),
                scores[match_slice].tolist(),
                self.background,
            )
            passages = [
                Passage(
                    count_code_points(base, tokens.starts[first]),
                    count_code_points(base, tokens.ends[last]),
                    score,
                )
                for first, last, score in segments
            ]
            yield ScanResult(n_tokens, passages)

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each word's first matching feature, or ``len(features)`` if none matches."""
        features = pa.array(self.features, pa.string())
        indices = [
            pc.index_in(forms, features).fill_null(len(features))
            for forms in _iter_word_forms(vocabulary)
        ]
        return pc.min_element_wise(*indices).to_numpy()


def fit_lexicons(
    sample: DataFrame, n_folds: int, settings: FeatureSelectionSettings
) -> list[Lexicon]:
    """Fit one lexicon with each fold held out, followed by one on the full sample.

    ``sample`` must have the columns ``doc_id``, ``text``, ``toxic`` and ``fold``.
    """
    counts = materialize(
        sample.mapInArrow(
            _count_features,
            "feature string, fold int, toxic boolean, uses long, texts long",
        )
    )
    fold_counts = F.array(*map(_sum_excluding_fold, range(n_folds + 1))).alias(
        "tallies"
    )
    totals = (
        counts.where(F.col("feature").endswith(WORD_END))
        .agg(fold_counts)
        .first()
        .tallies
    )
    n_toxic, n_clean = (
        [(total[label] or 0) + 1.0 for total in totals] for label in ("toxic", "clean")
    )

    candidates = (
        counts.groupBy("feature")
        .agg(fold_counts)
        .select(
            "feature", F.inline(F.filter("tallies", lambda x: x["toxic_texts"] >= 2))
        )
        .withColumn("n_toxic", F.lit(n_toxic)[F.col("left_out")])
        .withColumn("n_clean", F.lit(n_clean)[F.col("left_out")])
    )
    order_by = [F.desc("evidence"), F.asc("feature")]
    top_features = top_per_key(
        _select_toxic_features(candidates, settings),
        ["left_out"],
        order_by,
        settings.max_features,
        "rank",
    )
    rows = sorted(top_features.collect(), key=lambda row: row.rank)
    return [
        _build_lexicon(
            [row for row in rows if row.left_out == fold], n_toxic[fold], n_clean[fold]
        )
        for fold in range(n_folds + 1)
    ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = ["feature", "fold", "toxic"]
    for batch in split_batches(batches, BATCH_BYTES):
        tokens = _tokenize(batch["text"])
        word_doc_keys = tokens.ids * np.int64(len(batch)) + lengths_to_parent_indices(
            np.diff(tokens.bounds)
        )
        pairs, term_counts = np.unique(word_doc_keys, return_counts=True)
        word_ids, doc_indices = np.divmod(pairs, len(batch))
        occurrences = pa.table(
            batch.select(["doc_id", "fold", "toxic"]).take(doc_indices)
        )
        occurrences = occurrences.append_column(
            "uses", pa.array(np.minimum(term_counts, MAX_COUNT_PER_DOCUMENT))
        )
        for forms in _iter_word_forms(tokens.vocabulary):
            rows = occurrences.append_column(
                "feature", forms.take(word_ids)
            ).drop_null()
            per_doc = rows.group_by([*keys, "doc_id"], use_threads=False).aggregate(
                [("uses", "sum")]
            )
            aggregations = [("uses_sum", "sum"), ([], "count_all")]
            counts = per_doc.group_by(keys, use_threads=False).aggregate(aggregations)
            yield from counts.rename_columns([*keys, "uses", "texts"]).to_batches()


def _sum_excluding_fold(fold: int) -> Column:
    return F.expr(f"""struct({fold} AS left_out,
            sum(IF(toxic AND fold != {fold}, uses, 0)) AS toxic,
            sum(IF(NOT toxic AND fold != {fold}, uses, 0)) AS clean,
            sum(IF(toxic AND fold != {fold}, texts, 0)) AS toxic_texts)""")


def _select_toxic_features(
    candidates: DataFrame, settings: FeatureSelectionSettings
) -> DataFrame:
    """Keep features significantly associated with toxicity, adding ``log_odds`` and ``evidence``."""
    pooled = F.col("toxic") + F.col("clean")
    n_pooled = F.col("n_toxic") + F.col("n_clean")

    def log_odds(label: str) -> Column:
        smoothed = F.col(label) + settings.prior_share * pooled
        return F.log(
            smoothed
            / (F.col(f"n_{label}") + settings.prior_share * n_pooled - smoothed)
        )

    def deviance(label: str) -> Column:
        expected = F.col(f"n_{label}") * pooled / n_pooled
        return F.when(
            F.col(label) > 0, 2 * F.col(label) * F.log(F.col(label) / expected)
        ).otherwise(0)

    return (
        candidates.withColumn("log_odds", log_odds("toxic") - log_odds("clean"))
        .withColumn("evidence", deviance("toxic") + deviance("clean"))
        .where(
            (F.col("evidence") >= 2 * F.log("n_toxic"))
            & (F.col("log_odds") >= settings.least_log_odds)
        )
    )


def _build_lexicon(rows: list[Row], n_toxic: float, n_clean: float) -> Lexicon:
    """Build a lexicon, pruning stems dominated by one longer form, then forms with a higher-ranked stem."""
    thresholds = {row.feature: DOMINANT_SHARE * row.toxic for row in rows}
    dominated = {
        stem
        for row in rows
        for stem in _get_stems(row)
        if row.toxic >= thresholds.get(stem, math.inf)
    }
    selected: dict[str, Row] = {}
    for row in rows:
        if row.feature not in dominated and selected.keys().isdisjoint(_get_stems(row)):
            selected[row.feature] = row
    root_features = [
        row for row in selected.values() if selected.keys().isdisjoint(_get_stems(row))
    ]
    toxic_background = 1 - sum(row.toxic for row in root_features) / n_toxic
    clean_background = 1 - sum(row.clean for row in root_features) / n_clean
    return Lexicon(
        list(selected),
        [row.log_odds for row in selected.values()],
        math.log(toxic_background / clean_background),
    )


def _get_stems(row: Row) -> list[str]:
    return [
        row.feature[:length] for length in STEM_LENGTHS if length < len(row.feature)
    ]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, collapsing consecutive duplicates."""
    words = tokenize_words(texts, _TOKEN_BYTE_MASK)
    stripped = pc.replace_substring_regex(
        words.vocabulary.view(pa.string()), r"[^\pL\pN\pM]+", ""
    )
    lowered = pc.utf8_lower(stripped).dictionary_encode()
    ids = lowered.indices.to_numpy()[words.ids]
    keep_mask = run_start_mask(ids) | run_start_mask(
        lengths_to_parent_indices(np.diff(words.bounds))
    )
    return TokenizedTexts(
        lowered.dictionary,
        ids[keep_mask],
        words.starts[keep_mask],
        words.ends[keep_mask],
        lengths_to_offsets(keep_mask)[words.bounds],
    )


def _iter_word_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length, with null where a word is too short."""
    yield pc.binary_join_element_wise(vocabulary, WORD_END, "")
    lengths = pc.utf8_length(vocabulary).to_numpy()
    for length in STEM_LENGTHS:
        yield pc.if_else(
            lengths >= length, pc.utf8_slice_codeunits(vocabulary, 0, length), None
        )
