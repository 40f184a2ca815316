"""Remove exact and near-duplicate paragraphs from a corpus using MinHash LSH.

Each line is a paragraph. Paragraphs that collide in a MinHash band are verified by exact Jaccard
similarity, and only the first paragraph of each connected component is kept.

This misses passages embedded in a longer paragraph or split across short lines, so overlapping
*sections* of the minimum paragraph length are also extracted. Their starts are content-defined
(winnowing; Schleimer, Wilkerson and Aiken 2003), so they align across copies. Sections are too short to
stay similar after an edit and are clustered by exact match. A *unit* is a paragraph or a section.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from againcast.llm.arrays import (
    to_byte_buffers,
    run_start_mask,
    extract_byte_ranges,
    build_list_array,
    concat_ranges,
    split_batches,
    sliding_argmin,
)
from againcast.llm.census import Fingerprints, map_with_corpus_counts
from againcast.llm.corpus import row_sort_key
from againcast.llm.linking import cluster_items
from againcast.llm.minhash import Banding
from againcast.llm.shingles import (
    SimilaritySettings,
    TokenizedTexts,
    hash_shingles,
    tokenize_words,
)
from againcast.llm.spans import remove_spans
from againcast.llm.staging import salted_lookup, materialize

_BYTES_PER_WORD = 6
_BATCH_BYTES = 2_000_000


class _Units(NamedTuple):
    """Word index ranges (end exclusive) within a batch of texts."""

    starts: np.ndarray
    ends: np.ndarray

    def where(self, mask: np.ndarray) -> "_Units":
        return _Units(self.starts[mask], self.ends[mask])

    def owners(self, words: TokenizedTexts) -> np.ndarray:
        return np.searchsorted(words.bounds, self.starts, "right") - 1


def dedup_paragraphs(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    min_words: int = 25,
    recall: float = 0.995,
) -> DataFrame:
    """Return one row per input row, removing all but the first unit of each duplicate cluster from ``text``.

    ``n_repeated`` counts the row's units that belong to a duplicate cluster, including retained first
    occurrences, and ``class_ids`` identifies those clusters. ``removed`` lists the merged removed spans
    (UTF-8 byte offsets, end exclusive), which total ``n_removed`` of the original ``n_bytes`` bytes.

    Duplicates shorter than ``min_words`` are ignored. Sections have exactly that many words, and any
    repeated run twice as long contains one. Pairs at the similarity threshold are found with probability
    ``recall``; identical pairs are always found. Units in a cluster are ordered by id (nulls last, ties
    broken by text hash), then by position. Fully duplicated rows are indistinguishable: they count as
    repeated and all retain the same text. Null or empty text returns ''.
    """
    if min_words < similarity.shingle_words:
        raise ValueError("A unit must have at least the words of one shingle")
    banding = Banding.tuned(similarity.threshold, recall)
    location = F.struct(row_sort_key().alias("row"), "start", "end")
    units = _find_candidate_units(
        docs, similarity.shingle_words, min_words, banding
    ).withColumn("place", location)
    distinct_units = units.groupBy("key", "is_paragraph").agg(
        F.min("place").alias("first"),
        F.sum("copies").alias("copies"),
        F.first("text").alias("text"),
    )
    banded = _with_bands(
        distinct_units.where("is_paragraph"), similarity.shingle_words, banding
    )
    paragraphs = materialize(banded.withColumn("item", F.monotonically_increasing_id()))
    postings = paragraphs.select("item", F.explode("bands").alias("bucket"))
    sections = distinct_units.where("NOT is_paragraph").selectExpr(
        "key", "first", "copies AS members"
    )
    clusters = cluster_items(paragraphs, postings, similarity).unionByName(sections)

    duplicates = salted_lookup(
        units, clusters.where("members > 1"), "key", spread_by="row_key"
    )
    spans = duplicates.groupBy("row_key").agg(
        F.expr("count(1) AS n_repeated"),
        F.expr("sort_array(collect_set(xxhash64(first))) AS class_ids"),
        F.expr("collect_list(IF(place = first, NULL, struct(start, end))) AS spans"),
    )
    return remove_spans(docs, materialize(spans)).selectExpr(
        "doc_id",
        "coalesce(n_repeated, 0) AS n_repeated",
        "coalesce(class_ids, array()) AS class_ids",
        "n_bytes",
        "n_removed",
        "removed",
        "string(kept) AS text",
    )


def _find_candidate_units(
    docs: DataFrame, shingle_size: int, min_words: int, banding: Banding
) -> DataFrame:
    """Return paragraphs that share an LSH band with another, and sections that occur more than once."""

    def compute_fingerprints(texts: pa.ChunkedArray) -> Fingerprints:
        words = tokenize_words(texts)
        shingles = hash_shingles(words.hashes(), words.bounds, shingle_size)
        paragraphs = _split_paragraphs(texts, words, min_words)
        sections = _select_sections(words, shingles, min_words)
        bands = banding.keys(
            shingles, paragraphs.starts, paragraphs.ends - shingle_size + 1
        )
        section_shingles = shingles[
            sections.starts[:, None] + np.arange(min_words - shingle_size + 1)
        ]
        values = np.concatenate([bands.ravel(), section_shingles.sum(axis=1)])
        doc_indices = np.concatenate(
            [np.repeat(paragraphs.owners(words), banding.bands), sections.owners(words)]
        )
        return Fingerprints(
            values, doc_indices, details=(words, shingles, paragraphs, sections)
        )

    def extract_candidates(
        chunk: pa.Table, fingerprints: Fingerprints, counts: np.ndarray
    ) -> pa.Table:
        (words, shingles, paragraphs, sections), (data, offsets) = (
            fingerprints.details,
            to_byte_buffers(chunk["text"]),
        )

        def build_table(units: _Units, is_paragraph: bool) -> pa.Table:
            doc_indices = units.owners(words)
            starts = words.starts[units.starts]
            ends = words.ends[units.ends - 1]
            shingle_ranges = zip(
                units.starts.tolist(),
                (units.ends - shingle_size + 1).tolist(),
                strict=True,
            )
            keys = [
                xxhash.xxh3_128_digest(shingles[start:end], is_paragraph)
                for start, end in shingle_ranges
            ]
            return pa.table(
                {
                    **{
                        name: chunk[name].take(doc_indices)
                        for name in ("doc_id", "row_key", "copies")
                    },
                    "start": starts - offsets[doc_indices],
                    "end": ends - offsets[doc_indices],
                    "is_paragraph": np.full(len(keys), is_paragraph),
                    "key": pa.array(keys, pa.binary()),
                    "text": extract_byte_ranges(
                        data, starts, (ends - starts) * is_paragraph
                    ).view(pa.string()),
                }
            )

        is_shared_band, is_duplicate_section = np.split(
            counts > 1, [len(paragraphs.starts) * banding.bands]
        )
        colliding = paragraphs.where(
            is_shared_band.reshape(-1, banding.bands).any(axis=1)
        )
        return pa.concat_tables(
            [
                build_table(colliding, True),
                build_table(sections.where(is_duplicate_section), False),
            ]
        )

    schema = "doc_id long, row_key binary, copies long, start long, end long"
    schema += ", is_paragraph boolean, key binary, text string"
    bytes_per_key = _BYTES_PER_WORD * min_words / (banding.bands / 2 + 2)
    return map_with_corpus_counts(
        docs, compute_fingerprints, extract_candidates, schema, bytes_per_key
    )


def _split_paragraphs(
    texts: pa.ChunkedArray, words: TokenizedTexts, min_words: int
) -> _Units:
    line_ends = np.flatnonzero(to_byte_buffers(texts)[0] == ord("\n"))
    line_offsets = np.union1d(words.bounds, np.searchsorted(words.starts, line_ends))
    return _Units(line_offsets[:-1], line_offsets[1:]).where(
        np.diff(line_offsets) >= min_words
    )


def _select_sections(
    words: TokenizedTexts, shingles: np.ndarray, length: int
) -> _Units:
    """Start a section at the minimum shingle hash in each window of ``length`` valid start positions.

    In repetitive text where that shingle keeps recurring, sections are thinned so they barely overlap.
    """
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - 2 * length + 2, 0)
    )
    starts = sliding_argmin(shingles, length)[window_starts].astype(np.int64)
    starts = starts[run_start_mask(starts)]
    gaps = np.diff(starts, prepend=-length)
    is_run_start = (
        run_start_mask(shingles[starts]) | run_start_mask(gaps) | (gaps >= length)
    )
    index_in_run = np.arange(len(starts)) - np.maximum.accumulate(
        np.arange(len(starts)) * is_run_start
    )
    keep_mask = (index_in_run % np.maximum(length // gaps, 1) == 0) | np.roll(
        is_run_start, -1
    )
    return _Units(starts, starts + length).where(keep_mask)


def _with_bands(
    paragraphs: DataFrame, shingle_size: int, banding: Banding
) -> DataFrame:
    """Add ``bands`` and the shingle count ``size``. Recomputing band keys is cheaper than shuffling them."""

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            words = tokenize_words(batch["text"])
            starts = words.bounds[:-1]
            ends = words.bounds[1:] - shingle_size + 1
            keys = banding.keys(
                hash_shingles(words.hashes(), words.bounds, shingle_size), starts, ends
            )
            bands = build_list_array(
                keys.ravel().view(np.int64), np.arange(len(batch) + 1) * banding.bands
            )
            yield batch.append_column("size", pa.array(ends - starts)).append_column(
                "bands", bands
            )

    return paragraphs.mapInArrow(
        compute_bands, f"{paragraphs.schema.toDDL()}, size long, bands array<long>"
    )
