"""Exact Jaccard self-join of documents, using the grouped prefix join of Bouros, Ge and Mamoulis (2012).

When shingles are sorted by ascending corpus frequency, two similar sets must share one of their first
few shingles, known as the *prefix*. Sets with the same prefix and size get the same result from every
filter, so they are collapsed into one *group*. Group pairs are pruned by length, position and prefix
overlap filters. The remaining groups are expanded into their members for verification.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from againcast.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    lengths_to_parent_indices,
)
from againcast.llm.census import Fingerprints, map_with_corpus_counts
from againcast.llm.corpus import row_key, row_sort_key
from againcast.llm.linking import cluster_items
from againcast.llm.shingles import SimilaritySettings, build_shingle_sets
from againcast.llm.staging import replicate_rows, salted_lookup, materialize

# Pairs are not generated for a shingle that appears in more than this many group prefixes. Each of
# its groups is instead filtered against best-case bounds over the groups that share it.
HOT_TOKEN_THRESHOLD = 32

_BYTES_PER_SHINGLE = 6
_ROW_COLUMNS = ("doc_id", "row_key", "copies", "size")


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each input row.

    Rows are linked if their similarity is at or above the threshold. ``component_id`` is the smallest ID
    in the row's connected component, including its own. ``n_links`` counts its direct links to other rows.
    A text shorter than the shingle size forms one shingle; null, empty or blank text has no shingles and
    is never linked. Rows with duplicate IDs are treated as separate documents. Null IDs are ignored, so
    ``component_id`` is null only if every ID in the component is null.
    """
    columns = ["doc_id", "size AS n_shingles", "first.doc_id AS component_id"]
    if count_links:
        columns.append("coalesce(n_links, 0) AS n_links")
    return replicate_rows(
        _assign_clusters(docs, similarity, count_links), "copies", "row_key"
    ).selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each cluster, preserving all columns.

    Ties are broken by a hash of the text. Exact duplicates are reduced to one row, even if they have no words.
    """
    duplicate_keys = materialize(
        _assign_clusters(docs, similarity)
        .where("row_key != first.row_key")
        .select("row_key")
    )
    keyed = docs.select(row_key(), F.struct("*").alias("document"))
    return (
        keyed.dropDuplicates(["row_key"])
        .join(duplicate_keys, "row_key", "left_anti")
        .select("document.*")
    )


def _assign_clusters(
    docs: DataFrame, similarity: SimilaritySettings, count_links: bool = False
) -> DataFrame:
    """Return each distinct row with its cluster representative in the ``first`` column."""
    prefixes = _compute_prefixes(docs, similarity)
    candidates = prefixes.where("key IS NOT NULL")
    distinct_sets = candidates.groupBy("key").agg(
        *[F.first(name).alias(name) for name in ("text", "size", "prefix")],
        F.sum("copies").alias("copies"),
        F.min(row_sort_key()).alias("first"),
    )
    group_key = F.unhex(
        F.md5(F.concat_ws(",", "size", F.col("prefix").cast("array<string>")))
    )
    sets = materialize(
        distinct_sets.withColumns(
            {"item": F.monotonically_increasing_id(), "group": group_key}
        )
    )

    groups = materialize(
        sets.select("group", "size", "prefix").dropDuplicates(["group"])
    )
    members = salted_lookup(
        sets, _build_candidate_groups(groups, similarity), "group", spread_by="item"
    )
    postings = materialize(members.select("item", F.explode("tokens").alias("bucket")))
    clusters = cluster_items(sets, postings, similarity, count_links)

    clustered = salted_lookup(
        candidates.select(*_ROW_COLUMNS, "key"), clusters, "key", spread_by="row_key"
    )
    singletons = prefixes.where("key IS NULL").select(
        *_ROW_COLUMNS, row_sort_key().alias("first")
    )
    return clustered.unionByName(singletons, allowMissingColumns=True)


def _compute_prefixes(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute the shingle set ``size`` and ``prefix`` of each distinct row.

    Shingles that occur only once in the corpus are removed from ``prefix``. The set's ``key`` and the
    ``text`` are populated only if the remaining prefix is non-empty.
    """
    num, denom = similarity.ratio

    def fingerprint(texts: pa.ChunkedArray) -> Fingerprints:
        shingles, offsets = build_shingle_sets(texts, similarity.shingle_words)
        return Fingerprints(
            shingles, lengths_to_parent_indices(np.diff(offsets)), details=offsets
        )

    def build_prefix_table(
        chunk: pa.Table, fingerprints: Fingerprints, counts: np.ndarray
    ) -> pa.Table:
        shingles = fingerprints.values
        offsets = fingerprints.details
        sizes = np.diff(fingerprints.details)
        lengths = np.minimum(sizes * (denom - num) // denom + 1, sizes)
        n_unique = np.minimum(
            np.diff(lengths_to_offsets(counts == 1)[offsets]), lengths
        )
        prefixes = [shingles[:0]]
        keys = [None] * len(sizes)
        for row in np.flatnonzero(n_unique < lengths).tolist():
            row_slice = slice(offsets[row], offsets[row + 1])
            frequency_order = np.argsort(counts[row_slice], kind="stable")
            prefixes.append(
                shingles[row_slice][frequency_order[n_unique[row] : lengths[row]]]
            )
            keys[row] = xxhash.xxh3_128_digest(shingles[row_slice])
        return pa.table(
            {
                **{name: chunk[name] for name in ("doc_id", "row_key", "copies")},
                "size": sizes,
                "key": pa.array(keys, pa.binary()),
                "prefix": build_list_array(
                    np.concatenate(prefixes).view(np.int64),
                    lengths_to_offsets(lengths - n_unique),
                ),
                "text": pc.if_else(n_unique < lengths, chunk["text"], None),
            }
        )

    schema = "doc_id long, row_key binary, copies long, size long"
    schema += ", key binary, prefix array<long>, text string"
    return map_with_corpus_counts(
        docs, fingerprint, build_prefix_table, schema, _BYTES_PER_SHINGLE
    )


def _build_candidate_groups(
    groups: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each candidate group's ``tokens``, the bucket keys for comparisons within and across groups."""
    num, denom = similarity.ratio
    groups = groups.withColumn(
        "suffix", F.expr(f"size - (size * {denom - num} div {denom} + 1)")
    )
    postings = groups.selectExpr(
        "group", "size", "suffix", "posexplode(reverse(prefix)) AS (later, token)"
    )
    postings = postings.withColumn("rest", F.col("suffix") + F.col("later"))
    can_match_within_group = (
        f"{num + denom} * (suffix + size(prefix)) >= {2 * num} * size"
    )

    # Upper bound on the size of a matching set, assuming this is the first shingle the two sets share.
    postings = postings.withColumn(
        "reach", F.expr(f"{num + denom} * (rest + 1) div {num} - size")
    )
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("groups"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    hot_tokens = materialize(token_stats.where(F.col("groups") > HOT_TOKEN_THRESHOLD))
    flagged = salted_lookup(
        postings, hot_tokens, "token", spread_by="group", how="left"
    )
    hot_postings = flagged.where("groups IS NOT NULL")
    cold_postings = flagged.where("groups IS NULL")
    hot_counts = hot_postings.groupBy("group").agg(F.count("*").alias("n_crowded"))

    tokens = (
        _find_candidate_pairs(
            cold_postings.join(hot_counts, "group", "left").fillna({"n_crowded": 0}),
            similarity,
        )
        .union(
            hot_postings.where("size <= most_reach AND least_size <= reach").select(
                "group", "token"
            )
        )
        .union(
            groups.where(can_match_within_group).select("group", F.xxhash64("group"))
        )
    )
    return tokens.groupBy("group").agg(F.collect_set("token").alias("tokens"))


def _find_candidate_pairs(
    postings: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """For each pair that passes the filters, return one row per group with a ``token`` they share."""
    num, denom = similarity.ratio
    entry = F.struct(
        F.struct("group", "size", "suffix", "n_crowded").alias("owner"), "rest"
    )
    sizes = "one.owner.size, other.owner.size"
    is_candidate = f"one.owner < other.owner AND {denom} * least({sizes}) >= {num} * greatest({sizes})"
    pairs = (
        postings.groupBy("token")
        .agg(F.collect_list(entry).alias("entries"))
        .selectExpr("token", "entries", "explode(entries) AS one")
        .selectExpr(
            "token",
            "one",
            f"explode(filter(entries, other -> {is_candidate})) AS other",
        )
        .groupBy(F.col("one.owner").alias("a"), F.col("other.owner").alias("b"))
        .agg(
            F.count("*").alias("common"),
            F.min(F.least("one.rest", "other.rest")).alias("after_last"),
            F.min("token").alias("token"),
        )
    )
    # Any other shared shingle is either a hot token, or follows the last common one and is in a suffix.
    max_extra_overlap = "least(a.n_crowded, b.n_crowded) + least(after_last, greatest(a.suffix, b.suffix))"
    candidates = pairs.where(
        f"{num + denom} * (common + {max_extra_overlap}) >= {num} * (a.size + b.size)"
    )
    return candidates.selectExpr("explode(array(a.group, b.group)) AS group", "token")
