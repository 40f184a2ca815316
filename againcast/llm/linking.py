"""Verify texts that share a bucket by exact Jaccard similarity, and cluster the matches.

Candidate pairs are never materialized as rows. Buckets with the same minimum item, which for near
duplicates is most of them, form a *block* (the ``arena`` column), and a text is shuffled once per block.
Within a block, one matrix product computes all overlaps, and only a spanning forest of the links is
returned (see ``tiles``). A block too large for one task is split into *slices*, and each *tile* (a pair
of slices) is verified independently. In very large blocks, a linear sweep first finds the largest
cluster. Its members are marked ``joined`` and need not be compared with each other; the rest are *open*.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from againcast.llm.components import connected_components
from againcast.llm.shingles import SimilaritySettings
from againcast.llm.staging import salted_lookup, materialize
from againcast.llm.tiles import MEMBER_COLUMNS, verify_tiles
from againcast.operators.keyed import lookup_join, top_per_key

# Per-row overhead added to a text's shingle count, so slices of short texts also have a bounded row count.
ROW_WEIGHT = 256

# Blocks with more slices than this are first swept against NUM_PIVOTS pivots. This does not affect results.
MIN_SLICES_FOR_SWEEP = 8
NUM_PIVOTS = 16


def cluster_items(
    items: DataFrame,
    postings: DataFrame,
    similarity: SimilaritySettings,
    count_links: bool = False,
) -> DataFrame:
    """Return each item's ``key`` with its cluster's minimum ``first`` and total copies (``members``).

    ``items`` must have a unique ``item`` (long) and ``key``, plus ``text``, the shingle set ``size``,
    ``copies`` and a ``first`` column of any orderable type. ``postings`` holds distinct pairs of ``item``
    and ``bucket`` (long). Both should be materialized. With ``count_links``, ``n_links`` counts the other
    copies that each copy links to. This requires verifying every tile, so it is quadratic in the number
    of distinct texts in a cluster.
    """
    block_items = _assign_blocks(items, postings).withColumn("joined", F.lit(False))
    slice_counts = _compute_slice_counts(block_items, similarity)
    sweep_roots = None
    is_large = F.col("open_slices") > MIN_SLICES_FOR_SWEEP
    if not count_links and not slice_counts.where(is_large).isEmpty():
        sliced = _assign_slices(block_items, slice_counts).where("open_slices > 1")
        sweep_roots = connected_components(
            verify_tiles(_with_pivots(sliced.where(is_large)), similarity)
        )
        block_items = _mark_largest_clusters_joined(
            block_items, _with_roots(sliced.select("arena", "item"), sweep_roots)
        )
        slice_counts = _compute_slice_counts(block_items, similarity)

    verified = verify_tiles(
        _replicate_to_tiles(_assign_slices(block_items, slice_counts)), similarity
    )
    edges = verified.select("node", "root")
    roots = connected_components(
        edges if sweep_roots is None else edges.union(sweep_roots)
    )
    item_roots = materialize(
        _with_roots(items.select("item", "key", "copies", "first"), roots)
    )
    clusters = item_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("members")
    )
    clustered = salted_lookup(
        item_roots.drop("first"), clusters, "root", spread_by="item"
    )
    if not count_links:
        return clustered.select("key", "first", "members")
    link_counts = verified.groupBy(F.col("node").alias("item")).agg(
        F.sum("n_links").alias("to_others")
    )
    n_links = "coalesce(to_others, 0) + copies - 1 AS n_links"
    return clustered.join(link_counts, "item", "left").selectExpr(
        "key", "first", "members", n_links
    )


def _assign_blocks(items: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per item and block. ``seats`` lists all the item's shared buckets and their blocks."""
    buckets = postings.groupBy("bucket").agg(
        F.min("item").alias("arena"), F.count("*").alias("members")
    )
    shared_postings = salted_lookup(
        postings, buckets.where("members > 1"), "bucket", spread_by="item"
    )
    item_buckets = shared_postings.groupBy("item").agg(
        F.collect_list(F.struct("bucket", "arena")).alias("seats")
    )
    members = materialize(items.join(item_buckets, "item").select(*MEMBER_COLUMNS))
    return members.withColumn("arena", F.explode(F.array_distinct("seats.arena")))


def _compute_slice_counts(
    block_items: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute the number of open and joined slices for each block that needs more than one tile."""
    weight = f"least((size + {ROW_WEIGHT}) / {similarity.slice_weight}, 1)"
    slice_counts = block_items.groupBy("arena").agg(
        F.expr(f"ceil(sum(IF(joined, 0, {weight}))) AS open_slices"),
        F.expr(f"ceil(sum(IF(joined, {weight}, 0))) AS joined_slices"),
    )
    return materialize(slice_counts.where("open_slices > 2 OR joined_slices > 0"))


def _assign_slices(block_items: DataFrame, slice_counts: DataFrame) -> DataFrame:
    """Hash-partition each block's items into slices, numbering the open slices first."""
    with_counts = salted_lookup(
        block_items, slice_counts, "arena", spread_by="item", how="left"
    )
    slice_expr = "IF(joined, open_slices + pmod(xxhash64(item), joined_slices), pmod(xxhash64(item), open_slices))"
    return with_counts.fillna({"open_slices": 1, "joined_slices": 0}).withColumn(
        "slice", F.expr(slice_expr)
    )


def _replicate_to_tiles(sliced: DataFrame) -> DataFrame:
    """Replicate rows to their tiles. Open slices pair with all slices, joined slices only with open ones."""
    n_partners = F.expr("IF(joined, open_slices, open_slices + joined_slices)")
    partners = F.when(n_partners > 0, F.sequence(F.lit(0), n_partners - 1))
    return sliced.withColumn("partner", F.explode(partners))


def _with_pivots(sliced: DataFrame) -> DataFrame:
    """Build one tile per slice, adding the block's pivots (the items with the most shared buckets)."""
    top_items = top_per_key(
        sliced, ["arena"], [F.size("seats").desc(), F.asc("item")], NUM_PIVOTS, "rank"
    )
    pivots = top_items.groupBy("arena").agg(
        F.collect_list(F.struct(*MEMBER_COLUMNS)).alias("pivots")
    )
    slices = sliced.select("arena", "slice").distinct()
    slice_pivots = salted_lookup(
        materialize(slices), pivots, "arena", spread_by="slice"
    )
    pivot_rows = slice_pivots.select("arena", "slice", F.inline("pivots"))
    return (
        sliced.select(*pivot_rows.columns)
        .union(pivot_rows)
        .withColumn("partner", F.col("slice"))
    )


def _mark_largest_clusters_joined(
    block_items: DataFrame, item_roots: DataFrame
) -> DataFrame:
    cluster_sizes = item_roots.groupBy("arena", "root").count()
    largest = cluster_sizes.groupBy("arena").agg(
        F.max_by("root", F.struct("count", "root")).alias("root")
    )
    members = lookup_join(item_roots, largest, ["arena", "root"], "inner")
    flags = materialize(members.selectExpr("arena", "item", "true AS joined"))
    return (
        block_items.drop("joined")
        .join(flags, ["arena", "item"], "left")
        .fillna({"joined": False})
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "item"), "item", "left")
    return joined.withColumn("root", F.coalesce("root", "item"))
