"""Cosine nearest-neighbour search using multi-index hashing (``multi_index``) and exact reranking.

The index is hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause
skew. Each task probes one shard with one block of queries and keeps only their top hits. All shards
are probed with a small radius first, and only queries that need a larger one continue to the next
pass. This avoids wide searches for queries with close neighbours.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from againcast.llm.arrays import build_binary_array, to_byte_buffers
from againcast.llm.corpus import hash_to_uniform
from againcast.llm.multi_index import Coder, IndexSettings, IndexShard
from againcast.llm.staging import materialize
from againcast.operators.keyed import lookup_join, top_per_key
from againcast.validation import require_columns

# Hamming radius of each search pass, as a fraction of the code length in bits.
PASS_RADII = (0.125, 0.25, 1.0)

_QUERIES_PER_BATCH = 256
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "needs": pa.int64(),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index. ``entries`` (``shard``, ``vec_id``, ``embedding``, ``code``) is kept in shared storage."""

    coder: Coder
    entries: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Build an index from the ``vec_id`` and ``embedding`` columns; other columns are ignored.

        Rows are skipped if the id is null, or if the vector is null, all zeros, contains a null or non-finite
        value, or does not have the most common dimension. Empty input produces an index with no matches.
        """
        valid_df = _filter_valid_vectors(vectors)
        dim_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 1)
        valid_df = valid_df.where(F.size("embedding") == dim)
        sample_key = hash_to_uniform(F.lit(settings.seed), "vec_id", "embedding")
        sample = (
            valid_df.where(sample_key < settings.sample_rows / n_rows)
            .orderBy(sample_key)
            .limit(settings.sample_rows)
        )
        coder = Coder.fit(_units(sample.toArrow(), dim), settings)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = coder.encode(_units(batch, dim)).ravel()
                offsets = np.arange(len(batch) + 1) * settings.substrings
                yield batch.append_column("code", build_binary_array(codes, offsets))

        n_shards = math.ceil(n_rows / settings.shard_rows)
        encoded_df = valid_df.distinct().mapInArrow(
            encode, "vec_id long, embedding array<double>, code binary"
        )
        return cls(
            coder,
            materialize(encoded_df.withColumn("shard", _hash_partition_id(n_shards))),
            n_shards,
        )

    def search(self, queries: DataFrame, k: int = 5, recall: float = 0.98) -> DataFrame:
        """Return ``k`` nearest neighbours per query: ``query_id``, 1-based ``rank``, ``vec_id``, cosine ``score``.

        Queries have the same schema as the indexed rows and never match their own id. Ties are broken by
        smallest id, and duplicate ids are returned once with their highest score. The radius grows until
        it covers a vector as similar as the k-th hit with probability ``recall``, so each query returns
        ``k`` results, or all candidates if there are fewer.
        """
        bits = self.coder.layout.bits
        pending = self._askable(queries).withColumn("needs", F.lit(bits))
        top_hits = None
        for radius in (int(fraction * bits) for fraction in PASS_RADII):
            hits = self._probe(
                pending.withColumn("radius", F.least("needs", F.lit(radius))), k, recall
            )
            top_hits = materialize(
                _rank_hits(
                    hits if top_hits is None else hits.union(top_hits.drop("rank")), k
                )
            )
            kth_hits = top_hits.where(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "needs"
            )
            with_radii = lookup_join(
                pending.drop("needs"), kth_hits, ["vec_id"]
            ).fillna({"needs": bits})
            pending = materialize(with_radii.where(F.col("needs") > radius))
            if pending.isEmpty():
                break
        return top_hits.select("query_id", "rank", "vec_id", "score")

    def search_within(self, queries: DataFrame, radius: int, k: int) -> DataFrame:
        """Like ``search``, but rank exactly those vectors whose codes are within a fixed Hamming radius."""
        hits = self._probe(
            self._askable(queries).withColumn("radius", F.lit(radius)), k, recall=None
        )
        return _rank_hits(hits, k).select("query_id", "rank", "vec_id", "score")

    def _askable(self, queries: DataFrame) -> DataFrame:
        return materialize(
            _filter_valid_vectors(queries)
            .where(F.size("embedding") == len(self.coder.mean))
            .distinct()
        )

    def _probe(self, queries: DataFrame, k: int, recall: float | None) -> DataFrame:
        """Return the top hits from each shard. ``needs`` is the search radius required if the hit ranks k-th."""
        coder, dim = self.coder, len(self.coder.mean)

        def probe_shard(entries: pa.Table, block: pa.Table) -> pa.Table:
            codes = (
                to_byte_buffers(entries["code"])[0]
                .view(np.uint16)
                .reshape(-1, coder.layout.substrings)
            )
            shard = IndexShard(
                coder, entries["vec_id"].to_numpy(), _units(entries, dim), codes
            )
            results = []
            for batch in block.to_batches(_QUERIES_PER_BATCH):
                ids = batch["vec_id"].to_numpy()
                vectors = _units(batch, dim)
                radii = batch["radius"].to_numpy()
                hits = shard.nearest(ids, vectors, radii, k, recall)
                query_rows = hits.queries
                required_radii = (
                    coder.radius_for(vectors[query_rows], hits.scores, recall)
                    if recall
                    else radii[query_rows]
                )
                results.append(
                    pa.record_batch(
                        [ids[query_rows], hits.ids, hits.scores, required_radii],
                        _HITS_SCHEMA,
                    )
                )
            return pa.Table.from_batches(results, _HITS_SCHEMA)

        n_blocks = max(1, math.ceil(queries.count() / coder.layout.block_rows))
        blocks = queries.withColumns(
            {
                "block": _hash_partition_id(n_blocks),
                "shard": _explode_partition_ids(self.n_shards),
            }
        )
        shards = self.entries.withColumn("block", _explode_partition_ids(n_blocks))
        cogrouped = shards.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            probe_shard, "query_id long, vec_id long, score double, needs long"
        )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    deduped_hits = hits.groupBy("query_id", "vec_id").agg(
        F.expr("max(score) score"), F.expr("min(needs) needs")
    )
    return top_per_key(
        deduped_hits, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )


def _units(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    """L2-normalise the embeddings, rescaling first to avoid overflow and underflow when squaring."""
    vectors = (
        pa.chunked_array(rows["embedding"])
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dim)
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    require_columns(vectors, ["vec_id", "embedding"], "The table of vectors")
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_finite_nonzero = "exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    return typed_df.where(f"vec_id IS NOT NULL AND {is_finite_nonzero}")


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_partitions - 1)))
