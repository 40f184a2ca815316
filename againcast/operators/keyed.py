"""Per-key deduplication, top-N selection and lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_HASH = "_key_hash"


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``KEY_HASH`` column to use as the leading key wherever Spark sorts by ``keys``.

    Sorting is fast when rows differ in their eight-byte sort prefix. IDs such as ``user_00001234``
    share a prefix, but their hashes do not.
    """
    return df.withColumn(KEY_HASH, F.xxhash64(*keys))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with nulls lowest. Rows are deduplicated map-side first."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    output_cols = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return (
        with_key_hash(df, keys)
        .groupBy(KEY_HASH, *keys)
        .agg(latest_row)
        .select(*output_cols)
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit within each task before the shuffle.
    Above it, a first pass salted with the input partition ID has the same effect.
    """

    def rank_and_limit(input_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(KEY_HASH, *partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)

    hashed_df = with_key_hash(df, keys)
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = hashed_df.withColumn("_salt", F.spark_partition_id())
        hashed_df = rank_and_limit(salted_df, [*keys, "_salt"]).drop("_salt")
    return rank_and_limit(hashed_df, keys).drop(KEY_HASH)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with at most one row per join key.

    Adaptive query execution broadcasts the lookup table if it is small at runtime, and otherwise
    splits the skewed join partitions. Splitting requires both sides to come directly from the join's
    own shuffles, which is not the case for a table just aggregated by the same keys. Adding a hash
    to the join keys forces Spark to plan those shuffles.
    """
    join_hash = F.xxhash64(F.lit("join"), *keys)
    left_df = df.withColumn("_join_hash", join_hash)
    right_df = lookup_df.withColumn("_join_hash", join_hash)
    return left_df.join(right_df, ["_join_hash", *keys], how).drop("_join_hash")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key appears in ``other_df``."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi").select(
        *df.columns
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key does not appear in ``other_df``."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti").select(
        *df.columns
    )
