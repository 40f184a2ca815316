"""Staging tables and skew-resistant joins for corpus-wide operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.operators.ranges import task_count
from againcast.sources.scratch import scratch_path

# Caps the keys collected to the driver for salting. Any other key has less than 1/1,024 of the rows.
MAX_HOT_KEYS = 1024
ROWS_PER_SALT = 128

COPIES_PER_BLOCK = 100_000

# Rows can be as large as a document, and a reader may hold an entire decompressed row group in memory.
ROW_GROUP_BYTES = 16_000_000

# Applied during staging writes: clean up shuffle files afterwards and send Python small Arrow batches.
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory, which survives executor loss, and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, "corpus")
    with _temporary_conf(spark, _STAGING_CONF):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key, salting hot keys.

    Rows with hot keys are distributed across tasks by a hash of ``spread_by``, and the lookup row is
    replicated for each salt. The keys of ``df`` are scanned twice, so materialize expensive inputs first.
    """
    n_salts = _compute_salt_counts(df, join_key)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_df = lookup_df.withColumn("_salts", n_salts).selectExpr(
        "*", "explode(sequence(0, _salts - 1)) AS _salt"
    )
    return salted_df.join(replicated_df.drop("_salts"), [join_key, "_salt"], how).drop(
        "_salt"
    )


def _compute_salt_counts(df: DataFrame, join_key: str) -> Column:
    """Return the number of salts per key. Hot keys are identified by hash; a collision only adds salts."""
    key_hash = f"xxhash64({join_key})"
    n_salts = F.least(
        F.floor(F.col("count") / ROWS_PER_SALT), F.lit(task_count(df.sparkSession))
    )
    key_counts = df.groupBy(F.expr(f"{key_hash} AS key")).count().where(n_salts > 1)
    hot_key_salts = dict(
        key_counts.orderBy(F.desc("count")).select("key", n_salts).take(MAX_HOT_KEYS)
    ) or {0: 1}
    hash_literals = ", ".join(f"{value}L" for value in hot_key_salts)
    map_entries = ", ".join(
        f"{value}L, {count}L" for value, count in hot_key_salts.items()
    )
    return F.expr(
        f"IF({key_hash} IN ({hash_literals}), map({map_entries})[{key_hash}], 1L)"
    )


def replicate_rows(df: DataFrame, count_col: str, spread_by: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing a row's copies across tasks in blocks."""
    last_index = F.col(count_col) - 1
    blocks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_BLOCK)))
    )
    repartitioned_df = blocks.repartition(
        task_count(df.sparkSession), spread_by, "_first"
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + COPIES_PER_BLOCK - 1, last_index)
    )
    return repartitioned_df.withColumn("_copy", F.explode(copy_indices)).drop(
        "_first", "_copy"
    )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
