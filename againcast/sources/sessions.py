"""Per-job Spark sessions tuned to keep partitions small as tables grow.

Spark sizes partitions by compressed bytes. Rows of IDs and counts expand tenfold or more in a sort
or hash table, so jobs that process them need smaller partitions than the default.
"""

from pyspark.sql import SparkSession

from againcast.sources.folders import Location

STORED_BYTES_PER_PARTITION = 4 * 2**20

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_SMALL_PARTITION_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def with_small_partitions(spark: SparkSession) -> SparkSession:
    """Create a session that inherits the given session's config and defaults to small partitions."""
    session = spark.newSession()
    for key, value in (_SMALL_PARTITION_DEFAULTS | spark.conf.getAll).items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def scale_shuffle_partitions(spark: SparkSession, location: str) -> None:
    """Scale up the initial shuffle partition count to fit the table size; AQE coalesces small partitions."""
    current = int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    spark.conf.set(
        _INITIAL_PARTITIONS_SETTING,
        max(current, Location(spark, location).size() // STORED_BYTES_PER_PARTITION),
    )
