"""Range partitioning that splits the rows of hot keys into ranges of roughly equal size.

Spark processes each window partition in a single task, so a key with a third of the rows would
stall the job. One sampling pass detects these keys and picks range boundaries in their sort order.
The boundaries only affect load balancing: any choice of them gives the same results.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A key is hot if it has more rows than the average task, or than this session setting.
HOT_ROWS_SETTING = "spark.againcast.hotKeyRows"
DEFAULT_HOT_ROWS = 200_000

MIN_ROWS_PER_RANGE = 5_000
MAX_ROWS_PER_RANGE = 100_000
RANGES_PER_TASK = 16
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 20

# Spark adds the partition index to the seed, so the second sample's seed must be far from the first.
_SECOND_SEED = 2**40

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks the session is configured to use for a shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def sample_rate(spark: SparkSession) -> float:
    """Return a sampling fraction sufficient for the smallest ranges, so the row count need not be known."""
    return min(
        SAMPLES_PER_RANGE / min(MIN_ROWS_PER_RANGE, _hot_key_threshold(spark)), 1.0
    )


def sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(sample_rate(df.sparkSession), seed=0)


@dataclass(frozen=True)
class Ranges:
    """Range boundaries in each hot key's sort order, capped at roughly ``MAX_RANGES`` for any input.

    ``row_count`` is the table's row count as estimated from the sample.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot_hashes: tuple[int, ...] = ()
    cuts: tuple[str, ...] = ()
    cut_type: str = ""
    row_count: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Ranges":
        """Compute boundaries by sampling ``df``, which may be a cheaper table with the same distribution."""
        return cls.of_sample(sample_rows(df.select(*keys, *order_by)), keys, order_by)

    @classmethod
    def of_sample(
        cls, sample_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Ranges":
        """Compute boundaries and estimate the row count from ``sample_rows`` output, evaluating it only once."""
        try:
            return cls._planned(sample_df.persist(), keys, order_by)
        finally:
            sample_df.unpersist()

    @classmethod
    def _planned(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Ranges":
        keys = tuple(keys)
        order_by = tuple(order_by)
        spark = df.sparkSession
        num_rows = round(df.count() / sample_rate(spark))
        num_tasks = task_count(spark)
        threshold = _hot_key_threshold(spark)
        target_ranges = min(
            max(RANGES_PER_TASK * num_tasks, num_rows // MAX_ROWS_PER_RANGE), MAX_RANGES
        )
        range_size = max(num_rows // target_ranges, min(MIN_ROWS_PER_RANGE, threshold))
        if num_rows < 2 * range_size:
            return cls(keys, order_by, row_count=num_rows)

        step = min(SAMPLES_PER_RANGE, range_size)
        subsample_df = df.sample(
            min(step / range_size / sample_rate(spark), 1.0), seed=_SECOND_SEED
        )
        sort_keys_df = subsample_df.select(_sort_key(keys, order_by).alias("point"))
        position = F.row_number().over(
            Window.partitionBy("point.key_hash").orderBy("point")
        )
        boundaries = sorted(
            sort_keys_df.withColumn("position", position)
            .where(F.col("position") % step == 0)
            .select(
                "point.key_hash",
                "position",
                F.to_json("point", _JSON_OPTIONS).alias("point"),
            )
            .collect()
        )
        range_counts = Counter(boundary.key_hash for boundary in boundaries)
        hot_hashes = {
            key
            for key, n in range_counts.items()
            if n * range_size >= min(num_rows // num_tasks, threshold)
        }
        return cls(
            keys,
            order_by,
            hot_hashes=tuple(sorted(hot_hashes)),
            cuts=tuple(
                boundary.point
                for boundary in boundaries
                if boundary.key_hash in hot_hashes
            ),
            cut_type=sort_keys_df.schema["point"].dataType.simpleString(),
            row_count=num_rows,
        )

    @property
    def has_heavy_ties(self) -> bool:
        """Whether rows with identical key and sort values, which cannot be split, fill an entire range."""
        return len(set(self.cuts)) < len(self.cuts)

    def is_hot(self) -> Column:
        hashes = ", ".join(f"{value}L" for value in self.hot_hashes)
        return F.expr(f"{_key_hash(self.keys)} IN ({hashes})" if hashes else "false")

    def assign(self, df: DataFrame, range_col: str) -> DataFrame:
        """Add a range ID that increases with the sort order within a hot key and is 0 for other keys.

        The ID is the number of boundaries below the row, found by binary search. Each search step is
        a separate projection, which keeps the search within Spark's generated code.
        """
        result_df = df.withColumn(range_col, F.lit(0))
        if not self.cuts:
            return result_df
        result_df = result_df.withColumn(
            "_point", F.when(self.is_hot(), _sort_key(self.keys, self.order))
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints_json = F.lit(
                f"[{','.join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])}]"
            )
            midpoint = F.get(
                F.from_json(midpoints_json, f"array<{self.cut_type}>", _JSON_OPTIONS),
                range_col,
            )
            is_above = F.when(F.col("_point") > midpoint, 1).otherwise(0)
            result_df = result_df.withColumn(range_col, F.col(range_col) * 2 + is_above)
        return result_df.drop("_point")


def _hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def _sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.expr(f"struct({_key_hash(keys)} AS key_hash, {', '.join(order_by)})")
