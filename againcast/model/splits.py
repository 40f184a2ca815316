"""Deterministic data splits that depend only on row values, never on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from againcast.model.inputs import class_counts
from againcast.operators.ranges import Ranges
from againcast.operators.running import with_row_number
from againcast.schemas import LABEL

SEED = 42
TEST_FRACTION = 0.2

IS_TEST = "split_name = 'test'"
IS_TRAIN = "split_name = 'train'"

_HASH_BUCKETS = 1_000_000


def stratified_split(
    examples: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name``, set to 'test' for a random fraction of each label's rows, accurate to one row.

    Rows are numbered in hash order within each label, then sampled at evenly spaced row numbers.
    """
    hashed = examples.withColumn("_draw", F.xxhash64(F.lit(seed), *keys))
    numbered = with_row_number(
        hashed, Ranges.of(hashed, [LABEL], ["_draw", *keys]), "_number"
    )
    fraction_sql = f"CAST({test_fraction} AS decimal(9,8))"
    is_test = F.expr(
        f"floor(_number * {fraction_sql}) > floor((_number - 1) * {fraction_sql})"
    )
    return numbered.select(*examples.columns, _split_name(is_test))


def grouped_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` based on a hash of the key, so that no key appears in both train and test."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_BUCKETS))
    return df.select("*", _split_name(bucket < test_fraction * _HASH_BUCKETS))


def stratified_folds(
    examples: DataFrame, order_by: Sequence[str], folds: int
) -> DataFrame:
    """Add a 1-based ``fold_no``, splitting each label's ordered rows into equal contiguous folds."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    counts = class_counts(examples)
    class_size = f"IF({LABEL} = 1, {counts.get(1, 1)}L, {counts.get(0, 1)}L)"
    numbered = with_row_number(
        examples, Ranges.of(examples, [LABEL], order_by), "_number"
    )
    return numbered.selectExpr(
        *examples.columns,
        f"int({folds} * (_number - 1) div {class_size} + 1) AS fold_no",
    )


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train").alias("split_name")
