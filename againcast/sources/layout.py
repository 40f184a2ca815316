"""Schema enforcement, repartitioning and sorting helpers."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from againcast.functions.times import from_epoch_micros
from againcast.schemas import Schema
from againcast.validation import require_columns

# Parsing parallelism for non-splittable input, such as a single gzip stream or row group. Adds a shuffle.
PARSE_TASKS_SETTING = "spark.againcast.parseTasks"

_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
_TEMPORAL_TYPES = ("date", "timestamp", "timestamp_ntz")


def conform_to_schema(df: DataFrame, schema: Schema, source_name: str) -> DataFrame:
    """Select and cast the schema's columns, converting timezone-aware timestamps to UTC.

    Any type can be cast to string (e.g. numeric IDs); other casts must stay within a type family.
    """
    require_columns(df, schema, source_name)
    dtypes = dict(df.dtypes)

    def cast_column(name: str, target_type: str) -> Column | str:
        if dtypes[name] == target_type:
            return name
        if target_type != "string" and _type_family(dtypes[name]) not in (
            "void",
            _type_family(target_type),
        ):
            raise ValueError(
                f"{source_name} holds {name} as {dtypes[name]}, but it is declared as {target_type}"
            )
        if (dtypes[name], target_type) == ("timestamp", "timestamp_ntz"):
            return from_epoch_micros(F.unix_micros(name)).alias(name)
        return F.col(name).cast(target_type).alias(name)

    if df.dtypes == list(schema.items()):
        return df
    return df.select(
        *[cast_column(name, target_type) for name, target_type in schema.items()]
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition raw records to the partition count in ``PARSE_TASKS_SETTING``, if it is set."""
    num_partitions = df.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    return df.repartition(int(num_partitions)) if num_partitions else df


def salted_sort(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort globally, salting with a hash of the row position to spread duplicate keys across partitions.

    A lower-cardinality salt would compress so well with the duplicates that AQE would coalesce their
    partitions again. The input must be read directly from files so that positions are stable on retry.
    """
    salted = df.withColumn("_salt", F.xxhash64(F.monotonically_increasing_id()))
    return salted.orderBy(*sort_cols, "_salt").drop("_salt")


def _type_family(dtype: str) -> str:
    base_type = re.match(r"\w+", dtype)[0]
    return (
        "number"
        if base_type in _NUMERIC_TYPES
        else "time" if base_type in _TEMPORAL_TYPES else base_type
    )
