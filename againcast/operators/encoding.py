"""Label encoding for string columns whose cardinality may be as high as the row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from againcast.operators.keyed import lookup_join
from againcast.operators.ranges import Ranges
from againcast.operators.running import with_row_number
from againcast.sources.scratch import stage

NULL_PLACEHOLDER = "nan"


def string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def build_string_encodings(df: DataFrame) -> DataFrame:
    """Return each string column's distinct values with their row counts and dense codes in sorted order."""
    columns = string_columns(df)
    if not columns:
        raise ValueError("The table has no text column to encode")
    strings_df = df.select(*[_fill_null_string(name).alias(name) for name in columns])
    vocabulary_df = stage(
        strings_df.unpivot([], columns, "column_name", "text_value")
        .groupBy("column_name", "text_value")
        .agg(F.count("*").alias("row_count"))
    )
    ranges = Ranges.of(vocabulary_df, ["column_name"], ["text_value"])
    return with_row_number(vocabulary_df, ranges, "position").selectExpr(
        "column_name", "text_value", "position - 1 AS code", "row_count"
    )


def encode_strings(
    df: DataFrame, encodings_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Replace the strings in ``columns`` with their codes. Unseen values become null."""
    encoded_df = df
    for name in columns:
        lookup_df = encodings_df.where(F.col("column_name") == name)
        lookup_df = lookup_df.selectExpr("text_value AS _text", "code AS _code")
        joined_df = lookup_join(
            encoded_df.withColumn("_text", _fill_null_string(name)),
            lookup_df,
            ["_text"],
        )
        encoded_df = joined_df.withColumn(name, F.col("_code")).select(*df.columns)
    return encoded_df


def _fill_null_string(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(NULL_PLACEHOLDER))
