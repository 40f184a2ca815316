"""Prepares model inputs from a training table and computes its summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.scores import finite_or_null, finite_or_zero
from againcast.jobs import Report, job, overwrite_table
from againcast.operators.encoding import (
    build_string_encodings,
    string_columns,
    encode_strings,
)
from againcast.schemas import LABEL, PAIR_KEYS
from againcast.sources.tables import read_table
from againcast.validation import require_columns

ID_COLUMNS = ("row_id", *PAIR_KEYS, "cutoff_time")

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def filter_labelled(df: DataFrame) -> DataFrame:
    return df.where(f"{LABEL} IN (0, 1)")


def read_examples(spark: SparkSession, location: str) -> DataFrame:
    """Read a training table and keep the rows labelled 0 or 1."""
    df = read_table(spark, location)
    require_columns(df, [LABEL, *get_key_columns(df)], location)
    return filter_labelled(df)


def get_key_columns(examples: DataFrame) -> list[str]:
    """Return the columns that identify an example and define the table's sort order."""
    return ["row_id"] if "row_id" in examples.columns else [*PAIR_KEYS, "cutoff_time"]


def get_feature_names(examples: DataFrame) -> list[str]:
    """Return all column names except the identifiers and the label, in schema order."""
    return [name for name in examples.columns if name not in (*ID_COLUMNS, LABEL)]


def build_training_matrix(examples: DataFrame) -> DataFrame:
    """Assemble each example's features into an array, replacing invalid values with 0 and counting them."""
    feature_values = F.array(
        *[finite_or_null(name) for name in get_feature_names(examples)]
    )
    return examples.withColumn("_values", feature_values).selectExpr(
        *get_key_columns(examples),
        "transform(_values, value -> coalesce(value, 0D)) AS feature_values",
        LABEL,
        "size(_values) - size(array_compact(_values)) AS replaced_count",
    )


def impute_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast each feature to double, imputing 0 for null, NaN or infinite values and missing columns."""
    available_columns = set(df.columns)
    return df.withColumns(
        {
            name: finite_or_zero(name) if name in available_columns else F.lit(0.0)
            for name in features
        }
    )


def class_counts(examples: DataFrame) -> dict[int, int]:
    """Return the row count for each label present in the data."""
    counts = examples.selectExpr(
        f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
    ).first()
    return {label: count for label, count in enumerate(counts) if count}


def compute_class_weights(examples: DataFrame) -> DataFrame:
    """Compute each label's row count, fraction of rows and balanced class weight."""
    counts_df = examples.selectExpr(
        f"array(count_if({LABEL} = 0), count_if({LABEL} = 1)) AS counts",
        "count(1) AS total",
    )
    return (
        counts_df.select("*", F.posexplode("counts").alias(LABEL, "row_count"))
        .where("row_count > 0")
        .selectExpr(
            LABEL,
            "row_count",
            "row_count / total AS row_share",
            "total / (size(array_remove(counts, 0L)) * row_count) AS class_weight",
        )
    )


def summarize_features(examples: DataFrame) -> DataFrame:
    """Compute valid and invalid value counts, exact min/max and approximate quantiles per feature and label."""
    feature_names = get_feature_names(examples)
    features_df = examples.select(
        LABEL, *[finite_or_null(name).alias(name) for name in feature_names]
    )
    quantiles_expr = (
        f"percentile_approx(value, array(0.01, 0.5, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        features_df.unpivot(LABEL, feature_names, "feature_name", "value")
        .groupBy("feature_name", LABEL)
        .agg(
            F.expr("count(value) AS finite_count"),
            F.expr("count_if(value IS NULL) AS unusable_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            *[
                F.expr(f"{quantiles_expr}[{i}] AS {name}")
                for i, name in enumerate(["p01", "p50", "p99"])
            ],
        )
    )


@job
def encode_text_columns(
    spark: SparkSession, table: str, output: str, codes: str
) -> Report:
    """Encode string columns as dense codes in sorted order, and write the result and the encoding table."""
    df = read_table(spark, table)
    distinct_count = overwrite_table(build_string_encodings(df), codes)["rows"]
    encoded_df = encode_strings(df, read_table(spark, codes), string_columns(df))
    return Report(
        **overwrite_table(encoded_df, output),
        columns=string_columns(df),
        distinct_texts=distinct_count,
    )
