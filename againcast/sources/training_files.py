"""Read and write training tables as CSV files for tools outside Spark.

The five aggregate features use the same names as in cache payloads, such as ``COUNT(events)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from againcast.operators.keyed import lookup_join
from againcast.schemas import (
    FEATURES,
    LABEL,
    LONG_FEATURE_NAMES,
    PAIR_KEYS,
    TRAINING_FILE,
)
from againcast.sources.csv_exports import QUOTE_OPTIONS, write_csv
from againcast.sources.folders import Location
from againcast.sources.scratch import stage
from againcast.validation import require_columns

# Feature-side and label-side product columns in files whose labels were joined on user ID only.
FEATURE_PRODUCT = "product_id_x"
LABEL_PRODUCT = "product_id_y"


def write_training_file(examples: DataFrame, location: str) -> None:
    casts = {
        name: F.col(name).cast("string")
        for name, dtype in examples.dtypes
        if dtype == "timestamp_ntz"
    }
    write_csv(
        examples.withColumns(casts).withColumnsRenamed(LONG_FEATURE_NAMES), location
    )


def read_training_file(
    spark: SparkSession, location: str, multi_line: bool = False
) -> DataFrame:
    """Read all records into the ``TRAINING_FILE`` schema, setting ``reject_reason`` on invalid examples.

    Unparseable values become null and are counted in ``unreadable_values``. Records with the wrong
    number of fields keep their ``record_text``. If ``row_id`` is absent, it is generated in file order.
    With ``multi_line``, quoted fields may contain line breaks, but each file is read by a single task.
    """
    if not Location(spark, location).exists():
        raise FileNotFoundError(f"No training file at {location}")
    # With a nullValue that never occurs, unquoted empty fields are null and quoted ones are empty strings.
    reader = spark.read.options(
        header=True, multiLine=multi_line, nullValue="\0", **QUOTE_OPTIONS
    )
    raw_schema = reader.csv(location).schema.add("record_text", "string")
    raw = reader.schema(raw_schema).csv(
        location, columnNameOfCorruptRecord="record_text"
    )
    raw = raw.withColumnsRenamed(
        {long_name: name for name, long_name in LONG_FEATURE_NAMES.items()}
    )
    if is_fanned_out := {FEATURE_PRODUCT, LABEL_PRODUCT} <= set(raw.columns):
        raw = raw.withColumnRenamed(FEATURE_PRODUCT, "product_id")
    require_columns(raw, [*PAIR_KEYS, *FEATURES, LABEL], location)
    defaults = {
        "row_id": F.monotonically_increasing_id(),
        "cutoff_time": F.lit(None),
        LABEL_PRODUCT: F.col("product_id"),
    }
    raw = raw.withColumns(
        {name: value for name, value in defaults.items() if name not in raw.columns}
    )

    def cast_column(name: str) -> Column:
        # Integers may be written as '3.0', so cast them through decimal first.
        is_integer = TRAINING_FILE[name] in ("int", "bigint")
        value = F.col(name).try_cast("decimal(38,10)") if is_integer else F.col(name)
        return value.try_cast(TRAINING_FILE[name])

    cast_failures = [
        (F.col(name).cast("string") != "") & cast_column(name).isNull()
        for name in TRAINING_FILE
    ]
    records = raw.select(
        *[cast_column(name).alias(name) for name in TRAINING_FILE],
        sum(F.when(condition, 1).otherwise(0) for condition in cast_failures).alias(
            "unreadable_values"
        ),
        "record_text",
        F.when(F.col("record_text").isNotNull(), "field_count")
        .when(~F.col("product_id").eqNullSafe(F.col(LABEL_PRODUCT)), "other_product")
        .alias("reject_reason"),
    )
    return _reject_mismatched_cutoffs(stage(records)) if is_fanned_out else records


def _reject_mismatched_cutoffs(records: DataFrame) -> DataFrame:
    """Reject rows whose five aggregate features were not computed at their user-product pair's cutoff.

    Joining on user ID fans each pair out to the aggregates of all the user's cutoffs, including later ones.
    ``events_count`` (an aggregate) and ``purchase_count`` (a pair feature) both increase with the cutoff,
    so equal ranks identify the same cutoff. If some cutoffs are missing, the aggregates must match the
    pair's purchases and views exactly; a pair that cannot be matched this way yields no example.
    """
    keys = ["user_id", "events_count", "purchase_count"]
    user_window = Window.partitionBy("user_id")
    ranked = records.where("reject_reason IS NULL").select(*keys).distinct()
    for name in keys[1:]:
        ranked = ranked.withColumn(
            f"{name}_rank", F.dense_rank().over(user_window.orderBy(name))
        )
    has_all_cutoffs = F.max("events_count_rank").over(user_window) == F.max(
        "purchase_count_rank"
    ).over(user_window)
    ranks_match = F.when(
        has_all_cutoffs, F.expr("events_count_rank = purchase_count_rank")
    )
    rank_lookup = ranked.select(*keys, ranks_match.alias("is_own"))
    totals_match = "events_count = purchase_count + view_count AND abs(amount_sum - total_spend) < 0.005"
    reject_reason = F.expr(
        f"coalesce(reject_reason, IF(coalesce(is_own, {totals_match}), NULL, 'other_cutoff'))"
    )
    return (
        lookup_join(records, rank_lookup, keys)
        .withColumn("reject_reason", reject_reason)
        .select(*records.columns)
    )
