"""CSV exports of the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.json_objects import evaluate_once
from againcast.functions.times import format_iso, parse_iso
from againcast.schemas import CSV_LINES, EVENTS
from againcast.sources.folders import Location
from againcast.sources.layout import repartition_for_parsing
from againcast.sources.tables import read_table

HEADER = "user_id,product_id,event_type,amount,timestamp"
QUOTE_OPTIONS = {"quote": '"', "escape": '"'}

# An exportable event has a timestamp, and its IDs and event type are non-empty with no line breaks.
IS_EXPORTABLE = """coalesce(
    user_id <> '' AND product_id <> '' AND event_type <> '' AND event_time IS NOT NULL
    AND concat(user_id, product_id, event_type) NOT RLIKE '[\\r\\n]', false)"""

_RECORD_SCHEMA = ", ".join(
    f"`{name}` string" for name in [*HEADER.split(","), "misshapen"]
)
_PARSE_OPTIONS = {**QUOTE_OPTIONS, "columnNameOfCorruptRecord": "misshapen"}
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"


def write_csv(df: DataFrame, location: str) -> None:
    """Write CSV files with headers to a new directory, preserving whitespace."""
    if Location(df.sparkSession, location).exists():
        raise FileExistsError(f"{location} exists; an export needs a new folder")
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(location, header=True, **QUOTE_OPTIONS, **whitespace_options)


def write_export(events: DataFrame, location: str) -> None:
    records = events.select(*EVENTS).withColumn(
        "event_time", format_iso(F.col("event_time"))
    )
    write_csv(records.toDF(*HEADER.split(",")), location)


def read_export_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read raw CSV records, one per line, from ``.csv`` files or a ``CSV_LINES`` table."""
    source = Location(spark, location)
    if not any(
        name.endswith((".csv", ".csv.gz")) for name in [source.path, *source.names()]
    ):
        return repartition_for_parsing(read_table(spark, location, CSV_LINES))
    if not source.exists():
        raise FileNotFoundError(f"No CSV export at {location}")
    lines = spark.read.text(location).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name",
        "value AS line_text",
    )
    return repartition_for_parsing(lines)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed event or a ``reject_reason``, skipping headers and empty lines."""
    record = evaluate_once(F.from_csv("line_text", _RECORD_SCHEMA, _PARSE_OPTIONS))
    parsed = (
        lines.where(~F.col("line_text").isin("", HEADER))
        .withColumn("record", record)
        .select(
            *lines.columns,
            "record",
            *[
                F.expr(f"nullif(record.{name}, '') AS {name}")
                for name in list(EVENTS)[:3]
            ],
            F.when(
                F.col("record.amount").rlike(_DECIMAL_PATTERN), F.col("record.amount")
            )
            .try_cast(EVENTS["amount"])
            .alias("amount"),
            parse_iso(F.col("record.timestamp")).alias("event_time"),
        )
    )
    reject_reason = """CASE
        WHEN record.misshapen IS NOT NULL THEN 'field_count'
        WHEN user_id IS NULL OR product_id IS NULL OR event_type IS NULL THEN 'missing_field'
        WHEN amount IS NULL AND record.amount <> '' THEN 'bad_amount'
        WHEN event_time IS NULL THEN 'bad_timestamp'
    END"""
    return parsed.withColumn("reject_reason", F.expr(reject_reason)).selectExpr(
        *lines.columns,
        *[f"IF(reject_reason IS NULL, {name}, NULL) AS {name}" for name in EVENTS],
        "reject_reason",
    )
