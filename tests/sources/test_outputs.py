from datetime import datetime

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from againcast.functions.times import at
from againcast.sources.outputs import Output
from againcast.sources.tables import Table, read_table
from tests.building import DAY, make_dataframe, write
from tests.comparing import assert_rows_equal, rows_scanned

SCHEMA = {"moment": "timestamp_ntz", "value": "int"}

# This timestamp falls in a daylight saving gap in the test session's time zone.
FIRST_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 1)
SECOND_TIMESTAMP = FIRST_TIMESTAMP + 7 * DAY


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def rows(spark):
    return lambda *records: make_dataframe(spark, SCHEMA, records)


def test_replace_writes_plain_parquet_and_archives_old_files(spark, location, rows):
    for value in (1, 2):
        Output(spark, location).replace(rows((FIRST_TIMESTAMP, value)))
    assert_rows_equal(spark.read.parquet(location), [(FIRST_TIMESTAMP, 2)])
    assert duckdb.sql(f"FROM '{location}/*.parquet'").fetchall() == [
        (FIRST_TIMESTAMP, 2)
    ]
    assert duckdb.sql(f"FROM '{location}/_replaced/*/*.parquet'").fetchall() == [
        (FIRST_TIMESTAMP, 1)
    ]


def test_failed_write_preserves_existing_rows_and_leaves_no_partial_files(
    spark, tmp_path, location, rows
):
    Output(spark, location).replace(rows((FIRST_TIMESTAMP, 1)))
    files_before = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(PySparkException):
        Output(spark, location).replace(
            spark.range(0, 9, 1, 1).selectExpr(
                "IF(id = 8, raise_error('made up'), id) AS n"
            )
        )
    assert_rows_equal(read_table(spark, location), [(FIRST_TIMESTAMP, 1)])
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_supports_dynamic_partition_overwrite_and_partition_pruning(
    spark, location, rows
):
    Output(spark, location).replace(rows(), partition_by="moment")
    assert read_table(spark, location).dtypes == list(SCHEMA.items())
    Output(spark, location).replace(
        rows((FIRST_TIMESTAMP, 1), (SECOND_TIMESTAMP, 2), (SECOND_TIMESTAMP, 3)),
        partition_by="moment",
    )
    Output(spark, location).replace(
        rows((SECOND_TIMESTAMP, 4), (SECOND_TIMESTAMP, 5)), partition_by="moment"
    )
    assert_rows_equal(
        read_table(spark, location),
        [(FIRST_TIMESTAMP, 1), (SECOND_TIMESTAMP, 4), (SECOND_TIMESTAMP, 5)],
    )
    assert_rows_equal(spark.read.parquet(location).select("value"), [(1,), (4,), (5,)])
    with rows_scanned(spark) as scanned:
        assert_rows_equal(
            read_table(spark, location).where(F.col("moment") == at(FIRST_TIMESTAMP)),
            [(FIRST_TIMESTAMP, 1)],
        )
    assert scanned.total == 1


def test_replayed_append_is_idempotent(spark, location, rows):
    for value in (1, 2, 1):
        Output(spark, location).append(rows((FIRST_TIMESTAMP, value)), f"run.{value}")
    assert_rows_equal(
        read_table(spark, location), [(FIRST_TIMESTAMP, 1), (FIRST_TIMESTAMP, 2)]
    )
    assert_rows_equal(
        spark.read.parquet(location),
        [(FIRST_TIMESTAMP, 1, "run.1"), (FIRST_TIMESTAMP, 2, "run.2")],
    )


def test_write_rejects_location_with_unmanaged_data_or_different_table_type(
    spark, tmp_path, location, rows
):
    Output(spark, location).replace(rows())
    Table(spark, f"{tmp_path}/keyed").upsert(rows((FIRST_TIMESTAMP, 1)), ["value"])
    for existing_path in (write(tmp_path / "foreign", SCHEMA, []), f"{tmp_path}/keyed"):
        with pytest.raises(FileExistsError):
            Output(spark, existing_path).replace(rows())
    with pytest.raises(FileExistsError):
        Table(spark, location).upsert(rows(), ["value"])


def test_partitioned_write_to_unpartitioned_output_raises(spark, location, rows):
    Output(spark, location).replace(rows((FIRST_TIMESTAMP, 1)))
    with pytest.raises(FileExistsError, match="not partitioned by moment"):
        Output(spark, location).replace(
            rows((SECOND_TIMESTAMP, 2)), partition_by="moment"
        )
    with pytest.raises(FileExistsError, match="not partitioned by batch"):
        Output(spark, location).append(rows((SECOND_TIMESTAMP, 2)), "run.0")
