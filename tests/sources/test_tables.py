from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from againcast.sources import tables
from againcast.sources.layout import conform_to_schema
from againcast.sources.tables import Table, read_table
from tests.building import make_dataframe, write
from tests.comparing import assert_rows_equal

SCHEMA = {"key": "string", "value": "int"}


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def rows(spark):
    return lambda *records: make_dataframe(spark, SCHEMA, records)


def test_read_error_identifies_missing_table_or_column(spark, tmp_path, location):
    with pytest.raises(FileNotFoundError, match=location):
        read_table(spark, location)
    with pytest.raises(ValueError, match="lacks the columns other"):
        read_table(
            spark,
            write(tmp_path / "plain", SCHEMA, []),
            {"key": "string", "other": "int"},
        )


def test_casts_numeric_to_string_but_rejects_string_to_numeric(rows):
    assert_rows_equal(
        conform_to_schema(rows(("a", 1)), {"value": "string"}, "The table"), [("1",)]
    )
    with pytest.raises(
        ValueError, match="holds key as string, but it is declared as double"
    ):
        conform_to_schema(rows(), {"key": "double"}, "The table")


def test_timezone_aware_timestamps_are_read_as_utc(spark):
    df = spark.sql("SELECT timestamp '2025-03-01 12:00:00+02:00' AS time")
    assert_rows_equal(
        conform_to_schema(df, {"time": "timestamp_ntz"}, "times"),
        [(datetime(2025, 3, 1, 10),)],
    )


def test_failed_write_preserves_existing_rows(spark, location, rows):
    failing_df = spark.range(9).selectExpr(
        "'b' AS key", "int(IF(id = 8, raise_error('made up'), id)) AS value"
    )
    with pytest.raises(PySparkException):
        Table(spark, location).replace(failing_df)
    with pytest.raises(FileNotFoundError):
        read_table(spark, location)

    Table(spark, location).replace(rows(("a", 1)))
    with pytest.raises(PySparkException):
        Table(spark, location).replace(failing_df)
    assert_rows_equal(read_table(spark, location), [("a", 1)])


def test_replace_preserves_files_from_previous_runs(spark, tmp_path, location, rows):
    Table(spark, location).replace(rows(("a", 1)))
    files_before = set(tmp_path.rglob("*"))
    table = Table(spark, location)
    for value in (2, 3, 4):
        table.replace(rows(("b", value)))
    assert_rows_equal(read_table(spark, location), [("b", 4)])
    assert files_before < set(tmp_path.rglob("*"))


def test_write_rejects_location_with_unmanaged_data(spark, tmp_path, rows):
    parquet_path = write(tmp_path / "plain", SCHEMA, [("a", 1)])
    with pytest.raises(FileExistsError):
        Table(spark, parquet_path).replace(rows())
    assert_rows_equal(read_table(spark, parquet_path), [("a", 1)])


def test_tagged_write_is_idempotent(spark, location, rows):
    for tag in ("first", "second", "first"):
        Table(spark, location).append(rows((tag, 1)), tag)
    assert_rows_equal(read_table(spark, location), [("first", 1), ("second", 1)])
    assert_rows_equal(
        Table(spark, location).read_before("second", like=rows()), [("first", 1)]
    )


def test_upsert_replaces_all_rows_for_matching_keys(spark, location, rows):
    Table(spark, location).upsert(rows(("a", 1), ("a", 2), ("b", 3)), ["key"])
    Table(spark, location).upsert(rows(("a", 0), ("c", 4)), ["key"])
    assert_rows_equal(read_table(spark, location), [("a", 0), ("b", 3), ("c", 4)])


def test_upsert_treats_key_only_row_as_tombstone(spark, location, rows):
    Table(spark, location).upsert(rows(("a", 1), ("b", 2), ("c", None)), ["key"])
    assert_rows_equal(read_table(spark, location), [("a", 1), ("b", 2)])
    Table(spark, location).upsert(rows(("a", None)), ["key"])
    assert_rows_equal(read_table(spark, location), [("b", 2)])


def test_repeated_upserts_compact_parts(spark, tmp_path, location, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = Table(spark, location)
    for batch_id, value in enumerate([5, 9, 1, 2, 3, 4, 6, 7]):
        table.upsert(
            rows(("a", value), (f"k{batch_id}", 0)),
            ["key"],
            f"batch.{batch_id}",
            newest_by=["value"],
        )
    assert_rows_equal(
        read_table(spark, location),
        [("a", 9), *[(f"k{batch_id}", 0) for batch_id in range(8)]],
    )
    assert len(list((tmp_path / "table").glob("0*"))) <= 6


def test_append_drops_rows_failing_retention_predicate(
    spark, location, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = Table(spark, location)
    for value in range(3):
        table.append(
            rows(("a", value)), f"batch.{value}", retain=F.col("value") >= value - 1
        )
    assert_rows_equal(table.read(), [("a", 1), ("a", 2)])
