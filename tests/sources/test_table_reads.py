import pytest
from pyspark.sql import functions as F

from againcast.sources.tables import Table
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal, get_query_plan

SCHEMA = {"key": "string", "total": "int"}


@pytest.fixture
def table(spark, tmp_path):
    target_table = Table(spark, f"{tmp_path}/table")
    for rows in (
        [("a", 0), ("b", 1), ("c", 0)],
        [("a", 1), ("d", 1)],
        [("a", 2), ("e", 0), (None, 1)],
    ):
        target_table.upsert(make_dataframe(spark, SCHEMA, rows), ["key"])
    return Table(spark, f"{tmp_path}/table")


def test_read_returns_latest_row_per_key_without_join(table):
    assert get_query_plan(table.read()).splitlines()[2].endswith("Union")
    assert_rows_equal(table.read(), [("a", 2), ("b", 1), ("c", 0), ("d", 1), ("e", 0)])
    assert_rows_equal(table.read().where(F.col("total") == 1), [("b", 1), ("d", 1)])


def test_read_with_monotonic_predicate_returns_matching_current_rows(table):
    assert_rows_equal(
        table.read(lasting=F.col("total") > 0), [("a", 2), ("b", 1), ("d", 1)]
    )
