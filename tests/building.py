"""Helpers for building small test tables from inline rows."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from againcast.schemas import Schema, to_ddl

START = datetime(2025, 3, 1, 12)
TICK = timedelta.resolution
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

Rows = Iterable[tuple | Mapping]


def make_arrow_table(schema: Schema, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or from mappings where missing columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_dataframe(spark: SparkSession, schema: Schema, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(to_ddl(schema))
    )


def write(path: Path, schema: Schema, rows: Rows) -> str:
    """Add a Parquet file to the directory. Streams read the files in the order they were added."""
    path.mkdir(exist_ok=True)
    file_index = len(list(path.iterdir()))
    temp_path = path / "_unfinished"
    pq.write_table(make_arrow_table(schema, rows), temp_path)
    os.utime(
        temp_path, (temp_path.stat().st_atime, temp_path.stat().st_mtime + file_index)
    )
    temp_path.rename(path / f"part-{file_index}.parquet")
    return str(path)


def make_event(
    user: str, product: str, event_type: str, amount: str | None, time: datetime
) -> tuple:
    return user, product, event_type, amount and Decimal(amount), time


def purchase(user: str, product: str, time: datetime, amount: str = "10") -> tuple:
    return make_event(user, product, "purchase", amount, time)


def view(user: str, product: str, time: datetime) -> tuple:
    return make_event(user, product, "view", "0", time)


def make_event_json(
    user: str, product: str, event_type: str, amount: float, time: datetime
) -> str:
    ids = {"user_id": user, "product_id": product}
    return json.dumps(
        {
            **ids,
            "event_type": event_type,
            "amount": amount,
            "timestamp": time.isoformat(),
        }
    )


def make_decision_stump(
    feature: str, threshold: float, left_probability: float, right_probability: float
) -> list[dict]:
    """Return the nodes of a decision tree with a single split."""
    root = {
        "feature_name": feature,
        "threshold": threshold,
        "left_child": 1,
        "right_child": 2,
    }
    return [
        root,
        {"positive_share": left_probability},
        {"positive_share": right_probability},
    ]
