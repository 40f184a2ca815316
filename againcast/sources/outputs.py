"""Output tables stored as plain Parquet directories that any tool can read.

Data is written to a hidden staging directory and then renamed into place, so batch and streaming
readers never see a partial write. Data replaced by a rerun is archived in the hidden
``_replaced`` subdirectory instead of being deleted.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from againcast.functions.times import utc_now
from againcast.sources.folders import Location

# Empty marker file that identifies a directory as an output of this library.
OUTPUT_MARKER = "_output"

# Stores the column types, which partition directories do not preserve. Moved into place last.
_SCHEMA_FILE = "_schema.json"

_BATCH = "batch"


class Output:
    """A Parquet table that supports overwrite and append. Assumes a single writer."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._root = Location(spark, location)
        self._has_appended = False

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the table, or only the partitions present in ``rows`` if ``partition_by`` is set."""
        writer = rows.write
        if partition_by:
            self._require_partitions(partition_by)
            writer = writer.partitionBy(partition_by)
        with written_aside(writer, self._root, OUTPUT_MARKER) as staging_dir:
            staged = _exclude_hidden(staging_dir.names())
            existing = self._root.names()
            replaced = [
                name
                for name in _exclude_hidden(existing)
                if not partition_by or name in staged
            ]
            (staging_dir / _SCHEMA_FILE).create(rows.schema.json())
            self._retire(
                [_SCHEMA_FILE, *replaced] if _SCHEMA_FILE in existing else replaced
            )
            for name in [*staged, _SCHEMA_FILE]:
                (staging_dir / name).move_to(self._root / name)

    def append(self, rows: DataFrame, tag: str) -> None:
        """Append the rows as partition ``batch=<tag>`` unless it exists, making replays idempotent."""
        if self.holds(tag):
            return
        if not self._has_appended:
            self._require_partitions(_BATCH)
        with written_aside(rows.write, self._root, OUTPUT_MARKER) as staging_dir:
            if not self.exists():
                (staging_dir / _SCHEMA_FILE).create(rows.schema.json())
                (staging_dir / _SCHEMA_FILE).move_to(self._root / _SCHEMA_FILE)
            staging_dir.move_to(self._batch(tag))
        self._has_appended = True

    def clear(self) -> None:
        """Truncate the table, archiving its current data."""
        self._retire(_exclude_hidden(self._root.names()))

    def holds(self, tag: str) -> bool:
        return self._batch(tag).exists()

    def exists(self) -> bool:
        return (self._root / _SCHEMA_FILE).exists()

    def read(self) -> DataFrame:
        """Read the table using the schema it was written with."""
        if not self.exists():
            raise FileNotFoundError(f"No table at {self._root.path}")
        schema = StructType.fromJson(
            json.loads((self._root / _SCHEMA_FILE).read_text())
        )
        df = self._spark.read.schema(schema).parquet(self._root.path)
        return df.select(*[f"`{name}`" for name in schema.names])

    def _require_partitions(self, column: str) -> None:
        """Require partitioning by ``column``, since readers ignore files next to partition directories."""
        if not all(
            name.startswith(f"{column}=")
            for name in _exclude_hidden(self._root.names())
        ):
            raise FileExistsError(
                f"{self._root.path} holds data that is not partitioned by {column}"
            )

    def _retire(self, names: Sequence[str]) -> None:
        archive_dir = (
            self._root / f"_replaced/{sanitize_file_name(utc_now().isoformat())}"
        )
        for name in names:
            (self._root / name).move_to(archive_dir / name)

    def _batch(self, tag: str) -> Location:
        return self._root / f"{_BATCH}={sanitize_file_name(tag)}"


@contextmanager
def written_aside(
    writer: DataFrameWriter, root: Location, mark: str
) -> Iterator[Location]:
    """Write to a hidden staging directory under ``root``, yield it, and clean it up on exit.

    Creates the marker file ``mark`` if ``root`` is unused, and raises if it has data but no marker.
    """
    if not (root / mark).exists():
        if _exclude_hidden(root.names()) or root.is_file():
            raise FileExistsError(
                f"{root.path} holds data that is not an output of this kind"
            )
        (root / mark).create()
    staging_dir = root / f"_pending-{uuid4().hex}"
    try:
        writer.parquet(staging_dir.path)
        yield staging_dir
    finally:
        staging_dir.remove()


def sanitize_file_name(tag: str) -> str:
    return re.sub(r"[^\w.-]", "_", tag)


def _exclude_hidden(names: Sequence[str]) -> list[str]:
    return [name for name in names if not name.startswith(("_", "."))]
