"""A generic table reader, and merge-on-read keyed tables that support upserts.

Parquet has no upsert, so each ``Table`` commit is a numbered subdirectory containing only the changed
keys, and reads resolve the latest rows per key. All other outputs are plain Parquet (see ``outputs``).
"""

import json
import re
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from againcast.operators.keyed import semi_join, latest_per_key
from againcast.schemas import Schema
from againcast.sources.folders import Location
from againcast.sources.layout import conform_to_schema
from againcast.sources.outputs import (
    OUTPUT_MARKER,
    Output,
    sanitize_file_name,
    written_aside,
)

# Number of active commits that triggers compaction of a keyed table.
MAX_PARTS = 32

# Files are sorted by key and use small pages, so lookups of up to MAX_KEYS_IN_FILTER keys read a page per key.
PAGE_ROWS = 1_000
MAX_KEYS_IN_FILTER = 500

_KEYED_TABLE_MARKER = "_table"
_COMMIT_NAME_PATTERN = re.compile(r"(\d{9})-(\w+)-(.*)")


def read_table(
    spark: SparkSession, location: str, schema: Schema | None = None
) -> DataFrame:
    """Read any Parquet table, validating it against and projecting it to ``schema`` if given."""
    root = Location(spark, location)
    if (root / _KEYED_TABLE_MARKER).exists():
        df = Table(spark, location).read()
    elif (root / OUTPUT_MARKER).exists() or not root.exists():
        df = Output(spark, location).read()
    else:
        df = spark.read.parquet(root.path)
    return conform_to_schema(df, schema, location) if schema else df


class _Commit(NamedTuple):
    """A committed write. ``kind`` is 'full' (overwrite), 'more' (append) or 'keyed' (upsert)."""

    number: str
    kind: str
    tag: str

    @property
    def name(self) -> str:
        return "-".join(self)


class Table:
    """A snapshot of a table when opened, plus this instance's commits. Assumes a single writer.

    Writes may carry a ``tag``, such as a micro-batch ID. A write whose tag is already
    committed is skipped, which makes replays after a crash idempotent.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._root = Location(spark, location)
        matches = map(_COMMIT_NAME_PATTERN.fullmatch, self._root.names())
        self._parts = [_Commit(*match.groups()) for match in matches if match]
        self._written: list[_Commit] = []
        self._schema = None

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        self._commit(rows, "full", tag)

    def append(
        self, rows: DataFrame, tag: str = "", retain: Column | None = None
    ) -> None:
        """Append rows. Existing rows that do not satisfy ``retain`` may be dropped during compaction."""
        if retain is not None:
            self._fold_parts(tag, retain)
        self._commit(rows, "more", tag)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        tag: str = "",
        newest_by: Sequence[str] = (),
    ) -> None:
        """Upsert rows, replacing all existing rows with the same key.

        A row whose non-key columns are all null is a tombstone: reads skip it, so writing it alone
        deletes the key. With ``newest_by``, each commit has one row per key, and the row with the
        greatest values in those columns wins regardless of commit order.
        """
        merge_spec = {"keys": list(keys), "newest_by": list(newest_by)}
        self._fold_parts(tag)
        self._commit(rows.sortWithinPartitions(keys[0]), "keyed", tag, merge_spec)

    def exists(self) -> bool:
        return bool(self._parts)

    def last_tag(self) -> str:
        return self._parts[-1].tag

    def read(
        self, within: DataFrame | None = None, lasting: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally restricted to the keys in the ``within`` DataFrame.

        ``lasting`` is a monotonic filter: once true for a key, it must hold for all later rows of that
        key. This allows it to be applied before the commits are merged.
        """
        if not self._parts:
            raise FileNotFoundError(f"No table at {self._root.path}")
        return self._resolved(self._parts, within, lasting)

    def read_before(
        self, tag: str, like: DataFrame, within: DataFrame | None = None
    ) -> DataFrame:
        """Read the columns of ``like``, excluding the tagged commit. Empty if there are no other commits."""
        commits = self._parts_before(tag)
        return (
            self._resolved(commits, within).select(*like.columns)
            if commits
            else like.limit(0)
        )

    def _parts_before(self, tag: str) -> list[_Commit]:
        return [
            commit for commit in self._parts if commit.tag != sanitize_file_name(tag)
        ]

    def _is_replay(self, tag: str) -> bool:
        return bool(tag) and any(
            commit.tag == sanitize_file_name(tag) for commit in self._parts
        )

    def _scan(
        self, commits: list[_Commit], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self._schema
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(
            *[f"{self._root.path}/{commit.name}" for commit in _active_commits(commits)]
        )

    def _resolved(
        self,
        commits: list[_Commit],
        within: DataFrame | None = None,
        lasting: Column | None = None,
    ) -> DataFrame:
        rows = self._scan(commits)
        filter_by_key = _build_key_filter(within)

        def apply_filters(df: DataFrame) -> DataFrame:
            return filter_by_key(df if lasting is None else df.where(lasting))

        if commits[-1].kind != "keyed":
            return apply_filters(rows)
        merge_spec = self._rule(commits[-1])
        merged = apply_filters(rows)
        if len(_active_commits(commits)) > 1:
            commit_number = F.substring(
                F.substring_index("_metadata.file_path", "/", -2), 1, 9
            ).cast("int")
            existing = self._scan(commits[:-1], rows.schema).withColumn(
                "_write", commit_number
            )
            updates = self._scan(commits[-1:], rows.schema).withColumn(
                "_write", F.lit(int(commits[-1].number))
            )
            merged = _upsert_rows(
                apply_filters(existing), apply_filters(updates), **merge_spec
            )
        has_value = " OR ".join(
            f"`{name}` IS NOT NULL"
            for name in rows.columns
            if name not in merge_spec["keys"]
        )
        return merged.where(has_value).drop("_write")

    def _commit(
        self, rows: DataFrame, kind: str, tag: str, merge_spec: dict | None = None
    ) -> None:
        if self._is_replay(tag):
            return
        commit_number = int(self._parts[-1].number) + 1 if self._parts else 1
        commit = _Commit(f"{commit_number:09d}", kind, sanitize_file_name(tag))
        writer = rows.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        with written_aside(writer, self._root, _KEYED_TABLE_MARKER) as staging_dir:
            if merge_spec:
                (staging_dir / "_keys.json").create(json.dumps(merge_spec))
            staging_dir.move_to(self._root / commit.name)
        if kind == "full":
            self._remove_own_parts(keep=_active_commits(self._parts))
        self._parts.append(commit)
        self._written.append(commit)
        self._schema = rows.schema

    def _rule(self, commit: _Commit) -> dict:
        return json.loads((self._root / f"{commit.name}/_keys.json").read_text())

    def _fold_parts(self, next_tag: str, retain: Column | None = None) -> None:
        """Compact the active commits once they reach ``MAX_PARTS``, unless the next write is a replay."""
        if len(_active_commits(self._parts)) >= MAX_PARTS and not self._is_replay(
            next_tag
        ):
            rows = self._resolved(self._parts)
            if self._parts[-1].kind == "keyed":
                rows = rows.orderBy(
                    *self._rule(self._parts[-1])["keys"], F.hash(*rows.columns)
                )
            self.replace(rows if retain is None else rows.where(retain))

    def _remove_own_parts(self, keep: list[_Commit]) -> None:
        """Delete this instance's commits that predate the previous snapshot, which readers may still be using."""
        for commit in [commit for commit in self._written if commit not in keep]:
            (self._root / commit.name).remove()
            self._parts.remove(commit)
            self._written.remove(commit)


def _build_key_filter(within: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter on the given keys. Small key sets are also pushed down to skip Parquet pages."""
    if within is None:
        return lambda rows: rows
    leading_key, predicate = within.columns[0], F.lit(True)
    values = [
        value
        for (value,) in within.select(leading_key)
        .distinct()
        .take(MAX_KEYS_IN_FILTER + 1)
    ]
    if len(values) <= MAX_KEYS_IN_FILTER:
        # Longer IN lists are pushed down to Parquet only as a min/max range.
        in_filters = [F.col(leading_key).isin(*batch) for batch in batched(values, 10)]
        predicate = reduce(or_, in_filters, F.lit(False))
    return lambda rows: semi_join(rows.where(predicate), within, within.columns)


def _upsert_rows(
    existing: DataFrame, updates: DataFrame, keys: list[str], newest_by: list[str]
) -> DataFrame:
    """Merge updates into existing rows by key. Without ``newest_by``, updates always win and need no shuffle."""
    combined = existing.union(updates)
    if newest_by:
        return latest_per_key(combined, keys, [*newest_by, "_write"])
    latest_commits = combined.groupBy(*keys).agg(F.max("_write").alias("_write"))
    return semi_join(existing, latest_commits, [*keys, "_write"]).union(
        updates.dropna(subset=keys)
    )


def _active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits from the last overwrite onward, or all commits if there is no overwrite."""
    overwrite_indices = [
        index for index, commit in enumerate(commits) if commit.kind == "full"
    ]
    return commits[overwrite_indices[-1] :] if overwrite_indices else commits
