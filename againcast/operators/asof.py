"""Point-in-time aggregation and lookup.

Joining every probe (a cutoff or a request) to its key's earlier rows is quadratic in the rows per
key. Instead, probes and history are unioned into one timeline and each probe reads the running
aggregates at its position, which takes one shuffle and processes one row per input row.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from againcast.functions.measures import Measure, get_subkey_columns
from againcast.functions.times import EPOCH, at, tumbling_window_index
from againcast.operators.ranges import Ranges, sample_rows
from againcast.operators.running import running_aggregates_at

# Rows with the same timestamp sort by a 32-bit hash so that large groups of ties can be split into ranges.
# These offsets put the history rows before or after all probes at that timestamp.
_BEFORE_PROBES = -(2**32)
_AFTER_PROBES = 2**32
_SORT_COLUMNS = ("_time", "_place")

# Broadcast key hashes for at most this many probes; larger probe tables likely cover most keys anyway.
MAX_BROADCAST_PROBES = 1_000_000


@dataclass(frozen=True)
class History:
    """Timestamped rows and the measures to aggregate before (``behind``) and after (``ahead``) each probe.

    Rows with the same timestamp as the probe count as before it, unless ``ties_behind`` is false.
    Passing a staged ``sample`` of the rows (see ``ranges.sample_rows``) avoids the scan for hot keys.
    """

    rows: DataFrame
    time: Column
    behind: Sequence[Measure] = ()
    ahead: Sequence[Measure] = ()
    ties_behind: bool = True
    sample: DataFrame | None = None

    @property
    def measures(self) -> list[Measure]:
        return [*self.behind, *self.ahead]


@dataclass(frozen=True)
class Reach:
    """The keys and time range covered by a probe table, used to prune history before the shuffle."""

    probes: DataFrame
    keys: Sequence[str]
    count: int
    first: datetime
    last: datetime

    @classmethod
    def of(cls, probes_df: DataFrame, keys: Sequence[str], time_col: str) -> "Reach":
        probe_time = F.col(time_col).cast("timestamp_ntz")
        count, min_time, max_time = probes_df.agg(
            F.count("*"), F.min(probe_time), F.max(probe_time)
        ).first()
        return cls(probes_df, keys, count, min_time or EPOCH, max_time or EPOCH)

    def start(self, ttl: timedelta) -> Column:
        """Return the earliest timestamp that is still within ``ttl`` of at least one probe."""
        return at(self.first) - F.lit(ttl)

    def narrow(
        self, history_df: DataFrame, time_col: str, ttl: timedelta | None = None
    ) -> DataFrame:
        """Prune history rows that are later than all probes, expired for all probes or match no probe key."""
        pruned_df = history_df.where(F.col(time_col) <= at(self.last))
        if ttl is not None:
            pruned_df = pruned_df.where(F.col(time_col) >= self.start(ttl))
        if self.count > MAX_BROADCAST_PROBES:
            return pruned_df
        key_hash = F.xxhash64(*[F.col(key).cast("string") for key in self.keys])
        probe_hashes_df = F.broadcast(self.probes.select(key_hash.alias("_asked")))
        return pruned_df.join(probe_hashes_df, key_hash == F.col("_asked"), "left_semi")


def aggregate_as_of(
    probes_df: DataFrame, keys: Sequence[str], time_col: str, *histories: History
) -> DataFrame:
    """Add point-in-time measures over each probe's key history, or null where no rows qualify.

    Null keys and null timestamps match nothing. The inputs are scanned once to detect hot keys, once
    to aggregate and once more if hot keys exist, so ``stage`` any that are expensive to compute.
    """
    measures = [measure for history in histories for measure in history.measures]
    group_cols = [*keys, *get_subkey_columns(measures)]
    payload_cols = [name for name in probes_df.columns if name not in group_cols]
    probe_rows = probes_df.selectExpr(
        *group_cols,
        f"{time_col} AS _time",
        f"bigint(hash({', '.join(_hashable_columns(probes_df))})) AS _place",
        f"struct({', '.join(f'`{name}`' for name in payload_cols)}) AS _probe",
    )

    def sample_history(history: History) -> DataFrame:
        if history.sample is None:
            return sample_rows(
                _entries(history, keys, fold_ties=False).select(*keys, *_SORT_COLUMNS)
            )
        return _entries(
            replace(history, rows=history.sample), keys, fold_ties=False
        ).select(*keys, *_SORT_COLUMNS)

    sample_df = reduce(
        DataFrame.union,
        map(sample_history, histories),
        sample_rows(probe_rows.select(*keys, *_SORT_COLUMNS)),
    )
    ranges = Ranges.of_sample(sample_df, keys, _SORT_COLUMNS)
    # Rows have fewer columns than there are measures, so shuffle them raw unless they need pre-aggregation.
    is_raw = not ranges.has_heavy_ties and _have_matching_types(
        [probe_rows, *[history.rows for history in histories]]
    )
    history_dfs = [
        (
            _timeline_rows(history, keys, index)
            if is_raw
            else _entries(history, keys, ranges.has_heavy_ties)
        )
        for index, history in enumerate(histories)
    ]

    def to_timeline_measure(measure: Measure, history_index: int) -> Measure:
        return (
            measure.only_if(f"_history = {history_index}")
            if is_raw
            else measure.over_partials()
        )

    aggregated_df = running_aggregates_at(
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            history_dfs,
            probe_rows,
        ),
        ranges,
        wanted="_probe IS NOT NULL",
        columns=[*group_cols, "_time", "_probe"],
        behind=[
            to_timeline_measure(m, index)
            for index, history in enumerate(histories)
            for m in history.behind
        ],
        ahead=[
            to_timeline_measure(m, index)
            for index, history in enumerate(histories)
            for m in history.ahead
        ],
    )
    return aggregated_df.selectExpr(
        *[
            name if name in group_cols else f"_probe.`{name}`"
            for name in probes_df.columns
        ],
        *[f"IF(_time IS NULL, NULL, {m.name}) AS {m.name}" for m in measures],
    )


def aggregate_trailing(
    probes_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history: History,
    lookback: timedelta,
) -> DataFrame:
    """Return each distinct probe with its measures over a trailing window of length ``lookback``.

    Aggregates such as min cannot be reversed when a row leaves a sliding window. But with time split
    into blocks of length ``lookback``, any window is a prefix of one block plus a suffix of the
    previous one, and both are running aggregates. Each probe therefore does two lookups: backward
    from the end of the window and forward from its start.
    """
    suffix_measures = [
        measure.renamed(f"_older_{measure.name}") for measure in history.behind
    ]
    block = tumbling_window_index(history.time, lookback)
    sample_df = (
        None if history.sample is None else history.sample.withColumn("_block", block)
    )
    by_block = replace(
        history,
        rows=history.rows.withColumn("_block", block),
        ahead=suffix_measures,
        sample=sample_df,
    )
    block_offset = F.col("_steps_back")
    lookups_df = probes_df.withColumn(
        "_steps_back", F.explode(F.lit([0, 1]))
    ).withColumns(
        {
            "_block": tumbling_window_index(F.col(time_col), lookback) - block_offset,
            "_edge": F.col(time_col)
            - block_offset * F.lit(lookback + timedelta.resolution),
        }
    )
    aggregated_df = aggregate_as_of(lookups_df, [*keys, "_block"], "_edge", by_block)
    partials_df = aggregated_df.groupBy(*probes_df.columns).agg(
        *[
            F.expr(f"max(IF(_steps_back = 0, {m.name}, NULL)) AS {m.name}")
            for m in history.behind
        ],
        *[
            F.expr(f"max(IF(_steps_back = 1, {m.name}, NULL)) AS {m.name}")
            for m in suffix_measures
        ],
    )
    merged_cols = [
        prefix.of_both(prefix.name, suffix.name)
        for prefix, suffix in zip(history.behind, suffix_measures)
    ]
    return partials_df.select(*probes_df.columns, *merged_cols)


def _entries(history: History, keys: Sequence[str], fold_ties: bool) -> DataFrame:
    """Project the history to timeline rows of measure values, optionally pre-aggregated by key and timestamp."""
    subkeys = get_subkey_columns(history.measures)
    value_cols = [measure.of_row() for measure in history.measures]
    timeline_df = history.rows.select(
        *keys, *subkeys, history.time.alias("_time"), *value_cols
    ).where(" AND ".join(f"{name} IS NOT NULL" for name in [*keys, "_time"]))
    if fold_ties:
        partial_aggs = [measure.of_partials() for measure in history.measures]
        timeline_df = timeline_df.groupBy(*keys, *subkeys, "_time").agg(*partial_aggs)
    return timeline_df.withColumn("_place", _tie_breaker(history, keys))


def _timeline_rows(
    history: History, keys: Sequence[str], history_index: int
) -> DataFrame:
    """Return the history as timeline rows with their original columns, tagged with ``history_index``."""
    metadata_cols = {
        "_time": history.time,
        "_place": _tie_breaker(history, keys),
        "_history": F.lit(history_index),
    }
    timeline_df = history.rows.withColumns(metadata_cols)
    return timeline_df.where(
        " AND ".join(f"{name} IS NOT NULL" for name in [*keys, "_time"])
    )


def _tie_breaker(history: History, keys: Sequence[str]) -> Column:
    offset = _BEFORE_PROBES if history.ties_behind else _AFTER_PROBES
    return F.lit(offset) + F.hash(*keys, *get_subkey_columns(history.measures))


def _have_matching_types(dfs: Sequence[DataFrame]) -> bool:
    """Return whether the DataFrames can be unioned by name without type coercion."""
    column_types = {(name.lower(), dtype) for df in dfs for name, dtype in df.dtypes}
    return len(column_types) == len(dict(column_types))


def _hashable_columns(df: DataFrame) -> list[str]:
    return [f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype]
