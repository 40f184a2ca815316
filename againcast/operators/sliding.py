"""Sliding-window aggregates over a bounded buffer of each key's latest events.

An event is included from its arrival until it is evicted from the buffer or its event time expires,
whichever comes first. SQL window frames cannot express both limits, and recompute a sliding frame
for every row. Instead, Spark numbers the rows and splits them into bounded chunks (``_lane``), each
prefixed with the events still buffered at its first row. Tasks then aggregate each event into the
interval of rows whose windows contain it.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from againcast.functions.measures import Measure
from againcast.operators.ranges import Ranges
from againcast.operators.running import with_running_aggregates
from againcast.sources.scratch import stage

ROWS_PER_CHUNK = 4_000

_REDUCERS = {"sum": np.add, "min": np.minimum, "max": np.maximum}


def aggregate_over_buffer(
    df: DataFrame,
    key: str,
    arrival_order: Sequence[str],
    buffer_size: int,
    max_age: timedelta,
    recent_measures: Sequence[Measure],
    buffer_measures: Sequence[Measure] = (),
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add ``last_updated`` and aggregates over the key's last ``buffer_size`` events as of each row.

    Rows with a null ``event_time`` receive aggregates but do not enter the buffer. ``arrival_order``
    is the arrival time column followed by tie-breakers, and ``last_updated`` is the arrival time of
    the latest event. ``recent_measures`` cover buffered events with an event time at or after
    ``last_updated - max_age``; ``buffer_measures`` cover the whole buffer.
    """
    is_event = "event_time IS NOT NULL"
    running_measures = [
        Measure("_row", "sum", "1L"),
        Measure("_position", "sum", f"IF({is_event}, 1L, 0L)"),
        Measure("last_updated", "max", f"IF({is_event}, {arrival_order[0]}, NULL)"),
    ]
    numbered = stage(
        with_running_aggregates(
            df, Ranges.of(df, [key], arrival_order), running_measures
        )
    )
    chunk_rows = numbered.selectExpr(
        "*", f"(_row - 1) div {rows_per_chunk} AS _lane", "true AS _is_own"
    )
    overlap_positions = (
        chunk_rows.where(f"_row = _lane * {rows_per_chunk} + 1")
        .selectExpr(key, "_lane", f"_position - int({is_event}) AS _before")
        .where("_before > 0")
        .selectExpr(
            key,
            "_lane",
            f"explode(sequence(greatest(_before - {buffer_size - 1}, 1), _before)) AS _position",
        )
    )
    overlap_rows = numbered.where(is_event).join(overlap_positions, [key, "_position"])
    chunks = (
        chunk_rows.unionByName(overlap_rows.withColumn("_is_own", F.lit(False)))
        .repartition(key, "_lane")
        .sortWithinPartitions(key, "_lane", "_row")
        .select(
            "*",
            (F.col("last_updated") - F.lit(max_age)).alias("_oldest_time"),
            *[measure.of_row() for measure in (*recent_measures, *buffer_measures)],
        )
    )
    output_columns = [
        *df.columns,
        "last_updated",
        *[m.name for m in (*recent_measures, *buffer_measures)],
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_chunk(batches, key):
            aggregates = _sliding_aggregates(
                table, key, buffer_size, recent_measures, ages=True
            )
            aggregates |= _sliding_aggregates(
                table, key, buffer_size, buffer_measures, ages=False
            )
            result = pa.table(
                {name: aggregates.get(name, table[name]) for name in output_columns}
            )
            yield from result.filter(table["_is_own"]).to_batches()

    schema = StructType(
        [StructField(name, chunks.schema[name].dataType) for name in output_columns]
    )
    return chunks.mapInArrow(aggregate_partition, schema)


def _rebatch_by_chunk(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables that contain only complete chunks."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch]).combine_chunks()
        chunk_ids = _run_ids(table, [key, "_lane"])
        last_chunk_start = np.searchsorted(chunk_ids, chunk_ids[-1])
        if last_chunk_start:
            yield table.slice(0, last_chunk_start)
        pending = table.slice(last_chunk_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _run_ids(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Assign an ID to each run of consecutive rows with equal values in ``columns``."""
    changes = np.zeros(len(table), bool)
    for name in columns:
        changes[1:] |= np.diff(_dictionary_encode(table[name])) != 0
    return np.cumsum(changes)


def _dictionary_encode(column: pa.ChunkedArray) -> np.ndarray:
    return (
        column.combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )


def _to_numeric_array(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column to a float64 or int64 array, replacing nulls with 0."""
    dtype = pa.float64() if pa.types.is_floating(column.type) else pa.int64()
    return column.cast(dtype).fill_null(0).to_numpy()


def _sliding_aggregates(
    table: pa.Table, key: str, buffer_size: int, measures: Sequence[Measure], ages: bool
) -> dict[str, pa.Array]:
    """Compute each measure at every row of a table of complete chunks.

    If ``ages`` is true, events are evicted by event time as well as by buffer size.
    """
    chunk_ids = _run_ids(table, [key, "_lane"])
    aggregates = {}
    for group_keys in dict.fromkeys(measure.per for measure in measures):
        order = np.lexsort(
            [*[_dictionary_encode(table[name]) for name in group_keys], chunk_ids]
        )
        grouped = table.take(order)
        inverse_order = np.argsort(order)
        stops = _find_eviction_indices(
            grouped, _run_ids(grouped, [key, "_lane", *group_keys]), buffer_size, ages
        )
        for measure in (measure for measure in measures if measure.per == group_keys):
            column = grouped[measure.name]
            starts = np.flatnonzero(
                pc.and_(column.is_valid(), grouped["event_time"].is_valid())
            )
            aggregated = _aggregate_intervals(
                starts, stops[starts], _to_numeric_array(column), measure.fold
            )
            aggregates[measure.name] = aggregated.take(inverse_order).cast(column.type)
    return aggregates


def _find_eviction_indices(
    table: pa.Table, group_ids: np.ndarray, buffer_size: int, ages: bool
) -> np.ndarray:
    """Binary search each event's group for the first row at which the event is evicted."""
    position, time, window_start = (
        _to_numeric_array(table[n]) for n in ("_position", "event_time", "_oldest_time")
    )
    low = np.arange(len(table))
    high = np.searchsorted(group_ids, group_ids, side="right")
    while (active := low < high).any():
        middle = np.minimum((low + high) // 2, len(table) - 1)
        in_window = position[middle] < position + buffer_size
        if ages:
            in_window &= window_start[middle] <= time
        low = np.where(active & in_window, middle + 1, low)
        high = np.where(active & ~in_window, middle, high)
    return low


def _aggregate_intervals(
    starts: np.ndarray, stops: np.ndarray, column: np.ndarray, agg_name: str
) -> pa.Array:
    """For each row, aggregate ``column[start]`` over all ``[start, stop)`` intervals that contain it.

    Rows outside every interval are null. Each interval is split into aligned blocks of 1, 2, 4, ...
    rows, as in a segment tree. Values are never subtracted, so this supports min and max as well as
    sum, and a very large value causes no floating-point error after it leaves the window.
    """
    reducer = _REDUCERS[agg_name]
    values = column[starts]
    identity = {"sum": 0, "min": column.max(), "max": column.min()}[agg_name]
    deltas = np.bincount(starts, minlength=len(column) + 1) - np.bincount(
        stops, minlength=len(column) + 1
    )
    result = np.full_like(column, identity)
    block_ids = np.arange(len(column))
    while (active := starts < stops).any():
        starts = starts[active]
        stops = stops[active]
        values = values[active]
        blocks = np.full(block_ids[-1] + 1, identity, column.dtype)
        odd_start = starts % 2 == 1
        odd_stop = stops % 2 == 1
        reducer.at(blocks, starts[odd_start], values[odd_start])
        reducer.at(blocks, stops[odd_stop] - 1, values[odd_stop])
        result = reducer(result, blocks[block_ids])
        starts = (starts + 1) // 2
        stops = stops // 2
        block_ids = block_ids // 2
    return pa.array(result, mask=np.cumsum(deltas)[:-1] == 0)
