"""In-memory running aggregates at selected rows of a small bucket that holds all rows for its keys."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from againcast.functions.measures import Measure

# The ufunc and identity element for each aggregate. As in Spark, NaN is greater than any other double.
_DOUBLE_REDUCERS = {
    "sum": (np.add, 0.0),
    "min": (np.fmin, np.nan),
    "max": (np.maximum, -np.inf),
}
_LONG_REDUCERS = {
    "sum": (np.add, 0),
    "min": (np.minimum, 2**63 - 1),
    "max": (np.maximum, -(2**63)),
}


def cumulative_aggregates_at(
    table: pa.Table,
    keys: Sequence[str],
    order_by: Sequence[str],
    measure_specs: Sequence[tuple[Measure, str]],
    is_data: np.ndarray,
    is_selected: np.ndarray,
) -> dict[str, pa.Array]:
    """Return per-key running aggregates at the selected rows, in table order. Seed rows sort first in each key."""
    key_ids = _refine_group_ids(table, keys, np.zeros(len(table), np.int64))
    asc_indices = pc.sort_indices(
        table, [(name, "ascending") for name in order_by], null_placement="at_start"
    )
    asc_indices = asc_indices.to_numpy().astype(np.intp)
    aggregates = {}
    for subkeys, direction in dict.fromkeys(
        (measure.per, direction) for measure, direction in measure_specs
    ):
        group_ids = _refine_group_ids(table, subkeys, key_ids)
        indices = asc_indices if direction == "ASC" else asc_indices[::-1]
        indices = indices[np.argsort((2 * group_ids + is_data)[indices], kind="stable")]
        group_ids = group_ids[indices]
        ends = np.flatnonzero(is_selected[indices])
        # Each selected row ends a segment that starts at its group's first row or after the previous selected row.
        starts = np.maximum(
            np.searchsorted(group_ids, group_ids[ends]), np.append(0, ends + 1)[:-1]
        )
        segment_bounds = np.column_stack([starts, ends + 1]).ravel()
        table_order = np.argsort(indices[ends])
        steps = _doubling_steps(group_ids[ends])
        for measure in (
            m
            for m, m_direction in measure_specs
            if (m.per, m_direction) == (subkeys, direction)
        ):
            column = table[measure.name]
            is_double = pa.types.is_floating(column.type)
            reducer, identity = (_DOUBLE_REDUCERS if is_double else _LONG_REDUCERS)[
                measure.fold
            ]
            values = (
                (column if is_double else column.cast(pa.int64()))
                .fill_null(identity)
                .to_numpy()
            )
            has_value = _segmented_scan(
                np.logical_or,
                column.is_valid().to_numpy()[indices],
                segment_bounds,
                steps,
            )
            cumulative = _segmented_scan(
                reducer, values[indices], segment_bounds, steps
            )
            aggregates[measure.name] = pa.array(
                cumulative[table_order], mask=~has_value[table_order]
            ).cast(column.type)
    return aggregates


def _refine_group_ids(
    table: pa.Table, columns: Sequence[str], group_ids: np.ndarray
) -> np.ndarray:
    """Subdivide the groups by ``columns`` and return the new group IDs, treating null as a distinct value."""
    for name in columns:
        codes = (
            table[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        group_ids = (
            pa.array(group_ids * len(table) + codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return group_ids


def _doubling_steps(group_ids: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return strides 1, 2, 4, ..., each with a mask of where the sorted group IDs that far apart are equal."""
    steps, stride = [], 1
    while (same_group := group_ids[stride:] == group_ids[:-stride]).any():
        steps.append((stride, same_group))
        stride *= 2
    return steps


def _segmented_scan(
    reducer: np.ufunc,
    values: np.ndarray,
    segment_bounds: np.ndarray,
    steps: Sequence[tuple[int, np.ndarray]],
) -> np.ndarray:
    """Reduce each segment, then run a prefix scan over the segments of each group.

    The scan never subtracts, so one key's values cannot add rounding error to another key's sums.
    """
    totals = reducer.reduceat(np.append(values, values[:1]), segment_bounds)[::2].copy()
    for stride, same_group in steps:
        totals[stride:] = np.where(
            same_group, reducer(totals[:-stride], totals[stride:]), totals[stride:]
        )
    return totals
