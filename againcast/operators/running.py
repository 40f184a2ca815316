"""Running aggregates per key, with hot keys distributed across many tasks.

Each range of a hot key is a separate window partition that starts with a seed row holding the
aggregates of the preceding ranges. Seeds come from a map-side aggregation of only the hot-key
rows, so the data is shuffled once and no join or broadcast is needed.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DataType, NumericType, StructType

from againcast.functions.measures import Measure, get_subkey_columns
from againcast.operators.ranges import Ranges
from againcast.operators.scans import cumulative_aggregates_at

# Target sizes for tasks and buckets. Larger tables get more of them rather than bigger ones.
ROWS_PER_TASK = 500_000
ROWS_PER_BUCKET = 25_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED_BATCH_BYTES = str(2**31 - 1)

_ARROW_KEY_TYPES = {"string", "int", "bigint", "date", "timestamp_ntz"}
_ARROW_MEASURE_TYPES = {"bigint", "double", "timestamp_ntz"}

_RANGE = "_range"
_IS_ROW = "_is_row"


def with_running_aggregates(
    rows: DataFrame,
    ranges: Ranges,
    behind: Sequence[Measure] = (),
    ahead: Sequence[Measure] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add each measure aggregated over the key's preceding (``behind``) or following (``ahead``) rows.

    The current row is included if ``inclusive`` is true. Tied rows are processed in arbitrary order
    and stay in one task, so pre-aggregate duplicates or end the sort order with a tie-breaker.
    """
    measure_specs = [(m, "ASC") for m in behind] + [(m, "DESC") for m in ahead]
    measure_names = {measure.name for measure, _ in measure_specs}
    passthrough_cols = [name for name in rows.columns if name not in measure_names]
    seeded_df, value_cols = _with_range_offsets(rows, ranges, measure_specs)
    # Spark drops constants from window keys but not from repartition keys, which would cause a second shuffle.
    keys = [*ranges.keys, _RANGE] if ranges.cuts or not ranges.keys else ranges.keys

    window_exprs = [
        _running_aggregate_sql(
            measure,
            partition=[*keys, *measure.per],
            order=[_IS_ROW, *[f"{column} {direction}" for column in ranges.order]],
            inclusive=inclusive,
        )
        + f" AS {measure.name}"
        for measure, direction in measure_specs
    ]
    # A task buffers its rows once per sort. Small tables are left to adaptive query execution.
    num_sorts = len({(measure.per, direction) for measure, direction in measure_specs})
    num_tasks = ranges.row_count * num_sorts // ROWS_PER_TASK
    repartition_args = (
        [num_tasks]
        if num_tasks > rows.sparkSession.sparkContext.defaultParallelism
        else []
    )
    return (
        seeded_df.repartition(*repartition_args, *keys)
        .select(*passthrough_cols, _RANGE, _IS_ROW, *value_cols)
        .selectExpr(*passthrough_cols, _IS_ROW, *window_exprs)
        .where(_IS_ROW)
        .drop(_IS_ROW)
    )


@contextmanager
def bucketed_totals(spark: SparkSession) -> Iterator[None]:
    """Enable bucketing in ``running_aggregates_at``, for narrow tables both built and written in this context.

    Bucketing is only faster when Arrow batches are limited by row count alone; otherwise Spark checks
    the batch's byte size after every row. A limit already set on the session is left unchanged.
    """
    was_unset = spark.conf.get(_BATCH_BYTES_SETTING, None) is None
    if was_unset:
        spark.conf.set(_BATCH_BYTES_SETTING, _UNLIMITED_BATCH_BYTES)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_BYTES_SETTING)


def running_aggregates_at(
    rows: DataFrame,
    ranges: Ranges,
    wanted: str,
    columns: Sequence[str],
    behind: Sequence[Measure] = (),
    ahead: Sequence[Measure] = (),
) -> DataFrame:
    """Return ``columns`` and the running aggregates for rows that match the SQL predicate ``wanted``.

    Window functions sort and copy every row with all its measures, once per direction and subkey.
    Inside ``bucketed_totals``, numeric and timestamp measures are instead processed in small buckets
    of complete ranges, and aggregates are materialized only for the matching rows.
    """
    measure_specs = [(m, "ASC") for m in behind] + [(m, "DESC") for m in ahead]
    spark = rows.sparkSession
    measures = [*behind, *ahead]
    measure_names = [measure.name for measure in measures]
    keys = [*ranges.keys, _RANGE]
    order = ranges.order
    group_cols = [*ranges.keys, *get_subkey_columns(measures)]
    schema = rows.select(
        *columns, *[measure.of_row() for measure in measures]
    ).schema.toNullable()
    if not (
        spark.conf.get(_BATCH_BYTES_SETTING, None) == _UNLIMITED_BATCH_BYTES
        and {dtype for _, dtype in rows.select(*group_cols, *order).dtypes}
        <= _ARROW_KEY_TYPES
        and {schema[name].dataType.simpleString() for name in measure_names}
        <= _ARROW_MEASURE_TYPES
        and _is_arrow_safe(schema)
    ):
        return (
            with_running_aggregates(rows, ranges, behind, ahead)
            .where(wanted)
            .select(*columns, *measure_names)
        )

    seeded_df, value_cols = _with_range_offsets(rows, ranges, measure_specs)
    arrow_schema = to_arrow_schema(schema)

    def aggregate_bucket(table: pa.Table) -> pa.Table:
        is_data = table[_IS_ROW].to_numpy()
        is_selected = table["_is_wanted"].to_numpy()
        aggregates = cumulative_aggregates_at(
            table.combine_chunks(), keys, order, measure_specs, is_data, is_selected
        )
        selected_rows = table.select(columns).filter(is_selected)
        return pa.table(
            [*selected_rows.columns, *[aggregates[name] for name in measure_names]],
            schema=arrow_schema,
        )

    num_buckets = ranges.row_count // ROWS_PER_BUCKET + 1
    num_tasks = max(
        ranges.row_count // ROWS_PER_TASK,
        min(num_buckets, 2 * spark.sparkContext.defaultParallelism),
    )
    return (
        seeded_df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(num_buckets)))
        .repartition(num_tasks, "_bucket")
        .sortWithinPartitions("_bucket")
        .select(
            *dict.fromkeys(["_bucket", _RANGE, _IS_ROW, *group_cols, *order, *columns]),
            F.expr(f"{_IS_ROW} AND ({wanted}) IS TRUE AS _is_wanted"),
            *value_cols,
        )
        .groupBy("_bucket")
        .applyInArrow(aggregate_bucket, schema)
    )


def with_row_number(rows: DataFrame, ranges: Ranges, name: str) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each key, sorted by ``ranges.order``."""
    return with_running_aggregates(rows, ranges, [Measure(name, "sum", "1L")])


def _is_arrow_safe(kind: DataType) -> bool:
    """Return whether values of this type are guaranteed to round-trip through Arrow unchanged."""
    if isinstance(kind, StructType):
        return all(_is_arrow_safe(field.dataType) for field in kind)
    return (
        isinstance(kind, NumericType | BooleanType)
        or kind.simpleString() in _ARROW_KEY_TYPES
    )


def _with_range_offsets(
    rows: DataFrame, ranges: Ranges, measure_specs: Sequence[tuple[Measure, str]]
) -> tuple[DataFrame, list[Column]]:
    """Add range IDs and seed rows, and also return the measure expressions to evaluate after the shuffle."""
    measures = [measure for measure, _ in measure_specs]
    names = [m.name for m in measures]
    value_cols = [m.of_row() for m in measures]
    tagged_df = ranges.assign(rows, _RANGE).withColumn(_IS_ROW, F.lit(True))
    if not ranges.cuts:
        return tagged_df, value_cols
    hot_df = tagged_df.where(ranges.is_hot()).select(
        *ranges.keys, *get_subkey_columns(measures), _RANGE, *value_cols
    )
    seeds_df = (
        _seeds(hot_df, ranges.keys, measure_specs)
        .withColumn("_seed", F.struct(*names))
        .drop(*names)
    )
    value_cols = [
        F.expr(f"IF({_IS_ROW}, {m.value}, _seed.{m.name}) AS {m.name}")
        for m in measures
    ]
    return tagged_df.unionByName(seeds_df, allowMissingColumns=True), value_cols


def _seeds(
    hot: DataFrame, keys: Sequence[str], measure_specs: Sequence[tuple[Measure, str]]
) -> DataFrame:
    """Build one seed row per range, and per subkey within it, holding the range's initial aggregate values."""
    measures = [measure for measure, _ in measure_specs]
    subkeys = get_subkey_columns(measures)
    levels = dict.fromkeys(measure.per for measure in measures)
    grouping_sets = [[*keys, _RANGE, *level] for level in levels]
    range_aggregates_df = hot.groupingSets(grouping_sets, *keys, _RANGE, *subkeys).agg(
        F.grouping_id().alias("_level"),
        *[measure.of_partials() for measure in measures],
    )

    def get_grouping_id(level: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(subkeys)) if name not in level
        )

    def build_seed_expr(measure: Measure, direction: str) -> str:
        partition = [*keys, *subkeys, "_level"]
        order = [f"{_RANGE} {direction}"]
        window_expr = _running_aggregate_sql(measure, partition, order, inclusive=False)
        return f"IF(_level = {get_grouping_id(measure.per)}, {window_expr}, NULL) AS {measure.name}"

    seed_exprs = [
        build_seed_expr(measure, direction) for measure, direction in measure_specs
    ]
    return range_aggregates_df.selectExpr(
        *keys, _RANGE, *subkeys, f"false AS {_IS_ROW}", *seed_exprs
    )


def _running_aggregate_sql(
    measure: Measure, partition: Sequence[str], order: Sequence[str], inclusive: bool
) -> str:
    # With a hash as the leading partition key, the window sort rarely has to compare the full keys.
    keys = ", ".join(partition)
    return (
        f"{measure.fold}({measure.name}) OVER (PARTITION BY xxhash64({keys}), {keys} "
        f"ORDER BY {', '.join(order)} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if inclusive else '1 PRECEDING'})"
    )
