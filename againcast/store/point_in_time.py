"""Point-in-time joins of requests and training cutoffs to feature views."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.measures import Measure
from againcast.jobs import Report, job, overwrite_table
from againcast.operators.asof import History, Reach, aggregate_as_of
from againcast.plans.labels import labelled_first_purchases
from againcast.schemas import LABEL
from againcast.sources.events import read_events
from againcast.sources.scratch import stage
from againcast.sources.tables import read_table
from againcast.store.views import USER_BEHAVIOR, FeatureView, get_view
from againcast.validation import require_columns


@dataclass(frozen=True)
class ViewLookup:
    """A feature lookup against a view's log. Defaults to all fields and the view's TTL.

    With ``as_known``, a row is visible only once written, which prevents leakage from later corrections.
    """

    view: FeatureView
    log: DataFrame
    features: Sequence[str] | None = None
    lifetime: timedelta | None = None
    as_known: bool = False

    @property
    def columns(self) -> list[str]:
        view = self.view
        return [view.id_column, view.time_column, *view.checked_features(self.features)]

    @property
    def alive_for(self) -> timedelta:
        return self.view.lifetime if self.lifetime is None else self.lifetime

    def history(self, alias: str, bounds: Reach) -> History:
        """Build a history that tracks the latest row as a running max of structs ordered by precedence."""
        view = self.view
        row_struct = (
            f"struct({', '.join(dict.fromkeys([*view.precedence, *self.columns]))})"
        )
        visible_at = F.col(view.time_column)
        if self.as_known:
            visible_at = F.greatest(view.time_column, view.written_column)
        pruned_log = bounds.narrow(
            self.log.where(view.is_placed), view.time_column, self.alive_for
        )
        return History(pruned_log, visible_at, [Measure(alias, "max", row_struct)])

    def if_alive(self, row: Column, as_of: Column) -> Column:
        return F.when(row[self.view.time_column] >= as_of - F.lit(self.alive_for), row)


def group_features_by_view(feature_refs: Sequence[str]) -> dict[str, list[str]]:
    """Validate ``<view>:<feature>`` references and group the feature names by view."""
    features = defaultdict(list)
    for feature_ref in feature_refs:
        view, _, feature = feature_ref.partition(":")
        features[view] += get_view(view).checked_features([feature])
    return dict(features)


def join_views_as_of(
    entity_df: DataFrame, time_column: str, *lookups: ViewLookup
) -> DataFrame:
    """As-of join the ID, timestamp and features of each view's latest unexpired row, or nulls if none.

    All views are joined in one pass. Nulls in the matched row are not forward-filled from older rows.
    """
    join_keys = {lookup.view.key for lookup in lookups}
    if len(join_keys) != 1:
        raise ValueError("Views that are joined together need one common key")
    require_columns(entity_df, [*join_keys, time_column], "The table to look up")
    output_columns = [
        *entity_df.columns,
        *[name for lookup in lookups for name in lookup.columns],
    ]
    if duplicate_columns := sorted(
        {name for name in output_columns if output_columns.count(name) > 1}
    ):
        raise ValueError(
            f"The join would repeat the columns {', '.join(duplicate_columns)}"
        )

    by_alias = {f"_view_{index}": lookup for index, lookup in enumerate(lookups)}
    bounds = Reach.of(entity_df, list(join_keys), time_column)
    histories = [lookup.history(alias, bounds) for alias, lookup in by_alias.items()]
    unexpired = {
        alias: lookup.if_alive(F.col(alias), F.col(time_column))
        for alias, lookup in by_alias.items()
    }
    joined_df = aggregate_as_of(
        entity_df, list(join_keys), time_column, *histories
    ).withColumns(unexpired)
    view_columns = [
        f"{alias}.{name}"
        for alias, lookup in by_alias.items()
        for name in lookup.columns
    ]
    return joined_df.selectExpr(*entity_df.columns, *view_columns)


@job
def retrieve_past_features(
    spark: SparkSession,
    entities: str,
    time_column: str,
    log: str,
    output: str,
    view: str,
    features: Sequence[str] | None = None,
    lifetime: timedelta | None = None,
    as_known: bool = False,
) -> Report:
    """Enrich an entity table with a view's features as of each row's timestamp and write the result."""
    feature_view = get_view(view)
    df = read_table(spark, entities)
    lookup = ViewLookup(
        feature_view, feature_view.read_log(spark, log), features, lifetime, as_known
    )
    return overwrite_table(
        join_views_as_of(df, time_column, lookup),
        output,
        found=F.count(feature_view.time_column),
    )


@job
def build_training_set_from_view(
    spark: SparkSession,
    events: str,
    log: str,
    output: str,
    view: str = USER_BEHAVIOR.name,
) -> Report:
    """Write labels from the event log, joined to the view's features as known at each cutoff."""
    feature_view = get_view(view)
    lookup = ViewLookup(feature_view, feature_view.read_log(spark, log), as_known=True)
    examples = labelled_first_purchases(read_events(spark, events)).drop(
        "next_purchase_time"
    )
    return overwrite_table(
        join_views_as_of(stage(examples), "cutoff_time", lookup),
        output,
        rows_with_features=F.count(feature_view.id_column),
        positive_share=F.avg(LABEL),
    )
