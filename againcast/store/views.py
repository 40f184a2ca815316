"""Feature view definitions, each with an entity key, typed fields and a time to live (TTL)."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from againcast.schemas import FEATURES, HABIT_FEATURES, Schema
from againcast.sources.tables import read_table
from againcast.validation import require_known


@dataclass(frozen=True)
class FeatureView:
    """A feature view whose log has one row per ``id_column``, with an event time and a write time."""

    name: str
    key: str
    fields: Schema
    lifetime: timedelta
    time_column: str
    written_column: str
    id_column: str

    @property
    def schema(self) -> Schema:
        return {
            self.key: "string",
            self.id_column: "bigint",
            self.time_column: "timestamp_ntz",
            self.written_column: "timestamp_ntz",
            **self.fields,
        }

    @property
    def precedence(self) -> tuple[str, str, str]:
        """Ordering columns for selecting the latest row per key, compared descending with nulls last."""
        return self.time_column, self.written_column, self.id_column

    @property
    def is_placed(self) -> str:
        """SQL predicate requiring a non-null key and event time. Rows that fail it are never served."""
        return f"({self.key} IS NOT NULL AND {self.time_column} IS NOT NULL)"

    def checked_features(self, names: Sequence[str] | None) -> list[str]:
        """Validate and return the given feature names, or return all of them if ``names`` is None."""
        require_known(names or (), self.fields, f"feature of the view {self.name}")
        return list(self.fields if names is None else names)

    def read_log(self, spark: SparkSession, location: str) -> DataFrame:
        return read_table(spark, location, self.schema)


_PAIR_FEATURES = (
    "repeat_purchase_count",
    "product_view_count",
    "product_purchase_count",
)

USER_BEHAVIOR = FeatureView(
    name="user_behavior",
    key="user_id",
    fields={
        **{
            name: dtype
            for name, dtype in FEATURES.items()
            if name not in _PAIR_FEATURES
        },
        "days_since_last_purchase": "double",
        **HABIT_FEATURES,
    },
    lifetime=timedelta(days=30),
    time_column="feature_timestamp",
    written_column="created_timestamp",
    id_column="row_id",
)

USER_PUSHED = FeatureView(
    name="user_pushed",
    key="user_id",
    fields={
        name: dtype
        for name, dtype in FEATURES.items()
        if not name.startswith(("events_", "amount_"))
    },
    lifetime=timedelta(days=1),
    time_column="event_timestamp",
    written_column="pushed_at",
    id_column="push_id",
)

VIEWS = {view.name: view for view in (USER_BEHAVIOR, USER_PUSHED)}


def get_view(name: str) -> FeatureView:
    require_known([name], VIEWS, "feature view")
    return VIEWS[name]
