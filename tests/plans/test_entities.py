from statistics import fmean

import pytest

from againcast.plans import entities
from againcast.plans.synthesis import synthesize, synthesize_features
from againcast.schemas import EVENTS
from againcast.sources.dataset import LOG_END, Dataset
from againcast.sources.tables import read_table
from tests.building import DAY, START, make_dataframe, purchase, view, write

CUTOFF_SCHEMA = {
    "user_id": "string",
    "product_id": "string",
    "cutoff_time": "timestamp_ntz",
}
AGGREGATE_FUNCTIONS = {"max": max, "mean": fmean, "sum": sum}


def test_duplicate_events_get_unique_ids(spark, tmp_path):
    rows = [purchase("ann", "tea", START)] * 3 + [view("ann", "jam", START)]
    row_counts = entities.build_entity_set(
        spark, write(tmp_path / "log", EVENTS, rows), f"{tmp_path}/set"
    )
    assert row_counts == {"events": 4, "users": 1, "products": 2}
    assert (
        read_table(spark, f"{tmp_path}/set/events")
        .select("event_id")
        .distinct()
        .count()
        == 4
    )


def test_selects_primitives_and_columns_by_name(spark):
    events = make_dataframe(
        spark, EVENTS, [purchase("ann", "tea", START)] * 2
    ).selectExpr("*", "3 AS quantity")
    cutoffs = make_dataframe(spark, CUTOFF_SCHEMA, [("ann", "tea", START)])
    aggregates = entities.aggregates_at_cutoffs(
        cutoffs, events, "user_id", ["sum"], ["quantity"]
    )
    assert aggregates.drop(*CUTOFF_SCHEMA).first().asDict() == {"quantity_sum": 6}
    with pytest.raises(ValueError, match="Unknown aggregate 'median'"):
        entities.aggregates_at_cutoffs(cutoffs, events, "user_id", ["median"])
    with pytest.raises(ValueError, match="Unknown numeric column 'event_type'"):
        entities.aggregates_at_cutoffs(
            cutoffs, events, "user_id", ["sum"], ["event_type"]
        )
    with pytest.raises(ValueError, match="Unknown transform 'season'"):
        entities.with_calendar(events, "event_time", "event", ["season"])
    with pytest.raises(ValueError, match="positive depth"):
        synthesize(cutoffs, events, depth=0)


def compute_expected_features(events, entity, row, cutoff_time, depth):
    """Recursively compute the entity's expected features from events at or before the cutoff time."""
    related_entity = "product" if entity == "user" else "user"
    entity_key = f"{entity}_id"
    inputs = []
    for event in events:
        if event[entity_key] == row[entity_key] and event.event_time <= cutoff_time:
            inputs.append({"amount": event.amount})
            if depth > 1:
                inputs[-1]["event_weekday"] = event.event_time.weekday()
                inputs[-1] |= compute_expected_features(
                    events, related_entity, event, event.event_time, depth - 1
                )
    features = {f"{entity}_events_count": len(inputs)}
    for column in inputs[0] if inputs else ():
        values = [
            float(item[column]) for item in inputs if item[column] is not None
        ] or [0]
        features |= {
            f"{entity}_{column}_{name}": agg_func(values)
            for name, agg_func in AGGREGATE_FUNCTIONS.items()
        }
    return features


@pytest.mark.parametrize("depth", [1, 3])
def test_synthesis_matches_reference_implementation(
    spark, awkward_shop, tmp_path, depth
):
    events = Dataset(spark, awkward_shop).events().take(60)
    cutoffs = [("guest", "tea", LOG_END - days * DAY) for days in (0, 30, 90)]
    input_paths = write(tmp_path / "events", EVENTS, events), write(
        tmp_path / "cutoffs", CUTOFF_SCHEMA, cutoffs
    )
    report = synthesize_features(
        spark,
        *input_paths,
        f"{tmp_path}/matrix",
        ["count", *AGGREGATE_FUNCTIONS],
        ["weekday"],
        depth,
    )
    assert report["rows"] == len(cutoffs)
    for row in read_table(spark, f"{tmp_path}/matrix").collect():
        expected = {"cutoff_weekday": row.cutoff_time.weekday()}
        for entity in ("user", "product"):
            expected |= compute_expected_features(
                events, entity, row, row.cutoff_time, depth
            )
        assert {name: row[name] for name in report["feature_names"]} == pytest.approx(
            expected
        )
