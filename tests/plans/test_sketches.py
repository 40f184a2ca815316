from datetime import date

import pytest

from againcast.plans import queries, sketches
from againcast.schemas import EVENTS
from againcast.sources.dataset import Dataset
from againcast.sources.tables import read_table
from tests.building import START, make_dataframe, purchase, view, write
from tests.comparing import assert_rows_equal


def test_reach_is_exact_at_low_cardinality(spark, awkward_shop):
    events = Dataset(spark, awkward_shop).events().collect()

    def count_distinct_products(user, event_type):
        return len(
            {
                e.product_id
                for e in events
                if (e.user_id, e.event_type) == (user, event_type)
            }
        )

    expected = [
        (
            user,
            count_distinct_products(user, "view"),
            count_distinct_products(user, "purchase"),
        )
        for user in {e.user_id for e in events}
    ]
    assert_rows_equal(queries.approx_user_product_reach(spark, awkward_shop), expected)


def test_new_events_merge_into_saved_sketches_without_double_counting(spark, tmp_path):
    for name, products in [("old", range(20_000)), ("new", range(10_000, 30_000))]:
        events_path = write(
            tmp_path / name, EVENTS, [view("ann", f"p{n}", START) for n in products]
        )
        sketches.add_reach_sketches(spark, events_path, f"{tmp_path}/sketches")
    reach = sketches.estimate_reach(read_table(spark, f"{tmp_path}/sketches")).collect()
    assert reach == [("ann", pytest.approx(30_000, rel=0.03), 0)]


def test_store_size_estimates_are_close_to_exact_counts(spark, awkward_shop):
    events = Dataset(spark, awkward_shop).events().collect()
    sizes = queries.approx_rolling_store_size(spark, awkward_shop).collect()
    assert len({row.report_date for row in sizes}) == len(sizes) == 181
    for report_date, event_count, *estimates in sizes:
        window_events = [
            event
            for event in events
            if 0 <= (report_date - event.event_time.date()).days < 30
        ]
        buyers = {
            event.user_id for event in window_events if event.event_type == "purchase"
        }
        exact_counts = [
            len({event.user_id for event in window_events}),
            len(buyers),
            len({event[:2] for event in window_events}),
        ]
        assert event_count == len(window_events) and estimates == pytest.approx(
            exact_counts, rel=0.02
        )


def test_rolling_window_includes_event_for_30_calendar_days(spark):
    events = make_dataframe(spark, EVENTS, [purchase("ann", "tea", START)])
    sizes = sketches.rolling_store_size(events, date(2025, 3, 30), date(2025, 3, 31))
    assert_rows_equal(
        sizes, [(date(2025, 3, 30), 1, 1, 1, 1), (date(2025, 3, 31), 0, 0, 0, 0)]
    )
