import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from againcast.functions.json_objects import (
    JsonField,
    with_json_fields,
    with_json_object,
)
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal

JSON_LIKE_STRINGS = st.sampled_from(
    ["12", "-1.5e3", "true", "null", "[1]", "{}", "NaN", "Infinity", ""]
)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text()
    | JSON_LIKE_STRINGS
)
VALUES = (
    SCALARS | st.lists(SCALARS, max_size=2) | st.dictionaries(st.just("name"), SCALARS)
)
OBJECTS = st.dictionaries(
    st.sampled_from(["name", "size", "Size", "items", "broken"]), VALUES
)


def read(spark, payloads, data_type="double"):
    df = make_dataframe(spark, {"text": "string"}, [(payload,) for payload in payloads])
    columns = {
        "name": JsonField("name", "string"),
        "size": JsonField("size", data_type),
        "other": JsonField("Size", data_type),
    }
    return with_json_fields(df, "text", columns).drop("other")


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(OBJECTS, min_size=40, max_size=40))
def test_parses_fields_only_when_json_type_matches(spark, objects):
    def make_expected_row(fields):
        name = fields.get("name")
        size = fields.get("size")
        expected_size = float(size) if type(size) in (int, float) else None
        return (
            json.dumps(fields),
            True,
            name if isinstance(name, str) else None,
            expected_size,
        )

    assert_rows_equal(
        read(spark, map(json.dumps, objects)), map(make_expected_row, objects)
    )


def test_rejects_malformed_and_non_object_json(spark):
    # These payloads are intentionally invalid.
    payloads = [
        None,
        "",
        " ",
        "null",
        "3",
        '"x"',
        "[{}]",
        '{"name": "a"',
        "{} x",
        "{},{}",
        "{'name': 'a'}",
    ]
    payloads += [
        '{"size": NaN}',
        '{"size": 01}',
        '{"name": "a",}',
        '{"name": "a"}]',
        "{}{}",
    ]
    payloads += ["{},null]} junk", '{},{}],"x":[1', "{},{}]}", '{}],"items":[{},{}']
    assert_rows_equal(
        read(spark, payloads), [(payload, False, None, None) for payload in payloads]
    )
    df = make_dataframe(spark, {"text": "string"}, [(payload,) for payload in payloads])
    assert (
        with_json_object(df, "text", "members").where("members IS NOT NULL").isEmpty()
    )


def test_parses_whitespace_and_duplicate_keys_like_python_json(spark):
    expected = [
        (' {"size":1 ,"size": 2}\n', True, None, 2.0),
        ('{"name": 1, "name": "a"}', True, "a", None),
    ]
    assert_rows_equal(read(spark, [row[0] for row in expected]), expected)


def test_decimals_round_half_up_without_precision_loss(spark):
    max_decimal = "9999999999999999.99"
    cases = {
        "1.005": "1.01",
        "-2.675": "-2.68",
        "1e2": "100.00",
        max_decimal: max_decimal,
    }
    cases |= {
        "1.00499999999999999": "1.00",
        "100.499999999999999e-2": "1.00",
        "9999999999999.995": "1e13",
    }
    expected = [
        (f'{{"size": {raw}}}', True, None, Decimal(rounded))
        for raw, rounded in cases.items()
    ]
    expected += [
        (f'{{"size": {raw}}}', True, None, None)
        for raw in ("1e16", f"{max_decimal}5", "1e999999999")
    ]
    assert_rows_equal(
        read(spark, [row[0] for row in expected], "decimal(18,2)"), expected
    )
