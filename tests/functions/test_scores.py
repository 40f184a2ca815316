from math import inf, nan

import pytest
from pyspark.sql import functions as F

from againcast.functions.scores import confidence, predict_label, finite_or_zero
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal


def test_confidence_bands_and_predicted_labels_at_boundaries(spark):
    expected = [
        (0.0, "high", "high", 0),
        (0.29, "high", "high", 0),
        (0.3, "medium", "medium", 0),
        (0.375, "medium", "medium", 0),
        (0.4, "low", "medium", 0),
        (0.5, "low", "medium", 0),
        (0.6, "low", "medium", 1),
        (0.7, "medium", "medium", 1),
        (0.71, "high", "high", 1),
        (1.01, None, None, 1),
        (None, None, None, None),
    ]
    scores_df = make_dataframe(spark, {"p": "double"}, [row[:1] for row in expected])
    actual_df = scores_df.select(
        "p",
        confidence(scores_df.p),
        confidence(scores_df.p, 2),
        predict_label(scores_df.p),
    )
    assert_rows_equal(actual_df, expected)


def test_confidence_rejects_unsupported_band_count(spark):
    with pytest.raises(ValueError, match="2 or 3 bands"):
        confidence(F.lit(0.5), bands=4)


def test_replaces_null_and_non_finite_values_with_zero(spark):
    df = make_dataframe(
        spark, {"x": "double"}, [(None,), (nan,), (inf,), (-inf,), (-1.0,)]
    )
    assert_rows_equal(df.select(finite_or_zero("x")), [(0.0,)] * 4 + [(-1.0,)])
