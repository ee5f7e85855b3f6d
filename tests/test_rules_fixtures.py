"""Rules, segment, exports and cleaning on small literal rows (invented for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from frisk.functions.columns import rescale_match_score

UTC = timezone.utc
CHECKOUT_COLS = "id string, customer string, status string, mode string, created timestamp"


def _d(y, m, d):
    return datetime(y, m, d, tzinfo=UTC)


@pytest.mark.parametrize("value,expected", [(0.875, 0.875), (875.0, 0.875), (1.0, 1.0), (None, None)])
def test_match_score_rescale(spark, value, expected):
    df = spark.createDataFrame([(value,)], "s double")
    got = df.select(rescale_match_score("s").alias("r")).first()["r"]
    assert got == (pytest.approx(expected) if expected is not None else None)
