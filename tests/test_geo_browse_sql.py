"""Geo-time features and browsing against the SQL that states their results on the sf0.01 tables."""

from compare import assert_same, sf_dir
from frisk.plans import browse, geo


def test_geo_time_features(spark, duck):
    assert_same(geo.geo_time_features(spark, sf_dir("0.01")), duck, geo.GEO_TIME_FEATURES_SQL)


def test_look_backs_move_only_number_time_label_and_area(spark, monkeypatch):
    moved, lookback = [], geo.positional_lookback
    monkeypatch.setattr(geo, "positional_lookback", lambda df, *rest: moved.append(set(df.columns)) or lookback(df, *rest))
    geo.geo_time_features(spark, sf_dir("0.001"))
    assert moved == [{area, "created", "_row", "label"} for area in ("province", "postal")]


def test_browse_first_page(spark, duck):
    assert_same(browse.browse_checkouts(spark, sf_dir("0.01")), duck, browse.BROWSE_CHECKOUTS_SQL)
