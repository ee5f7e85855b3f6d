"""Text sources, timestamp parsing and serving helpers on small hand-built rows (invented for the tests)."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from frisk.functions.columns import coerce_numeric, parse_utc
from frisk.sources.tables import read_csv_table


def test_csv_table_with_index_column_and_offsets(spark):
    folder = tempfile.mkdtemp(prefix="frisk-csv-")
    path = os.path.join(folder, "addresses.csv")
    with open(path, "w") as f:
        f.write(",id,locality,city,state,administrative_area_level_1,country,postal_code\n")
        f.write('0,a1,Loc,"Town, North",TS,Reg,IT,51010.0\n1,a2,,City,,,IT,\n')
    df = read_csv_table(spark, path, "addresses")
    rows = {r["id"]: r for r in df.collect()}
    assert rows["a1"]["city"] == "Town, North" and rows["a1"]["postal_code"] == "51010.0"
    assert rows["a2"]["state"] is None


def test_parse_utc_and_coerce(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-01-02 03:04:05+00:00",), ("nope",)], "t string")
    got = [r[0] for r in df.select(parse_utc("t").cast("string")).collect()]
    assert got == ["2024-01-02 03:04:05", "2024-01-02 03:04:05", None]
    n = spark.createDataFrame([("3",), ("x",), (None,)], "v string").select(coerce_numeric("v").alias("v"))
    assert [r["v"] for r in n.collect()] == [3.0, 0.0, 0.0]


def test_cache_is_found_again_after_an_interrupted_write(spark, tmp_path):
    from frisk.plans.store import cached_path

    path = f"{tmp_path}/table"
    assert cached_path(spark, path) == (path, False)
    (tmp_path / "table").mkdir()  # what a write leaves that never ended
    sibling, complete = cached_path(spark, path)
    assert sibling.startswith(f"{path}-") and not complete
    spark.range(3).write.parquet(sibling)
    found, complete = cached_path(spark, path)
    assert complete and spark.read.parquet(found).count() == 3


def test_written_area_features_are_not_computed_again(spark, monkeypatch, tmp_path):
    from compare import sf_dir
    from frisk.plans import store

    monkeypatch.setattr(store, "_run_root", lambda *_: str(tmp_path))
    first = store.feature_tables(spark, sf_dir("0.001"), ("geo_time_features",))["geo_time_features"].count()
    monkeypatch.setattr(store.geo, "geo_time_table", None)
    both = store.feature_tables(spark, sf_dir("0.001"), ("geo_time_features", "store_stats"))
    assert both["geo_time_features"].count() == first and both["store_stats"].count() > 0
