"""Streaming jobs: final results equal the batch jobs, late rows revise later rows, and a stopped job resumes."""

from __future__ import annotations

import os
import random
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from frisk.streaming import lateness


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _stage(spark, df, land: str, start: int, n: int) -> None:
    """Write rows in arrival order as files ``start .. start+n-1`` of a landing folder."""
    ordered = df.withColumn("_arrival", F.monotonically_increasing_id())
    bounds = ordered.approxQuantile("_arrival", [i / n for i in range(1, n)], 0.0) if n > 1 else []
    part = sum((F.col("_arrival") > F.lit(b)).cast("int") for b in bounds) if bounds else F.lit(0)
    ordered = ordered.withColumn("_f", part)
    for i in range(n):
        ordered.where(F.col("_f") == i).drop("_arrival", "_f").coalesce(1).write.parquet(
            os.path.join(land, f"arrivals-{start + i:04d}"))


def test_late_rows_do_not_depend_on_batches(spark, tmp_path):
    rng = random.Random(9)
    start = datetime(2024, 2, 27)
    rows = []
    for i in range(400):
        created = start + timedelta(seconds=rng.randrange(6 * 86_400))
        arrived = created + timedelta(seconds=rng.choice([2, 2, 2, 86_400, 86_402, 4 * 86_400]))
        rows.append((i, f"k{rng.randrange(300)}", created, arrived))
    rows += [(400, "x", start + timedelta(days=1), start + timedelta(days=2)), (401, "y", start + timedelta(days=2), start + timedelta(days=2))]

    firsts, expected = {}, defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[3], r[0])):
        firsts.setdefault(row[1], row)
    for _, _, created, arrived in firsts.values():
        behind = (max(c for _, _, c, a in rows if a <= arrived) - created).total_seconds() / 3600
        if behind > 24:
            expected[arrived.date()].append(behind)
    expected = {day: (len(b), pytest.approx(sum(b) / len(b)), pytest.approx(max(b))) for day, b in expected.items()}

    df = spark.createDataFrame(rows, lateness.ARRIVALS_SCHEMA)
    for n, split in enumerate([F.lit(0), F.floor(F.col("arrival_id") / 101), 3 - F.floor(F.col("arrival_id") / 101)]):
        land, out = f"{tmp_path}/land{n}", f"{tmp_path}/out{n}"
        for part in range(4 if n else 1):
            df.where(split == part).coalesce(1).write.mode("append").parquet(land)
            lateness.stream_late_rows(spark, land, out)
        got = {r.arrival_day: tuple(r)[1:] for r in lateness.late_row_report(spark, out).collect()}
        assert len(got) > 3 and got == expected
