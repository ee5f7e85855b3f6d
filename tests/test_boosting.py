"""Boosted trees against ``pyspark.ml``'s own; all rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from frisk.plans import model as mo

PARAMS = {"featuresCol": "x", "labelCol": "label", "weightCol": "weight", "maxDepth": 5, "minInstancesPerNode": 20, "maxIter": 8}


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=3000), rng.poisson(2, 3000), rng.random(3000) < 0.01, np.full(3000, -1.0)])
    label = x[:, 0] * x[:, 1] + 5 * x[:, 2] + rng.normal(size=3000) > 1
    data = spark.createDataFrame([(r.tolist(), float(y), 3.0 if y else 1.0) for r, y in zip(x, label)],
                                 "x array<double>, label double, weight double")
    return data.withColumn("x", array_to_vector("x")).repartition(3).persist()


def scores(model, rows) -> np.ndarray:
    return np.array([r[0][1] for r in model.transform(rows).select("probability").collect()])


def test_a_tree_takes_few_jobs(spark):
    rng = np.random.default_rng(4)
    data = spark.createDataFrame([(float(x), float(x + rng.normal() > 0), 1.0) for x in rng.normal(size=2000)],
                                 "a double, label double, _weight double").coalesce(1)
    jobs = []
    for rounds in (2, 12):
        spark.sparkContext.setJobGroup(f"trees-{rounds}", "")
        mo.model_pipeline(["a"], rounds).fit(data)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"trees-{rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] <= 20  # for ten more trees
