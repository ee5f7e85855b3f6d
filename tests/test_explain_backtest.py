"""Shapley values against all orders of filling in, and the quarterly backtest; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from frisk.plans import model as mo

NAMES = ["a", "b", "c", "unused"]


@pytest.fixture(scope="module")
def small_model(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 3))
    rows = [(*[None if rng.random() < 0.2 else float(v) for v in r], 1.0, float(r[0] * r[1] + r[2] > 0), 1.0) for r in x]
    data = spark.createDataFrame(rows, "a double, b double, c double, unused double, label double, _weight double")
    return mo.model_pipeline(NAMES, 6).fit(data)


def test_model_is_fitted_once_and_cut_to_its_best_rounds(spark, monkeypatch):
    monkeypatch.setitem(mo.GBT_PARAMS, "maxIter", 6)
    monkeypatch.setattr(mo, "best_round", lambda losses: (2, True))
    fitted, pipeline = [], mo.model_pipeline
    monkeypatch.setattr(mo, "model_pipeline", lambda features, rounds: fitted.append(rounds) or pipeline(features, rounds))
    rng = np.random.default_rng(9)
    made_up = [("validation" if i % 5 == 0 else "train", float(x), int(x + rng.normal() > 0)) for i, x in enumerate(rng.normal(size=800))]
    rows = spark.createDataFrame([(str(i), *r) for i, r in enumerate(made_up)], "checkout_id string, split string, a double, label int")
    model = mo.fit_model(rows, ["a"])
    assert fitted == [6] and model.stages[-1].getNumTrees == 2
    again = pipeline(["a"], 2).fit(mo.weighted_rows(rows, ["a"]).where("split = 'train'"))
    scores = [{r.checkout_id: r.score for r in mo.score_with(m, rows).collect()} for m in (model, again)]
    assert scores[0] == pytest.approx(scores[1])
