"""Risk-score evaluation and threshold search against the SQL that states their results on the sf0.01 tables."""

import pytest

from compare import assert_same, sf_dir
from frisk.plans import evaluation as ev
from frisk.plans import model as mo

CASES = [
    (ev.risk_score_roc_auc, ev.RISK_SCORE_ROC_AUC_SQL),
    (ev.risk_score_average_precision, ev.RISK_SCORE_AVERAGE_PRECISION_SQL),
    (ev.confusion_at_threshold, ev.CONFUSION_AT_THRESHOLD_SQL),
    (mo.threshold_grid_search, mo.THRESHOLD_GRID_SEARCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, duck, query, sql):
    assert_same(query(spark, sf_dir("0.01")), duck, sql)
