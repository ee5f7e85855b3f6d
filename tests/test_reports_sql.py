"""Recurring reports against the SQL that states their results."""

import pytest

from compare import assert_same, sf_dir
from frisk.plans import reports


@pytest.mark.parametrize("report, sql", [
    (reports.monthly_customers, reports.MONTHLY_CUSTOMERS_SQL),
    (reports.numeric_histograms, reports.NUMERIC_HISTOGRAMS_SQL),
    (reports.payment_reconciliation, reports.PAYMENT_RECONCILIATION_SQL),
])
def test_report_matches_sql(spark, duck, report, sql):
    assert_same(report(spark, sf_dir("0.01")), duck, sql)
