"""Drift and decision reports on invented rows with hand-written results, and against their SQL."""

from __future__ import annotations

from datetime import date
from math import log

import pytest

from compare import assert_same, sf_dir
from frisk.plans import dunning, lookalikes


@pytest.mark.parametrize("report, sql", [
    (dunning.dunning_history, dunning.DUNNING_HISTORY_SQL), (dunning.dunning_vintages, dunning.DUNNING_VINTAGES_SQL),
    (lookalikes.blacklist_lookalikes, lookalikes.BLACKLIST_LOOKALIKES_SQL)])
def test_reports_match_sql(spark, duck, report, sql):
    assert_same(report(spark, sf_dir("0.01")), duck, sql)


def test_lookalikes_of_blocked_emails(spark):
    emails = ["bad@x.test", " BAD@x.test", "bat@x.test", "bd@x.test", "bbad@x.test", "bda@x.test", "", None, "é@x.test"]
    customers = spark.createDataFrame([(str(i), e, 20.0) for i, e in enumerate(emails)], "id string, email string, dunning_days double")
    blocked = spark.createDataFrame([("bad@x.test",), ("Bad@x.test ",), ("",), ("e@x.test",)], "email string")
    got = {(r.customer_id, r.blocked_email, r.edits) for r in lookalikes.near_blocked(customers, blocked).collect()}
    assert got == {("1", "bad@x.test", 0), *[(i, "bad@x.test", 1) for i in "234"], ("8", "e@x.test", 1)}
