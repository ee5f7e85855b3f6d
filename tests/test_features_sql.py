"""Feature views against the SQL that states their results on the sf0.01 tables."""

import pytest

from compare import assert_same, sf_dir
from frisk.plans import features as fe

CASES = [
    (fe.charge_stats, fe.CHARGE_STATS_SQL),
    (fe.payment_intent_stats, fe.PAYMENT_INTENT_STATS_SQL),
    (fe.store_stats, fe.STORE_STATS_SQL),
    (fe.customer_profile, fe.CUSTOMER_PROFILE_SQL),
    (fe.card_attributes, fe.CARD_ATTRIBUTES_SQL),
    (fe.checkout_velocity, fe.CHECKOUT_VELOCITY_SQL),
    (fe.latest_features, fe.LATEST_FEATURES_SQL),
    (fe.base_checkouts, fe.BASE_CHECKOUTS_SQL),
    (fe.base_customers, fe.BASE_CUSTOMERS_SQL),
    (fe.base_payment_intents, fe.BASE_PAYMENT_INTENTS_SQL),
    (fe.base_stores, fe.BASE_STORES_SQL),
    (fe.base_charges, fe.BASE_CHARGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, duck, query, sql):
    assert_same(query(spark, sf_dir("0.01")), duck, sql)
