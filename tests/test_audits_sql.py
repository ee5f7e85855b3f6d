"""Audit queries against the SQL that states their results on the sf0.01 tables."""

import pytest

from compare import assert_same, sf_dir
from frisk.plans import audits as au

CASES = [
    (au.value_frequencies, au.VALUE_FREQUENCIES_SQL),
    (au.duplicate_count_histogram, au.DUPLICATE_COUNT_HISTOGRAM_SQL),
    (au.duplicate_keys, au.DUPLICATE_KEYS_SQL),
    (au.address_linkage, au.ADDRESS_LINKAGE_SQL),
    (au.temporal_distribution, au.TEMPORAL_DISTRIBUTION_SQL),
    (au.dunning_threshold_sweep, au.DUNNING_THRESHOLD_SWEEP_SQL),
    (au.label_correlations, au.LABEL_CORRELATIONS_SQL),
    (au.email_domain_fraud, au.EMAIL_DOMAIN_FRAUD_SQL),
    (au.postal_code_format, au.POSTAL_CODE_FORMAT_SQL),
    (au.iqr_outliers, au.IQR_OUTLIERS_SQL),
    (au.checkout_funnel, au.CHECKOUT_FUNNEL_SQL),
    (au.intent_status_funnel, au.INTENT_STATUS_FUNNEL_SQL),
    (au.category_grade_crosstab, au.CATEGORY_GRADE_CROSSTAB_SQL),
    (au.charge_status_crosstab, au.CHARGE_STATUS_CROSSTAB_SQL),
    (au.subscription_value_buckets, au.SUBSCRIPTION_VALUE_BUCKETS_SQL),
    (au.failure_bins_success, au.FAILURE_BINS_SUCCESS_SQL),
    (au.addon_impact, au.ADDON_IMPACT_SQL),
    (au.retry_bands, au.RETRY_BANDS_SQL),
    (au.customer_payment_segments, au.CUSTOMER_PAYMENT_SEGMENTS_SQL),
    (au.amount_consistency, au.AMOUNT_CONSISTENCY_SQL),
    (au.failure_code_shares, au.FAILURE_CODE_SHARES_SQL),
    (au.success_by_failure_count, au.SUCCESS_BY_FAILURE_COUNT_SQL),
    (au.daily_volume, au.DAILY_VOLUME_SQL),
    (au.region_coverage, au.REGION_COVERAGE_SQL),
    (au.reused_addresses, au.REUSED_ADDRESSES_SQL),
    (au.partner_coverage, au.PARTNER_COVERAGE_SQL),
    (au.partner_groups, au.PARTNER_GROUPS_SQL),
    (au.store_performance, au.STORE_PERFORMANCE_SQL),
    (au.card_usage, au.CARD_USAGE_SQL),
    (au.top_failing_emails, au.TOP_FAILING_EMAILS_SQL),
    (au.emails_with_many_customers, au.EMAILS_WITH_MANY_CUSTOMERS_SQL),
    (au.label_by_charge_presence, au.LABEL_BY_CHARGE_PRESENCE_SQL),
    (au.class_conditional_means, au.CLASS_CONDITIONAL_MEANS_SQL),
    (au.null_profile, au.NULL_PROFILE_SQL),
    (au.foreign_key_validation, au.FOREIGN_KEY_VALIDATION_SQL),
    (au.relationship_coverage, au.RELATIONSHIP_COVERAGE_SQL),
    (au.column_summary, au.COLUMN_SUMMARY_SQL),
    (au.fraud_rate_by_group, au.FRAUD_RATE_BY_GROUP_SQL),
    (au.customer_outcomes, au.CUSTOMER_OUTCOMES_SQL),
    (au.card_testing_bursts, au.CARD_TESTING_BURSTS_SQL),
    (au.store_fraud_rates, au.STORE_FRAUD_RATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, duck, query, sql):
    assert_same(query(spark, sf_dir("0.01")), duck, sql)
