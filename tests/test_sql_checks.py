"""Every job with a SQL statement of its result is compared with DuckDB running that SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from retailscope.operators import cleaning, consumers, rhythm
from retailscope.plans import catalog, features, steps

CHECKS = {
    "customer_lifetime_value": (catalog.customer_lifetime_value, catalog.CUSTOMER_LIFETIME_VALUE_SQL),
    "yearly_tier_moves": (catalog.yearly_tier_moves, catalog.YEARLY_TIER_MOVES_SQL),
    "municipality_market_report": (
        catalog.municipality_market_report,
        catalog.MUNICIPALITY_MARKET_REPORT_SQL,
    ),
    "clean_transactions": (catalog.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    "anonymous_sales": (catalog.anonymous_sales, cleaning.ANONYMOUS_SALES_SQL),
    "clean_products": (catalog.clean_products, cleaning.CLEAN_PRODUCTS_SQL),
    "clean_customers": (catalog.clean_customers, cleaning.CLEAN_CUSTOMERS_SQL),
    "rejected_lines": (catalog.rejected_lines, cleaning.REJECTED_LINES_SQL),
    "transaction_quality_report": (
        catalog.transaction_quality_report,
        cleaning.TRANSACTION_QUALITY_REPORT_SQL,
    ),
    "duplicate_lines": (catalog.duplicate_lines, cleaning.DUPLICATE_LINES_SQL),
    "purchases_only": (catalog.purchases_only, consumers.PURCHASES_ONLY_SQL),
    "yearly_totals": (catalog.yearly_totals, consumers.YEARLY_TOTALS_SQL),
    "yearly_means": (catalog.yearly_means, consumers.YEARLY_MEANS_SQL),
    "consumer_ids": (catalog.consumer_ids, consumers.CONSUMER_IDS_SQL),
    "business_buyers": (catalog.business_buyers, consumers.BUSINESS_BUYERS_SQL),
    "consumer_transactions": (catalog.consumer_transactions, consumers.CONSUMER_TRANSACTIONS_SQL),
    "as_of_date": (catalog.as_of_date, rhythm.AS_OF_DATE_SQL),
    "purchase_gaps": (catalog.purchase_gaps, rhythm.PURCHASE_GAPS_SQL),
    "gap_stats": (catalog.gap_stats, rhythm.GAP_STATS_SQL),
    "spend_stats": (catalog.spend_stats, rhythm.SPEND_STATS_SQL),
    "activity_span": (catalog.activity_span, rhythm.ACTIVITY_SPAN_SQL),
    "distinct_counts": (catalog.distinct_counts, rhythm.DISTINCT_COUNTS_SQL),
    "discount_stats": (catalog.discount_stats, rhythm.DISCOUNT_STATS_SQL),
    "average_gap": (catalog.average_gap, rhythm.AVERAGE_GAP_SQL),
    "recency_tenure": (catalog.recency_tenure, rhythm.RECENCY_TENURE_SQL),
    "activity_rates": (catalog.activity_rates, rhythm.ACTIVITY_RATES_SQL),
    "churn_labels": (catalog.churn_labels, rhythm.CHURN_LABELS_SQL),
    "churn_labels_median_rule": (
        catalog.churn_labels_median_rule,
        rhythm.CHURN_LABELS_MEDIAN_RULE_SQL,
    ),
    "churn_labels_as_of": (catalog.churn_labels_as_of, catalog.CHURN_LABELS_AS_OF_SQL),
    "tier_cutoffs": (catalog.tier_cutoffs, features.TIER_CUTOFFS_SQL),
    "revenue_tiers": (catalog.revenue_tiers, features.REVENUE_TIERS_SQL),
    "tier_revenue_share": (catalog.tier_revenue_share, catalog.TIER_REVENUE_SHARE_SQL),
    "product_seasons": (catalog.product_seasons, features.PRODUCT_SEASONS_SQL),
    "consumer_lines_with_products": (
        catalog.consumer_lines_with_products,
        features.CONSUMER_LINES_WITH_PRODUCTS_SQL,
    ),
    "product_mix": (catalog.product_mix, features.PRODUCT_MIX_SQL),
    "favourite_profile": (catalog.favourite_profile, features.FAVOURITE_PROFILE_SQL),
    "top_products_by_tier": (catalog.top_products_by_tier, catalog.TOP_PRODUCTS_BY_TIER_SQL),
    "category_sales_by_year": (
        catalog.category_sales_by_year,
        catalog.CATEGORY_SALES_BY_YEAR_SQL,
    ),
    "unknown_product_lines": (catalog.unknown_product_lines, catalog.UNKNOWN_PRODUCT_LINES_SQL),
    "customers_without_profile": (
        catalog.customers_without_profile,
        catalog.CUSTOMERS_WITHOUT_PROFILE_SQL,
    ),
    "customer_features": (catalog.customer_features, features.CUSTOMER_FEATURES_SQL),
    "churn_rate_by_tier": (catalog.churn_rate_by_tier, catalog.CHURN_RATE_BY_TIER_SQL),
    "churn_by_profile": (catalog.churn_by_profile, catalog.CHURN_BY_PROFILE_SQL),
    "monthly_sales_kpis": (catalog.monthly_sales_kpis, catalog.MONTHLY_SALES_KPIS_SQL),
    "cohort_retention": (catalog.cohort_retention, catalog.COHORT_RETENTION_SQL),
    "late_lines": (catalog.late_lines, catalog.LATE_LINES_SQL),
    "returns_by_product": (catalog.returns_by_product, catalog.RETURNS_BY_PRODUCT_SQL),
    "segment_indicators": (catalog.segment_indicators, catalog.SEGMENT_INDICATORS_SQL),
    "scaler_statistics": (catalog.scaler_statistics, catalog.SCALER_STATISTICS_SQL),
    "scaled_features": (catalog.scaled_features, catalog.SCALED_FEATURES_SQL),
    "read_transactions": (steps.read_transactions, steps.READ_TRANSACTIONS_SQL),
    "read_products": (steps.read_products, steps.READ_PRODUCTS_SQL),
    "read_customers": (steps.read_customers, steps.READ_CUSTOMERS_SQL),
    "write_cleaned": (steps.write_cleaned, steps.WRITE_CLEANED_SQL),
    "read_staged": (steps.read_staged, cleaning.CLEAN_TRANSACTIONS_SQL),
    "write_features": (steps.write_features, features.CUSTOMER_FEATURES_SQL),
    "fill_discount": (steps.fill_discount, steps.FILL_DISCOUNT_SQL),
    "drop_negative_discount": (steps.drop_negative_discount, steps.DROP_NEGATIVE_DISCOUNT_SQL),
    "repair_returned": (steps.repair_returned, steps.REPAIR_RETURNED_SQL),
    "registered_transactions": (steps.registered_transactions, steps.REGISTERED_TRANSACTIONS_SQL),
    "drop_negative_price": (steps.drop_negative_price, steps.DROP_NEGATIVE_PRICE_SQL),
    "fill_product_unknowns": (steps.fill_product_unknowns, steps.FILL_PRODUCT_UNKNOWNS_SQL),
    "rename_customers": (steps.rename_customers, steps.RENAME_CUSTOMERS_SQL),
    "cluster_inputs": (steps.cluster_inputs, steps.CLUSTER_INPUTS_SQL),
    "join_demographics": (steps.join_demographics, steps.JOIN_DEMOGRAPHICS_SQL),
    "join_favourites": (steps.join_favourites, steps.JOIN_FAVOURITES_SQL),
    "sort_by_revenue": (steps.sort_by_revenue, steps.SORT_BY_REVENUE_SQL),
    "brand_flags": (steps.brand_flags, steps.BRAND_FLAGS_SQL),
    "product_category": (steps.product_category, steps.PRODUCT_CATEGORY_SQL),
    "gender_flag": (steps.gender_flag_step, steps.GENDER_FLAG_SQL),
    "transaction_year": (steps.transaction_year, steps.TRANSACTION_YEAR_SQL),
    "churn_label": (steps.churn_label, steps.CHURN_LABEL_SQL),
}

# Jobs also checked on the tables with nulls, repeated rows and repeated keys.
ODD_CHECKS = [
    "clean_transactions",
    "anonymous_sales",
    "rejected_lines",
    "transaction_quality_report",
    "duplicate_lines",
    "clean_products",
    "clean_customers",
    "customer_features",
    "purchase_gaps",
    "churn_labels_median_rule",
    "monthly_sales_kpis",
    "cohort_retention",
    "late_lines",
    "top_products_by_tier",
    "scaled_features",
]


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_matches_sql_small(spark, sf0001, name):
    job, sql = CHECKS[name]
    got = job(spark, sf0001).toPandas()
    expected = duck(sf0001).execute(sql).df()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", ODD_CHECKS)
def test_matches_sql_odd(spark, odd, name):
    job, sql = CHECKS[name]
    got = job(spark, odd).toPandas()
    expected = duck(odd).execute(sql).df()
    assert_same_rows(got, expected)
