"""One callable per report, taking a Spark session and the folder holding the shop tables.

Each function reads the tables it needs from ``root`` (``<root>/<table>.parquet``)
and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import (customers as cust, findings, funnel, quality, retention, revenue,
                                  shipping)
from basketlens.operators import baskets, derivations, order_feed, profile, visits
from basketlens.schemas import FEED_TABLES, SHOP_TABLES
from basketlens.sources.shop_tables import read_shop_table, read_shop_tables


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_shop_table(spark, root, name)


# Revenue
def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return revenue.daily_kpis(_t(spark, root, "shop_orders"))


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_kpis(_t(spark, root, "shop_orders"))


def aov_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return revenue.aov_by_channel(_t(spark, root, "shop_orders"), _t(spark, root, "sessions"))


def weekly_revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return revenue.weekly_revenue_by_channel(_t(spark, root, "shop_orders"),
                                             _t(spark, root, "sessions"))


def cumulative_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.cumulative_daily_revenue(_t(spark, root, "shop_orders"))


def weekly_revenue_change_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return revenue.weekly_revenue_change_by_channel(weekly_revenue_by_channel(spark, root))


def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    return revenue.new_vs_returning_daily(_t(spark, root, "shop_orders"))


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_state(_t(spark, root, "shop_orders"), _t(spark, root, "customers"))


def first_touch_channel_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.first_touch_channel_revenue(_t(spark, root, "shop_orders"),
                                               _t(spark, root, "sessions"))


def refund_rates_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return revenue.refund_rates_by_channel(_t(spark, root, "shop_orders"),
                                           _t(spark, root, "sessions"))


# Funnel and conversion
def funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_counts(_t(spark, root, "funnel_events"))


def conversion_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.conversion_by_channel(_t(spark, root, "sessions"), _t(spark, root, "funnel_events"))


def daily_conversion_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.daily_conversion_by_channel(_t(spark, root, "sessions"),
                                              _t(spark, root, "funnel_events"))


def traffic_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    return funnel.traffic_by_weekday_hour(_t(spark, root, "sessions"),
                                          _t(spark, root, "funnel_events"))


def conversion_by_acquisition_channel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.conversion_by_acquisition_channel(
        _t(spark, root, "sessions"), _t(spark, root, "funnel_events"), _t(spark, root, "customers"))


def funnel_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_by_channel(_t(spark, root, "sessions"), _t(spark, root, "funnel_events"))


def ordered_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.ordered_funnel(_t(spark, root, "funnel_events"))


def abandoned_carts_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.abandoned_carts_by_channel(_t(spark, root, "sessions"),
                                             _t(spark, root, "funnel_events"))


def session_event_histogram(spark: SparkSession, root: str) -> DataFrame:
    return funnel.session_event_histogram(_t(spark, root, "sessions"),
                                          _t(spark, root, "funnel_events"))


def channel_session_mix(spark: SparkSession, root: str) -> DataFrame:
    return funnel.channel_session_mix(_t(spark, root, "sessions"))


def time_to_purchase_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.time_to_purchase_by_channel(_t(spark, root, "sessions"),
                                              _t(spark, root, "funnel_events"))


# Retention
def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention.cohort_retention(_t(spark, root, "customers"), _t(spark, root, "shop_orders"))


def retention_by_acquisition_channel(spark: SparkSession, root: str) -> DataFrame:
    return retention.retention_by_acquisition_channel(_t(spark, root, "customers"),
                                                      _t(spark, root, "shop_orders"))


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    return retention.cohort_revenue(_t(spark, root, "customers"), _t(spark, root, "shop_orders"))


def first_order_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention.first_order_cohort_retention(_t(spark, root, "shop_orders"))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return retention.repeat_purchase_rate(_t(spark, root, "shop_orders"))


def repeat_purchase_intervals(spark: SparkSession, root: str) -> DataFrame:
    return retention.repeat_purchase_intervals(_t(spark, root, "shop_orders"))


# Shipping and status
def shipping_speed_impact(spark: SparkSession, root: str) -> DataFrame:
    return shipping.shipping_speed_impact(_t(spark, root, "shop_orders"))


def delivery_time_by_month(spark: SparkSession, root: str) -> DataFrame:
    return shipping.delivery_time_by_month(_t(spark, root, "shop_orders"))


def status_rates_by_month(spark: SparkSession, root: str) -> DataFrame:
    return shipping.status_rates_by_month(_t(spark, root, "shop_orders"))


# Data quality
def order_session_integrity(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_session_integrity(_t(spark, root, "shop_orders"), _t(spark, root, "sessions"))


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_orders(_t(spark, root, "shop_orders"), _t(spark, root, "sessions"))


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.referential_integrity_report(read_shop_tables(spark, root))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_report(read_shop_tables(spark, root))


def order_customer_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_customer_mismatch(_t(spark, root, "shop_orders"), _t(spark, root, "sessions"))


def orders_before_signup(spark: SparkSession, root: str) -> DataFrame:
    return quality.orders_before_signup(_t(spark, root, "shop_orders"), _t(spark, root, "customers"))


def order_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_total_mismatches(_t(spark, root, "shop_orders"))


def delivery_status_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.delivery_status_conflicts(_t(spark, root, "shop_orders"))


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    return quality.customers_without_orders(_t(spark, root, "customers"), _t(spark, root, "shop_orders"))


def heavy_sessions(spark: SparkSession, root: str) -> DataFrame:
    return quality.heavy_sessions(_t(spark, root, "funnel_events"), _t(spark, root, "sessions"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(_t(spark, root, "funnel_events"))


def event_type_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.event_type_variants(_t(spark, root, "funnel_events"))


# Derivations
def purchasing_sessions(spark: SparkSession, root: str) -> DataFrame:
    return derivations.purchasing_sessions(_t(spark, root, "sessions"), _t(spark, root, "funnel_events"))


def orders_from_sessions(spark: SparkSession, root: str) -> DataFrame:
    return derivations.orders_from_sessions(_t(spark, root, "sessions"),
                                            _t(spark, root, "funnel_events"))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return derivations.order_totals(_t(spark, root, "shop_orders"))


# Customers
def customer_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    t = read_shop_tables(spark, root)
    return cust.customer_activity_summary(t["customers"], t["sessions"], t["funnel_events"],
                                          t["shop_orders"])


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return cust.customer_order_summary(_t(spark, root, "shop_orders"))


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return cust.top_customers_by_revenue(customer_order_summary(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return cust.rfm_scores(customer_order_summary(spark, root))


def customer_channel_paths(spark: SparkSession, root: str) -> DataFrame:
    return cust.customer_channel_paths(_t(spark, root, "sessions"), _t(spark, root, "funnel_events"))


# Findings
def latest_day_kpis(spark: SparkSession, root: str) -> DataFrame:
    return findings.latest_day_kpis(daily_kpis(spark, root))


def top_conversion_channel(spark: SparkSession, root: str) -> DataFrame:
    return findings.top_conversion_channel(conversion_by_channel(spark, root))


def top_aov_channel(spark: SparkSession, root: str) -> DataFrame:
    return findings.top_aov_channel(aov_by_channel(spark, root))


def repeat_summary(spark: SparkSession, root: str) -> DataFrame:
    return findings.repeat_summary(repeat_purchase_rate(spark, root))


def funnel_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return findings.funnel_snapshot(funnel_counts(spark, root))


def cohort_sample(spark: SparkSession, root: str) -> DataFrame:
    return findings.cohort_sample(cohort_retention(spark, root))


def top_refund_bucket(spark: SparkSession, root: str) -> DataFrame:
    return findings.top_refund_bucket(shipping_speed_impact(spark, root))


def headline_findings(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven findings computed from the tables under root."""
    return {
        "latest_day_kpis": latest_day_kpis(spark, root),
        "top_conversion_channel": top_conversion_channel(spark, root),
        "top_aov_channel": top_aov_channel(spark, root),
        "repeat_summary": repeat_summary(spark, root),
        "funnel_snapshot": funnel_snapshot(spark, root),
        "cohort_sample": cohort_sample(spark, root),
        "top_refund_bucket": top_refund_bucket(spark, root),
    }


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    return findings.executive_summary(headline_findings(spark, root))


# Approximate
def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.operators.approximate import approx_daily_buyers as run
    return run(_t(spark, root, "shop_orders"))


def approx_funnel_sessions(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.operators.approximate import approx_funnel_sessions as run
    return run(_t(spark, root, "funnel_events"))


def approx_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.operators.approximate import approx_delivery_quantiles as run
    return run(_t(spark, root, "shop_orders"))


def approx_top_customers(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.operators.approximate import approx_top_customers as run
    return run(_t(spark, root, "shop_orders"))


# Models
def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.operators.models import customer_segments as run
    return run(customer_order_summary(spark, root))


def purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.operators.models import purchase_propensity as run
    return run(_t(spark, root, "sessions"), _t(spark, root, "funnel_events"))


def refund_risk_model(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.operators.models import refund_risk_model as run
    return run(_t(spark, root, "shop_orders"), _t(spark, root, "sessions"))


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.operators.models import churn_prediction as run
    return run(_t(spark, root, "shop_orders"), _t(spark, root, "customers"))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.operators.models import revenue_forecast as run
    return run(_t(spark, root, "shop_orders"), _t(spark, root, "sessions"))


def markov_channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.operators.models import markov_channel_attribution as run
    return run(_t(spark, root, "sessions"), _t(spark, root, "funnel_events"))


# Added reports
def clean_channel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return funnel.clean_channel_conversion(_t(spark, root, "sessions"), _t(spark, root, "funnel_events"))


def channel_transitions(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.operators.models import channel_transitions as run
    return run(_t(spark, root, "sessions"), _t(spark, root, "funnel_events"))


def repeat_rate_by_acquisition_channel(spark: SparkSession, root: str) -> DataFrame:
    return retention.repeat_rate_by_acquisition_channel(_t(spark, root, "shop_orders"),
                                                        _t(spark, root, "customers"))


def order_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return revenue.order_value_histogram(_t(spark, root, "shop_orders"))


def funnel_drop_off_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_drop_off_by_channel(_t(spark, root, "sessions"), _t(spark, root, "funnel_events"))


# Order change feed
def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    return order_feed.revenue_restatements(_t(spark, root, "order_changes"))


def order_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return order_feed.order_feed_reconciliation(_t(spark, root, "shop_orders"), _t(spark, root, "order_changes"))


# Visits
def rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return visits.rolling_active_customers(_t(spark, root, "sessions"))


def match_orders_to_visits(spark: SparkSession, root: str) -> DataFrame:
    return visits.match_orders_to_visits(_t(spark, root, "shop_orders"), _t(spark, root, "sessions"))


def rebuilt_visits(spark: SparkSession, root: str) -> DataFrame:
    return visits.rebuilt_visits(_t(spark, root, "funnel_events"), _t(spark, root, "sessions"))


def refund_rate_movement(spark: SparkSession, root: str) -> DataFrame:
    return shipping.refund_rate_movement(_t(spark, root, "shop_orders"))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    return revenue.sales_cube(_t(spark, root, "shop_orders"), _t(spark, root, "sessions"), _t(spark, root, "customers"))


def recommended_actions(spark: SparkSession, root: str) -> DataFrame:
    return findings.recommended_actions(_t(spark, root, "sessions"), _t(spark, root, "funnel_events"),
                                        shipping_speed_impact(spark, root))


def refund_training_table(spark: SparkSession, root: str) -> DataFrame:
    return order_feed.refund_training_table(_t(spark, root, "order_changes"))


def linked_customers(spark: SparkSession, root: str) -> DataFrame:
    return cust.linked_customers(_t(spark, root, "shop_orders"), _t(spark, root, "sessions"))


def time_to_second_order(spark: SparkSession, root: str) -> DataFrame:
    return retention.time_to_second_order(_t(spark, root, "shop_orders"))


def conversion_change_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return funnel.conversion_change_breakdown(_t(spark, root, "sessions"), _t(spark, root, "funnel_events"))


def profile_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_shop_tables(read_shop_tables(spark, root, (*SHOP_TABLES, *FEED_TABLES)))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(spark.read.parquet(f"{root}/lineitem.parquet"))
