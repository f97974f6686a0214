"""Totals that must agree between results."""

from orderlens import entrypoints as E


def test_stage_counts_add_up(spark, sf001):
    total = E.funnel_stage_counts(spark, sf001).toPandas().iloc[0]
    for name in ("funnel_by_order_status", "monthly_funnel_stage_counts"):
        parts = getattr(E, name)(spark, sf001).toPandas()
        for col in ("purchased", "approved", "shipped", "delivered", "reviewed"):
            assert parts[col].sum() == total[col], (name, col)


def test_one_fact_row_per_order(spark, sf001):
    fact = E.fact_orders(spark, sf001)
    assert fact.count() == fact.select("order_id").distinct().count()


def test_segment_sizes_add_up(spark, sf001):
    profiles = E.segment_profiles(spark, sf001).toPandas()
    assert profiles.customer_count.sum() == E.customer_rfm(spark, sf001).count()
    assert sorted(profiles.segment) == [0, 1, 2, 3]


def test_cohort_offset_zero_counts_every_customer_once(spark, sf001):
    cohorts = E.cohort_retention(spark, sf001).toPandas()
    dated = E.fact_orders(spark, sf001).where("order_purchase_timestamp IS NOT NULL")
    assert cohorts.loc[cohorts.month_number == 0, "active_customers"].sum() == \
        dated.select("customer_id").distinct().count()


def test_topic_sizes_add_up(spark, sf001):
    summary = E.topic_summary(spark, sf001).toPandas()
    negatives = E.lexicon_sentiment(spark, sf001).where("model_sentiment = 'negative'").count()
    assert summary.n_reviews.sum() == negatives
