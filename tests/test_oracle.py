"""Every result with a SQL statement matches DuckDB over the same raw tables."""

import pytest

from orderlens import entrypoints, oracle
from tests.compare import assert_same

NAMES = sorted(oracle.queries())


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    df = getattr(entrypoints, name)(spark, sf001)
    assert_same(df, sf001, oracle.queries()[name])


@pytest.mark.parametrize("name", ["fact_orders", "key_violations", "lexicon_sentiment",
                                  "customer_rfm_by_person", "cohort_retention_by_person",
                                  "raw_input_validation", "build_warehouse",
                                  "fact_marketing_funnel", "dim_product", "review_answer_hours",
                                  "approval_by_payment_type", "time_to_convert", "time_to_repeat",
                                  "late_delivery_causes"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(entrypoints, name)(spark, odd_dir)
    assert_same(df, odd_dir, oracle.queries()[name])


@pytest.mark.parametrize("name", ["fact_orders", "delivery_days_by_review_score", "customer_rfm",
                                  "cohort_retention_by_person", "time_to_convert", "dim_date"])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = getattr(entrypoints, name)(spark, sf001)
        assert_same(df, sf001, oracle.queries()[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for name in ("fact_orders", "customer_rfm_by_person", "lexicon_sentiment"):
            assert_same(getattr(entrypoints, name)(spark, sf001), sf001, oracle.queries()[name])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
