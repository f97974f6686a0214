"""Lateness predicted for recent orders: what it may know, and how well it ranks."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens import entrypoints as E
from orderlens.operators import delivery_risk
from tests.conftest import data_dir


def test_later_events_change_no_probability(spark, sf001):
    s = E.Sources(spark, sf001)
    sellers = s.clean("sellers").dropDuplicates(["seller_id"])
    lines, fact = s.clean("order_lines"), s.fact.cache()
    start = fact.agg(F.max("order_purchase_timestamp") - F.expr("INTERVAL 90 DAYS")).first()[0]
    recent = F.col("order_purchase_timestamp") > F.lit(str(start)).cast("timestamp_ntz")
    # Made up for the test: every recent order is canceled, undelivered and badly rated.
    changed = {
        "order_status": F.lit("canceled"), "order_approved_at": F.lit(None).cast("timestamp_ntz"),
        "order_delivered_carrier_date": F.lit(None).cast("timestamp_ntz"),
        "order_delivered_customer_date": F.lit(None).cast("timestamp_ntz"),
        "review_score": F.lit(1), "review_comment_message": F.lit("atrasado"),
    }
    other = fact.withColumns({c: F.when(recent, v).otherwise(F.col(c)) for c, v in changed.items()})
    before, after = (
        {r.order_id: r for r in delivery_risk.late_delivery_risk(f, lines, s.customers, sellers).collect()} for f in (fact, other)
    )
    assert len(before) == fact.where(recent).count() and before.keys() == after.keys()
    assert all(abs(r.late_probability - after[k].late_probability) < 1e-9 for k, r in before.items())
    assert all(r.was_late is None for r in after.values())


def test_late_orders_rank_above_those_on_time(spark):
    rows = E.late_delivery_risk(spark, data_dir("sf0.1")).where("was_late is not null").toPandas()
    late, rank = rows["was_late"].astype(bool), rows["late_probability"].rank()
    pairs = late.sum() * (~late).sum()
    assert len(rows) >= 1000 and rows["late_probability"].between(0, 1).all()
    assert (rank[late].sum() - late.sum() * (late.sum() + 1) / 2) / pairs >= 0.72
    assert abs(rows["late_probability"].mean() - late.mean()) < 0.03


def test_nothing_to_learn_from(spark, sf0001):
    s = E.Sources(spark, sf0001)
    sellers, lines = s.clean("sellers").limit(0), s.clean("order_lines").limit(0)
    for day, known in ((dt.datetime(2023, 1, 1), 1), (None, 0)):
        fact = s.fact.limit(1).withColumn("order_purchase_timestamp", F.lit(day and str(day)).cast("timestamp_ntz"))
        got = delivery_risk.late_delivery_risk(fact, lines, s.customers, sellers).collect()
        assert [r.late_probability for r in got] == [None] * known
