"""When customers return: the laws of the forecast and made-up orders for the days to return."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens import entrypoints as E
from orderlens.operators import returns
from orderlens.sources.schemas import FACT_ORDERS
from tests.conftest import data_dir


def order(order_id, customer, bought, delivered=None):
    """A made-up order with its estimate ten days after the purchase."""
    at = lambda days: None if days is None else dt.datetime(2022, 1, 1) + dt.timedelta(days=days)
    values = dict(
        order_id=order_id, customer_id=customer, order_status="x", order_purchase_timestamp=at(bought),
        order_delivered_customer_date=at(delivered), order_estimated_delivery_date=at(None if bought is None else bought + 10),
    )
    return tuple(values.get(f.name) for f in FACT_ORDERS.fields)


def customers(spark, *ids):
    return spark.createDataFrame([(i, i[0]) for i in ids], "customer_id string, customer_unique_id string")


def test_days_to_return_count_recent_persons_while_watched(spark):
    facts = spark.createDataFrame([
        order("1", "a1", 0, 5), order("2", "a2", 2.9, 5), order("3", "b1", 0, 5), order("4", "b2", 20, 25),
        order("5", "c1", 0, 5), order("6", "d1", 90, 95), order("7", "e1", 0, 30), order("8", "f1", None), order("9", "g1", 100),
    ], FACT_ORDERS)
    people = customers(spark, "a1", "a2", "b1", "b2", "c1", "d1", "e1", "f1", "g1")
    got = {(r.driver, r.day): (r.at_risk, r.returned, r.returned_share) for r in returns.time_to_repeat(facts, people).collect()}
    assert got == {("on_time", 2): (4, 1, pytest.approx(1 / 4)), ("on_time", 20): (2, 1, pytest.approx(5 / 8))}
    assert returns.time_to_repeat(facts.limit(0), people).count() == 0


def test_forecast_ranks_and_adds_up(spark):
    rows = E.repeat_purchase_forecast(spark, data_dir("sf0.1")).toPandas()
    assert rows.customer_unique_id.is_unique and rows.return_probability.between(0, 1).all()
    again = rows.bought_again.to_numpy()
    assert again.sum() >= 200
    rank = rows.return_probability.rank().to_numpy()
    n = again.sum()
    right = (rank[again].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))
    assert right >= 0.6
    assert abs(rows.return_probability.mean() - again.mean()) < 0.005


def test_forecast_knows_nothing_after_the_cut(spark, sf001):
    """Later orders removed but for the last, and later deliveries and every status changed."""
    s = E.Sources(spark, sf001)
    last = s.fact.agg(F.max("order_purchase_timestamp")).first()[0]
    cut = F.lit(str(last - dt.timedelta(days=90))).cast("timestamp_ntz")
    bought, arrived = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    changed = s.fact.where((bought <= cut) | (bought == F.lit(str(last)).cast("timestamp_ntz"))).withColumn(
        "order_delivered_customer_date", F.when(arrived <= cut, arrived)
    ).withColumn("order_status", F.lit("canceled")).withColumn("review_score", F.lit(1))
    shares = lambda fact: {r[0]: r[2] for r in returns.repeat_purchase_forecast(fact, s.customers).collect()}
    before = shares(s.fact)
    assert before == shares(changed) and len(set(before.values())) > 3


def test_forecast_without_earlier_customers(spark):
    facts = spark.createDataFrame([order("1", "a1", 0), order("2", "a2", 95)], FACT_ORDERS)
    people = customers(spark, "a1", "a2")
    assert [tuple(r) for r in returns.repeat_purchase_forecast(facts, people).collect()] == [("a", True, None)]
    assert returns.repeat_purchase_forecast(facts.limit(0), people).count() == 0
