"""Journeys, reconciliation and drop-off drivers on small hand-made tables.

All orders, sellers and messages here are made up for the tests.
"""

import datetime as dt

import pytest

from orderlens import entrypoints
from orderlens.operators import classifier as clf
from orderlens.operators import journeys as jn
from orderlens.operators import repeat as rp
from orderlens.sources.schemas import FACT_ORDERS, RAW_SCHEMAS


def day(n, hour=12):
    return dt.datetime(2021, 1, 1, hour) + dt.timedelta(days=n)


def facts(spark, *orders):
    """Orders as dicts; columns that are left out are NULL."""
    return spark.createDataFrame([tuple(o.get(f.name) for f in FACT_ORDERS.fields) for o in orders], FACT_ORDERS)


def order(order_id, bought, person="p", **rest):
    return {"order_id": order_id, "customer_id": f"{person}/{order_id}", "order_status": "created",
            "order_purchase_timestamp": bought} | rest


def buyers(spark, fact):
    return fact.selectExpr("customer_id", "split(customer_id, '/')[0] AS customer_unique_id").where(
        "customer_unique_id <> 'unknown'")


def rows(df, key="order_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_payments_that_do_not_match_lines(spark):
    fact = facts(spark, *[order(i, day(0)) for i in ("equal", "cent", "no lines", "unpaid", "neither", "lost")])
    lines = spark.createDataFrame(
        [("equal", 0.1, 0.2), ("cent", 10.0, 0.05), ("cent", 10.0, 0.05), ("unpaid", 5.0, 0.0), ("lost", 5.0, 1.0),
         ("elsewhere", 1.0, 1.0)], "order_id string, price double, freight_value double")
    paid = [("equal", 1, 0.1), ("equal", 2, 0.2), ("cent", 1, 20.09), ("cent", 1, 20.09), ("no lines", 1, 3.0),
            ("lost", 1, None), ("lost", 2, None)]
    payments = spark.createDataFrame(
        [(o, n, "voucher", 1, v) for o, n, v in paid], RAW_SCHEMAS["order_payments"])
    got = {k: tuple(v.values())[2:] for k, v in rows(jn.payment_reconciliation(fact, lines, payments)).items()}
    assert got == {
        "cent": (20.1, 20.09, -0.01, 0), "no lines": (None, 3.0, None, 0),
        "unpaid": (5.0, None, None, 0), "lost": (6.0, 0.0, -6.0, 2)}


def test_a_persons_journey(spark):
    estimate = {"order_estimated_delivery_date": day(10, 0)}
    fact = facts(
        spark,
        order("b", day(0), payment_value=0.1, review_score=2, order_delivered_customer_date=day(11), **estimate),
        order("a", day(2, 11), payment_value=0.2, order_delivered_customer_date=day(10, 23), **estimate),
        order("c", day(5), order_status="shipped", review_score=5),
        order("z", None, order_status="canceled"),
        order("twin1", day(1), "q"), order("twin2", day(1), "q", order_status="approved"),
        order("never", None, "r"), order("x", day(1), "unknown"))
    scored = spark.createDataFrame([("b", "negative"), ("c", "positive")], "order_id string, model_sentiment string")
    got = rows(jn.person_journeys(fact, buyers(spark, fact), scored), "customer_unique_id")
    assert set(got) == {"p", "q", "r"}
    assert tuple(got["p"].values())[1:] == (4, day(0), day(5), 1, 2, 1, 0.3, 3.5, 2, 1, "shipped")
    assert (got["q"]["days_to_second"], got["q"]["last_status"]) == (0, "approved")
    assert (got["r"]["orders"], got["r"]["first_purchase"], got["r"]["days_to_second"], got["r"]["spent"]) == (1, None, None, 0.0)


def test_from_lead_to_repeat(spark):
    leads = [("m1", "search", "s1", 10), ("m2", "social", "s1", 5), ("m3", "social", None, None),
             ("m4", None, "s2", 0), ("m5", "email", None, None)]
    marketing = spark.createDataFrame(
        [(m, o, s, None if d is None else day(d).date()) for m, o, s, d in leads],
        "mql_id string, origin string, seller_id string, won_date date")
    fact = facts(
        spark, order("early", day(4)), order("first", day(5, 0), order_delivered_customer_date=day(9)),
        order("again", day(95, 0)), order("other", day(6), "q"), order("ghost", day(7), "unknown"))
    lines = spark.createDataFrame(
        [("early", "s1", 1.0), ("first", "s1", 0.1), ("first", "s1", 0.2), ("first", "s2", 7.0), ("other", "s1", 1.0),
         ("ghost", "s1", 1.0), ("gone", "s1", 50.0), ("again", "s9", 9.0)], "order_id string, seller_id string, price double")
    got = rows(jn.lead_to_repeat_funnel(marketing, lines, fact, buyers(spark, fact)), "origin")
    assert {k: tuple(v.values())[1:] for k, v in got.items()} == {
        "search": (1, 1, 0, 0, 0, 0, 0.0), "social": (2, 1, 1, 3, 1, 1, 2.3),
        None: (1, 1, 1, 1, 1, 1, 7.0), "email": (1, 0, 0, 0, 0, 0, 0.0)}


def test_words_at_each_stage(spark):
    fact = facts(
        spark,
        order("1", day(0), review_comment_message="Atraso, ATRASO!"), order("2", day(0)),
        order("3", day(0), order_delivered_customer_date=day(1), review_comment_message="bom atraso"),
        order("4", day(0), order_delivered_customer_date=day(1), review_comment_message="bom"))
    got = {(r[0], r[1]): tuple(r)[2:] for r in jn.drop_off_reasons(fact).collect()}
    assert got == {
        ("purchased", "atraso"): (2, 1, 1, 1.0, 0.5), ("delivered", "atraso"): (2, 2, 1, 0.5, 1.0),
        ("delivered", "bom"): (2, 2, 2, 1.0, 0.0)}
    alone = jn.drop_off_reasons(fact.where("order_id = '4'")).first()
    assert alone["other_share"] is None


def test_drivers_of_lost_repeat_business(spark):
    on_time = {"order_estimated_delivery_date": day(9, 0), "order_delivered_customer_date": day(9, 23)}
    fact = facts(
        spark, order("1", day(0), **on_time), order("2", day(0), review_score=1, **on_time),
        order("3", day(0)), order("4", day(0), review_score=3, **on_time))
    persons = spark.createDataFrame(
        [("1", True), ("2", False), ("3", False), ("4", False)], "first_order_id string, repeated boolean")
    scored = spark.createDataFrame([("1", "positive")], "order_id string, model_sentiment string")
    got = {k: tuple(v.values())[1:] for k, v in rows(rp.repeat_drivers(persons, fact, scored), "driver").items()}
    third = pytest.approx(1 / 3)
    assert got["delivery"] == got["rating"] == (1, 0.0, third, 0.0, pytest.approx(1 / 9))
    assert got["text"] == (0, None, 0.25, None, None)
    assert got["any"] == (2, 0.0, 0.5, 0.0, third)
    nobody = rows(rp.repeat_drivers(persons.limit(0), fact, scored), "driver")
    assert len(nobody) == 4 and all(tuple(r.values())[1:] == (0, None, None, None, None) for r in nobody.values())


def test_scorers_on_held_out_reviews(spark, sf001):
    def four_stars():
        return lambda texts: (["4 stars"] * len(texts), [0.9] * len(texts))

    got = {(r.scorer, r.label): r for r in entrypoints.sentiment_scorer_evaluation(spark, sf001, {"mine": four_stars}).collect()}
    assert len(got) == 9
    rated = sum(got["mine", label].n_rated for label in clf.SENTIMENTS)
    assert got["mine", "positive"].n_predicted == rated and got["mine", "positive"].recall == 1.0
    assert got["mine", "negative"].precision is None and got["mine", "negative"].recall == 0.0
    assert sum(got["trained", label].n_correct for label in clf.SENTIMENTS) >= 0.7 * rated


def test_no_reviews_to_train_on(spark):
    written = spark.createDataFrame([], "order_id string, review_score int, review_comment_message string, rating_sentiment string")
    lexicon = spark.createDataFrame([("bom", 1)], "term string, weight int")
    got = clf.compare_scorers(written, lexicon).collect()
    assert [(r.scorer, r.n_rated, r.precision) for r in got] == [("lexicon", 0, None)] * 3
