"""Hand-made rows for the rules that give plausible but wrong numbers if missed."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    calendar_days,
    is_written,
    parse_time,
    rating_label,
    round_half_even,
    whole_days,
)
from orderlens.operators import funnel as fn
from orderlens.operators import segments as sg
from orderlens.operators import sentiment as st
from orderlens.operators import warehouse as wh
from orderlens.sources.raw import null_missing_tokens
from orderlens.sources.schemas import RAW_SCHEMAS

ORDER = RAW_SCHEMAS["purchases"]
PAY = RAW_SCHEMAS["order_payments"]
REV = RAW_SCHEMAS["order_reviews"]


def test_round_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (10.65,), (-2.25,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 1)).collect()]
    assert got == [0.2, 0.4, 10.6, -2.2]


def test_two_meanings_of_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 23), dt.datetime(2021, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    r = df.select(calendar_days("a", "b"), whole_days("a", "b")).first()
    assert (r[0], r[1]) == (1, 0)


def test_strict_time_parse(spark):
    df = spark.createDataFrame(
        [("2021-02-28 10:00:00",), ("2021-02-30 10:00:00",), ("junk",), ("2021-02-28",),
         ("0000-00-00 00:00:00",), ("2021-02-28T10:00:00",), (None,), ("2021-02-28 10:00:00\n",)], "t string")
    got = [r[0] for r in df.select(parse_time("t")).collect()]
    assert got[0] == dt.datetime(2021, 2, 28, 10)
    assert got[1:] == [None] * 7


def test_rating_labels_null_is_negative(spark):
    df = spark.createDataFrame([(5,), (4,), (3,), (2,), (None,)], "s int")
    got = [r[0] for r in df.select(rating_label("s")).collect()]
    assert got == ["positive", "positive", "neutral", "negative", "negative"]


def test_written_text_keeps_tab_and_newline_only(spark):
    # Messages made up for the test: spaces, non-breaking and ideographic spaces.
    df = spark.createDataFrame(
        [(None,), ("   ",), (" ",), ("　 ",), ("\n",), ("\t",), (" ok ",)], "m string")
    got = [r[0] for r in df.where(is_written("m")).collect()]
    assert got == ["\n", "\t", " ok "]


def test_missing_tokens_become_null(spark):
    df = spark.createDataFrame([("N/A",), ("null",), ("<NA>",), ("n/a ",), ("ok",)], "m string")
    got = [r[0] for r in null_missing_tokens(df).collect()]
    assert got == [None, None, None, "n/a ", "ok"]


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER)


def test_payment_totals_keep_no_rows_apart_from_null_values(spark):
    orders = _orders(spark, [
        ("o1", "c1", "delivered", "2021-01-01 10:00:00", None, None, None, "2021-01-10 00:00:00"),
        ("o2", "c2", "delivered", "2021-01-01 10:00:00", None, None, None, "2021-01-10 00:00:00"),
        ("o3", "c3", "delivered", "2021-01-01 10:00:00", None, None, None, "2021-01-10 00:00:00"),
    ])
    pays = spark.createDataFrame([
        ("o2", 1, "voucher", 1, None),
        ("o3", 1, "credit_card", 1, 10.10), ("o3", 2, "voucher", 1, 20.20),
        ("o3", 2, "voucher", 1, 20.20),
    ], PAY)
    reviews = spark.createDataFrame([], REV)
    fact, _ = wh.fact_orders(orders, pays, reviews)
    got = {r["order_id"]: r["payment_value"] for r in fact.collect()}
    assert got == {"o1": None, "o2": 0.0, "o3": 30.3}
    rfm = {r["customer_id"]: r["monetary"] for r in sg.customer_rfm(fact).collect()}
    assert rfm == {"c1": 0.0, "c2": 0.0, "c3": 30.3}


def test_latest_review_null_date_wins_and_keeps_null_text(spark):
    reviews = spark.createDataFrame([
        ("r1", "o1", 5, None, "older text", "2021-01-01 00:00:00", None),
        ("r2", "o1", 2, None, None, "2021-02-01 00:00:00", None),
        ("r3", "o2", 4, None, "jan", "2021-01-01 00:00:00", None),
        ("r4", "o2", 1, None, "undated", None, None),
        ("r5", "o3", 3, None, "a", "2021-01-01 00:00:00", None),
        ("r6", "o3", 4, None, "b", "2021-01-01 00:00:00", None),
    ], REV)
    got = {r["order_id"]: (r["review_id"], r["review_comment_message"])
           for r in wh.latest_review_per_order(reviews).collect()}
    assert got == {"o1": ("r2", None), "o2": ("r4", "undated"), "o3": ("r6", "b")}


def test_conflicting_order_rows_are_quarantined(spark):
    orders = _orders(spark, [
        ("o1", "c1", "shipped", "2021-01-01 10:00:00", None, None, None, "2021-01-10 00:00:00"),
        ("o1", "c1", "delivered", "2021-01-01 10:00:00", None, None, None, "2021-01-10 00:00:00"),
        ("o2", "c2", "delivered", "2021-01-01 10:00:00", None, None, None, "2021-01-10 00:00:00"),
        ("o2", "c2", "delivered", "2021-01-01 10:00:00", None, None, None, "2021-01-10 00:00:00"),
    ])
    fact, conflicts = wh.fact_orders(orders, spark.createDataFrame([], PAY),
                                     spark.createDataFrame([], REV))
    assert [r["order_id"] for r in fact.collect()] == ["o2"]
    assert [r["order_id"] for r in conflicts.collect()] == ["o1"]


def test_funnel_drop_off_grows_and_empty_stage(spark):
    counts = spark.createDataFrame([(99441, 99281, 97658, 96476, 98673)],
                                   "purchased long, approved long, shipped long, delivered long, reviewed long")
    got = [r["drop_off_pct"] for r in fn.funnel_drop_off(counts).collect()]
    assert got == [0.0, 0.2, 1.6, 1.2, -2.3]
    counts = spark.createDataFrame([(2, 0, 0, 1, 1)],
                                   "purchased long, approved long, shipped long, delivered long, reviewed long")
    got = [r["drop_off_pct"] for r in fn.funnel_drop_off(counts).collect()]
    assert got == [0.0, 100.0, None, None, 0.0]


def test_delivery_range_is_inclusive(spark):
    base = dt.datetime(2021, 3, 1, 12)
    rows = [(f"o{d}", "c", "delivered", base, None, None, base + dt.timedelta(days=d), None, None, 5, None)
            for d in (-1, 0, 60, 61)]
    fact = spark.createDataFrame(rows, wh.FACT_ORDERS)
    got = [r["order_id"] for r in fn.delivery_days(fact).orderBy("order_id").collect()]
    assert got == ["o0", "o60"]


def test_cohorts_by_order_and_by_person(spark):
    def ts(y, m, d):
        return dt.datetime(y, m, d, 12)
    fact = spark.createDataFrame([
        ("o1", "c1", "delivered", ts(2021, 1, 31), None, None, None, None, 1.0, None, None),
        ("o2", "c2", "delivered", ts(2021, 2, 1), None, None, None, None, 1.0, None, None),
        ("o3", "c3", "delivered", ts(2021, 4, 1), None, None, None, None, 1.0, None, None),
    ], wh.FACT_ORDERS)
    customers = spark.createDataFrame(
        [("c1", "p1", "x", "y"), ("c2", "p1", "x", "y"), ("c3", "p1", "x", "y")], wh.DIM_CUSTOMER)
    by_order = sorted((r[0].month, r[1], r[2]) for r in fn.cohort_retention(fact).collect())
    assert by_order == [(1, 0, 1), (2, 0, 1), (4, 0, 1)]
    by_person = sorted((r[1], r[2]) for r in
                       fn.cohort_retention(fact, "customer_unique_id", customers).collect())
    assert by_person == [(0, 1), (1, 1), (3, 1)]


def test_scaling_uses_population_deviation(spark):
    rfm = spark.createDataFrame([("a", 1, 1, 5.0), ("b", 2, 1, 5.0), ("c", 3, 1, 5.0)],
                                "customer_id string, recency_days long, frequency long, monetary double")
    got = sorted((r["recency_z"], r["frequency_z"], r["monetary_z"])
                 for r in sg.rfm_scaled(rfm).collect())
    assert [round(g[0], 6) for g in got] == [-1.224745, 0.0, 1.224745]
    assert all(g[1] == 0.0 and g[2] == 0.0 for g in got)


def test_crosstab_drops_unsegmented_and_fills_zero(spark):
    scored = spark.createDataFrame(
        [("a", "positive"), ("a", "positive"), ("b", "negative"), ("z", "neutral")],
        "customer_id string, model_sentiment string")
    segments = spark.createDataFrame([("a", 0), ("b", 1)], "customer_id string, segment int")
    got = {r["segment"]: (r["negative"], r["neutral"], r["positive"])
           for r in sg.segment_sentiment_crosstab(scored, segments).collect()}
    assert got == {0: (0.0, 0.0, 1.0), 1: (1.0, 0.0, 0.0)}


def test_lexicon_scores_accents_and_case(spark):
    lexicon = spark.createDataFrame([("não", -1), ("ótimo", 3), ("Bom", 2)], "term string, weight int")
    # Review texts made up for the test.
    reviews = spark.createDataFrame(
        [("o1", "NÃO gostei, nao"), ("o2", "Ótimo ótimo!"), ("o3", "bom-bom"), ("o4", "…")],
        "order_id string, review_comment_message string")
    got = {r["order_id"]: (r["model_stars"], round(r["model_confidence"], 6), r["model_sentiment"])
           for r in st.lexicon_scores(reviews, lexicon).collect()}
    assert got == {
        "o1": (2, 0.333333, "negative"),
        "o2": (5, 1.0, "positive"),
        "o3": (5, 1.0, "positive"),
        "o4": (3, 0.0, "neutral"),
    }


def test_lexicon_of_any_size(spark):
    terms = [("ruim", -3), ("bom", 2)] + [("x" + "abcdefghij"[i % 10] * (i // 10 + 1), 1) for i in range(2000)]
    lexicon = spark.createDataFrame(terms, "term string, weight int")
    reviews = spark.createDataFrame(
        [("o1", "bom bom ruim"), ("o2", "nada"), ("o3", "ruim"), ("o4", None)],
        "order_id string, review_comment_message string")
    got = {r["order_id"]: r["model_stars"] for r in st.lexicon_scores(reviews, lexicon).collect()}
    assert got == {"o1": 4, "o2": 3, "o3": 1, "o4": 3}


def test_agreement_of_empty_input_is_null(spark):
    scored = spark.createDataFrame([], "rating_sentiment string, model_sentiment string")
    r = st.sentiment_agreement(scored).first()
    assert r["n_reviews"] == 0 and r["agreement"] is None


def test_missing_marketing_input_gives_empty_table(spark):
    leads = spark.createDataFrame([("m1", "2021-01-01", "lp", "organic")], RAW_SCHEMAS["marketing_leads"])
    out, _ = wh.fact_marketing_funnel(leads, None, spark=spark)
    assert out.count() == 0 and out.columns == wh.FACT_MARKETING_FUNNEL.names


def test_exact_median_odd_even_and_skewed(spark):
    rows = [("a", v) for v in (5, 1, 3)] + [("b", v) for v in (4, 1, 3, 2)] + [("c", 7)] * 1000 + [("c", 9)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: r["median"] for r in fn.exact_median(df, "g", "v").collect()}
    assert got == {"a": 3.0, "b": 2.5, "c": 7.0}


def test_exact_median_across_spans_and_null_groups(spark):
    values = {"even": [-9000, 5, 100_000, 200_000], "odd": [1, 2, 50_000], None: [7, 9_999_999]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v long")
    got = {r["g"]: r["median"] for r in fn.exact_median(df, "g", "v").collect()}
    assert got == {"even": 50_002.5, "odd": 2.0, None: 5_000_003.0}
