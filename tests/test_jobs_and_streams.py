"""Whole jobs, the upsert, and the streaming jobs against their batch equivalents."""

import os
import tempfile
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens import entrypoints as E
from orderlens.operators import funnel as fn
from orderlens.operators import leads as ld
from orderlens.plans import jobs, upsert
from orderlens.sources.raw import MissingInputError, RawInputs, null_missing_tokens
from orderlens.streaming import orders as so
from tests.compare import normalise


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_stream_equals_upsert(spark, odd_dir, out_dir):
    streamed = so.streaming_fact_orders(spark, odd_dir, os.path.join(out_dir, "s"))
    batched = E.fact_orders_upsert(spark, odd_dir)
    assert rows(streamed) == rows(batched)
    counts = E.streaming_funnel_stage_counts(spark, odd_dir)
    assert rows(counts) == rows(fn.funnel_stage_counts(batched))


def test_upsert_does_not_depend_on_batching(spark, odd_dir, out_dir):
    """Five batches, the last delivered twice, give the facts of one."""
    raw = RawInputs(spark, odd_dir)
    feed = null_missing_tokens(raw.table("purchases").select("*", upsert.arrival().alias("_arrival")))
    inputs = raw.clean("order_payments"), raw.clean("order_reviews")
    one = upsert.update_facts(spark, feed, *inputs, os.path.join(out_dir, "a"))
    many = None
    for i in (0, 1, 2, 3, 4, 4):
        batch = upsert.parsed_orders(feed.where(F.col("_arrival.row") % 5 == i))
        many = upsert.merge_orders(many, batch)
    many = upsert.fact_from_state(upsert.latest_orders(many), *inputs)
    assert rows(one) == rows(many)


def test_upsert_takes_every_batch_of_a_file(spark, odd_dir, out_dir):
    """Batches of one file, then a made-up export that replaces it under its name; a repeated batch adds no state."""
    raw = RawInputs(spark, odd_dir)
    feed = null_missing_tokens(raw.table("purchases").select("*", upsert.arrival().alias("_arrival")))
    inputs = raw.clean("order_payments"), raw.clean("order_reviews")
    one = upsert.update_facts(spark, feed, *inputs, os.path.join(out_dir, "a"))
    for i in (2, 0, 1, 1):
        many = upsert.update_facts(spark, feed.where(F.col("_arrival.row") % 3 == i), *inputs, os.path.join(out_dir, "b"))
    assert rows(one) == rows(many)
    versions = [f for f in os.listdir(os.path.join(out_dir, "b", "fact_orders", "records")) if f.isdigit()]
    assert len(versions) == 3

    later = F.col("_arrival").withField("time", F.col("_arrival.time") + F.expr("interval 1 day"))
    replaced = feed.withColumn("order_status", F.lit("replaced")).withColumn("_arrival", later)
    facts = upsert.update_facts(spark, replaced, *inputs, os.path.join(out_dir, "b"))
    assert {r.order_status for r in facts.select("order_status").distinct().collect()} == {"replaced"}


def test_upsert_rewrites_only_touched_buckets(spark, odd_dir, out_dir):
    """A batch of one order, a corrected payment (both made up), and more batches than a bucket keeps as layers."""
    raw = RawInputs(spark, odd_dir)
    feed = null_missing_tokens(raw.table("purchases").select("*", upsert.arrival().alias("_arrival")))
    payments, reviews = raw.clean("order_payments"), raw.clean("order_reviews")
    first = upsert.OrderBuckets(spark, out_dir, buckets=16)
    assert first.merge(feed, payments, reviews) == set(first.fact_parts) and len(first.fact_parts) > 8
    order = feed.join(payments, "order_id", "left_semi").select("order_id").first().order_id

    for day in range(1, upsert.MAX_LAYERS + 3):
        later = F.col("_arrival").withField("time", F.col("_arrival.time") + F.expr(f"interval {day} day"))
        batch = feed.where(F.col("order_id") == order).withColumn("order_status", F.lit(f"day {day}")).withColumn("_arrival", later)
        store = upsert.OrderBuckets(spark, out_dir)
        written = store.merge(batch, payments, reviews)
        assert len(written) == 1 and store.merge(batch, payments, reviews) == set()
        assert max(map(len, store.layers.values())) <= upsert.MAX_LAYERS
    everything = upsert.merge_orders(None, upsert.parsed_orders(feed))
    others = upsert.fact_from_state(upsert.latest_orders(everything), payments, reviews).where(F.col("order_id") != order)
    facts = upsert.OrderBuckets(spark, out_dir).facts()
    assert rows(facts.where(F.col("order_id") != order)) == rows(others)
    assert facts.where(F.col("order_id") == order).first().order_status == f"day {day}"

    corrected = payments.withColumn("payment_value", F.when(F.col("order_id") == order, 7.0).otherwise(F.col("payment_value")))
    store = upsert.OrderBuckets(spark, out_dir)
    assert store.merge(feed.limit(0), corrected, reviews) == written
    assert store.facts().where(F.col("order_id") == order).first().payment_value % 7 == 0


def test_upsert_of_nothing_and_of_two_jobs_at_once(spark, odd_dir, out_dir):
    raw = RawInputs(spark, odd_dir)
    feed = null_missing_tokens(raw.table("purchases").select("*", upsert.arrival().alias("_arrival")))
    inputs = raw.clean("order_payments"), raw.clean("order_reviews")
    assert upsert.update_facts(spark, feed.limit(0), *inputs, out_dir).count() == 0
    one, other = (upsert.OrderBuckets(spark, out_dir, buckets=4) for _ in range(2))
    one.merge(feed, *inputs)
    with pytest.raises(RuntimeError, match="another job"):
        other.merge(feed, *inputs)
    assert upsert.OrderBuckets(spark, out_dir).facts().count() == one.facts().count() > 0


def test_upsert_orders_rows_across_files(spark, odd_dir, out_dir):
    """Made-up exports: the later file wins, whatever the places of the rows in their files."""
    schema = RawInputs(spark, odd_dir).table("purchases").schema
    folder = os.path.join(out_dir, "purchases.parquet")
    old = [("x", "c", "created", *[None] * 5), ("o", "c", "shipped", *[None] * 5)]
    new = [("o", "c", "delivered", *[None] * 5)]
    inputs = [RawInputs(spark, odd_dir).clean(n) for n in ("order_payments", "order_reviews")]
    for batch in (old, new):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(folder)
        feed = spark.read.parquet(folder).select("*", upsert.arrival().alias("_arrival"))
        facts = upsert.update_facts(spark, feed, *inputs, os.path.join(out_dir, "facts"))
    assert {r.order_id: r.order_status for r in facts.collect()} == {"x": "created", "o": "delivered"}


def test_stream_resumes_after_stop(spark, sf001, out_dir):
    """Feed the orders in two files; a second run picks up only the new file."""
    import pyarrow.parquet as pq

    src = os.path.join(out_dir, "src")
    full = pq.read_table(os.path.join(sf001, "purchases.parquet"))
    os.makedirs(os.path.join(src, "purchases.parquet"))
    for name in ("order_payments", "order_reviews"):
        os.makedirs(os.path.join(src, f"{name}.parquet"))
        pq.write_table(pq.read_table(os.path.join(sf001, f"{name}.parquet")),
                       os.path.join(src, f"{name}.parquet", "part-0.parquet"))
    half = full.num_rows // 2
    pq.write_table(full.slice(0, half), os.path.join(src, "purchases.parquet", "part-0.parquet"))
    from orderlens.streaming import funnel as live

    state = os.path.join(out_dir, "state")
    counts = os.path.join(out_dir, "counts")
    so.streaming_fact_orders(spark, src, state)
    first_counts = live.live_funnel_counts(spark, src, counts).first()
    time.sleep(1.1)
    pq.write_table(full.slice(half), os.path.join(src, "purchases.parquet", "part-1.parquet"))
    resumed = so.streaming_fact_orders(spark, src, state)
    again = so.streaming_fact_orders(spark, src, state)
    single = so.streaming_fact_orders(spark, sf001, os.path.join(out_dir, "single"))
    assert rows(resumed) == rows(single) == rows(again)
    resumed_counts = live.live_funnel_counts(spark, src, counts)
    assert 0 < first_counts["purchased"] <= half
    assert rows(resumed_counts) == rows(fn.funnel_stage_counts(single))


def test_stream_lead_conversion_equals_batch(spark, odd_dir):
    assert rows(E.streaming_lead_conversion(spark, odd_dir)) == rows(E.lead_conversion(spark, odd_dir))


def test_stream_review_scoring_equals_batch_scoring(spark, odd_dir, out_dir):
    streamed = E.streaming_review_scoring(spark, odd_dir)
    raw = RawInputs(spark, odd_dir)
    from orderlens.functions.expressions import is_written, rating_label
    from orderlens.operators import sentiment as st

    reviews = raw.clean("order_reviews").dropDuplicates(["review_id", "order_id"])
    written = reviews.where(is_written("review_comment_message")).select(
        "review_id", "order_id", "review_score", "review_comment_message",
        rating_label("review_score").alias("rating_sentiment"))
    batch = st.lexicon_scores(written, raw.table("sentiment_lexicon"), key_cols=("review_id", "order_id"))
    assert rows(streamed) == rows(batch.select(*streamed.columns))


def test_stream_daily_orders_by_brute_force(spark, odd_dir):
    got = E.streaming_daily_orders(spark, odd_dir).toPandas()
    facts = E.fact_orders_upsert(spark, odd_dir).toPandas()
    facts = facts[facts.order_purchase_timestamp.notna()]
    facts["d"] = facts.order_purchase_timestamp.dt.date
    want = facts.groupby("d").agg(
        orders=("order_id", "count"),
        delivered=("order_delivered_customer_date", "count"),
        canceled=("order_status", lambda s: int((s == "canceled").sum())),
    )
    got = got.set_index("purchase_date").sort_index()
    assert got.orders.tolist() == want.orders.tolist()
    assert got.delivered.tolist() == want.delivered.tolist()
    assert got.canceled.tolist() == want.canceled.tolist()


def test_csv_round_trip_loses_nothing(spark, odd_dir):
    assert rows(E.warehouse_csv_export(spark, odd_dir)) == rows(E.fact_orders(spark, odd_dir))


def test_build_warehouse_reruns_and_fails_on_missing_input(spark, sf0001, out_dir):
    raw = RawInputs(spark, sf0001)
    first = rows(jobs.build_warehouse(spark, raw, out_dir))
    second = rows(jobs.build_warehouse(spark, raw, out_dir))
    assert first == second
    assert dict((r[0], r[1]) for r in first)["fact_orders"] == E.fact_orders(spark, sf0001).count()
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(MissingInputError):
        jobs.build_warehouse(spark, RawInputs(spark, empty), os.path.join(empty, "out"))
    assert not os.path.exists(os.path.join(empty, "out"))


def test_run_all_stages_skips_completed_stages(spark, sf0001, out_dir):
    raw = RawInputs(spark, sf0001)
    jobs.build_warehouse(spark, raw, os.path.join(out_dir, "warehouse"))
    from orderlens.sources.warehouse_io import write_marker

    write_marker(spark, os.path.join(out_dir, "_stages", "1_build_warehouse"), "completed")
    out = jobs.run_all_stages(spark, raw, out_dir)
    assert [r["status"] for r in out.collect()] == ["completed"] * 4
    again = jobs.run_all_stages(spark, raw, out_dir)
    assert rows(again) == rows(out)
    assert os.path.exists(os.path.join(out_dir, "segments", "segment_profiles"))


def test_approximate_counts_within_bounds(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in E.cohort_retention_by_person(spark, sf001).collect()}
    approx = {(r[0], r[1]): r[2] for r in E.approx_cohort_retention_by_person(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, v in exact.items():
        assert abs(approx[key] - v) <= (3 if v < 100 else 0.03 * v)
    quant = E.approx_delivery_days_quantiles(spark, sf001).toPandas()
    days = fn.delivery_days(E.Sources(spark, sf001).fact).toPandas()
    for _, row in quant.iterrows():
        vals = sorted(days.loc[days.review_score == row.review_score, "delivery_days"])
        n = len(vals)
        assert row.n_orders == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_repeat_purchase_by_brute_force(spark, sf001):
    s = E.Sources(spark, sf001)
    facts = s.fact.join(s.customers, "customer_id").toPandas()
    facts = facts[facts.order_purchase_timestamp.notna()]
    snapshot = s.fact.agg(F.max("order_purchase_timestamp")).first()[0]
    late = {}
    for person, g in facts.groupby("customer_unique_id"):
        g = g.sort_values(["order_purchase_timestamp", "order_id"])
        first = g.iloc[0]
        if first.order_purchase_timestamp > snapshot - pd.Timedelta(hours=90 * 24):
            continue
        t0 = first.order_purchase_timestamp
        rep = ((g.order_purchase_timestamp > t0) & (g.order_purchase_timestamp <= t0 + pd.Timedelta(hours=2160))).any()
        if pd.isna(first.order_delivered_customer_date) or pd.isna(first.order_estimated_delivery_date):
            d = "not_delivered"
        elif first.order_delivered_customer_date.date() > first.order_estimated_delivery_date.date():
            d = "late"
        else:
            d = "on_time"
        p, r = late.get(d, (0, 0))
        late[d] = (p + 1, r + int(rep))
    got = {r["driver"]: (r["persons"], r["repeaters"]) for r in E.repeat_purchase_by_late_delivery(spark, sf001).collect()}
    assert got == late


def test_lead_conversion_by_origin_keeps_null_origin(spark, odd_dir):
    funnel = E.fact_marketing_funnel(spark, odd_dir)
    got = ld.lead_conversion(funnel).toPandas()
    assert got.leads.sum() == funnel.count()


def test_warehouse_views_answer_sql(spark, sf0001, out_dir):
    from orderlens.sources.warehouse_io import register_warehouse_views

    jobs.build_warehouse(spark, RawInputs(spark, sf0001), out_dir)
    names = register_warehouse_views(spark, out_dir)
    assert "v_order_funnel_stages" in names
    n = spark.sql("SELECT count(*) FROM v_order_funnel_stages WHERE stage_5_reviewed = 1").first()[0]
    assert n == E.fact_orders(spark, sf0001).where("review_score IS NOT NULL").count()


def test_review_scoring_rerun_appends_nothing(spark, sf0001, out_dir):
    lexicon = RawInputs(spark, sf0001).table("sentiment_lexicon")
    first = so.streaming_review_scoring(spark, sf0001, lexicon, out_dir).count()
    again = so.streaming_review_scoring(spark, sf0001, lexicon, out_dir)
    assert again.count() == first
    assert again.select("review_id", "order_id").distinct().count() == first


def test_monthly_active_persons_within_bounds(spark, sf001):
    s = E.Sources(spark, sf001)
    got = {r["purchase_month"]: (r["orders"], r["persons_approx"])
           for r in E.approx_monthly_active_persons(spark, sf001).collect()}
    rows = s.fact.join(s.customers, "customer_id").where("order_purchase_timestamp IS NOT NULL") \
        .select(F.trunc(F.col("order_purchase_timestamp").cast("date"), "month").alias("m"),
                "customer_unique_id").toPandas()
    exact = rows.groupby("m").agg(orders=("customer_unique_id", "size"),
                                  persons=("customer_unique_id", "nunique"))
    assert set(got) == set(exact.index)
    for m, row in exact.iterrows():
        orders, approx = got[m]
        assert orders == row.orders
        assert abs(approx - row.persons) <= (3 if row.persons < 100 else 0.03 * row.persons)


def test_review_report_writes_topics_only_above_fifty_negatives(spark, sf0001, sf001, out_dir):
    for folder in (sf0001, sf001):
        run = os.path.join(out_dir, os.path.basename(folder))
        jobs.build_warehouse(spark, RawInputs(spark, folder), os.path.join(run, "warehouse"))
        scored = jobs.review_sentiment_report(spark, os.path.join(run, "warehouse"),
                                              os.path.join(run, "reviews"))
        negatives = scored.where("model_sentiment = 'negative'").count()
        wrote = os.path.exists(os.path.join(run, "reviews", "topic_summary"))
        assert wrote == (negatives > 50)
        assert os.path.exists(os.path.join(run, "reviews", "agreement"))


def test_raw_validation_quarantines_bad_rows(spark, odd_dir, out_dir):
    raw = RawInputs(spark, odd_dir)
    report = jobs.raw_input_validation(raw, os.path.join(out_dir, "quarantine")).toPandas()
    value_rules = report[report.rule != "repeated_row"]
    for table in set(value_rules.table_name):
        kept = spark.read.parquet(os.path.join(out_dir, "quarantine", table))
        worst = value_rules[value_rules.table_name == table].n_bad.max()
        assert kept.count() >= worst
