"""One function per named result, each taking ``(spark, raw_dir)``.

``raw_dir`` is a folder with one Parquet table per raw export (``purchases.parquet``,
``order_reviews.parquet`` ...). Every function reads what it needs from there,
builds the warehouse tables it depends on with the operators, and returns a lazy
``DataFrame``. Jobs that write files put them under ``spark.orderlens.output.dir``,
or under the session's checkpoint folder when that is not set.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import catalog as ct
from orderlens.operators import classifier as clf
from orderlens.operators import dashboard as db
from orderlens.operators import delivery_risk as dr
from orderlens.operators import funnel as fn
from orderlens.operators import journeys as jn
from orderlens.operators import leads as ld
from orderlens.operators import lost_customers as lc
from orderlens.operators import periods as pd
from orderlens.operators import repeat as rp
from orderlens.operators import returns as rt
from orderlens.operators import segments as sg
from orderlens.operators import sentiment as st
from orderlens.operators import themes as th
from orderlens.operators import topics as tp
from orderlens.operators import warehouse as wh
from orderlens.plans import deliveries as dl
from orderlens.plans import jobs
from orderlens.plans.results import Results
from orderlens.plans.scores import stored_scorer
from orderlens.plans.storage import run_dir
from orderlens.sources.raw import RawInputs

TOPIC_COUNT = 6
SEGMENT_COUNT = 4
SEGMENT_SEED = 42
SEGMENT_STARTS = 10
LATE_PHRASE = rp.LATE_PHRASE


class Sources:
    """Raw inputs of one folder and the warehouse tables derived from them."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw = RawInputs(spark, raw_dir)

    def clean(self, name: str) -> DataFrame:
        return self.raw.clean(name)

    @cached_property
    def fact(self) -> DataFrame:
        return wh.fact_orders(
            self.clean("purchases"), self.clean("order_payments"), self.clean("order_reviews")
        )[0]

    @cached_property
    def customers(self) -> DataFrame:
        return wh.dim_customer(self.clean("shoppers"))[0]

    @cached_property
    def marketing(self) -> DataFrame:
        leads = self.raw.optional("marketing_leads")
        deals = self.raw.optional("closed_deals")
        from orderlens.sources.raw import null_missing_tokens

        return wh.fact_marketing_funnel(
            null_missing_tokens(leads) if leads is not None else None,
            null_missing_tokens(deals) if deals is not None else None,
            spark=self.spark,
        )[0]

    @cached_property
    def written(self) -> DataFrame:
        return st.written_reviews(self.fact)

    @cached_property
    def scored(self) -> DataFrame:
        return st.lexicon_sentiment(self.written, self.raw.table("sentiment_lexicon"))

    @cached_property
    def rfm(self) -> DataFrame:
        return sg.customer_rfm(self.fact)

    @cached_property
    def person_rfm(self) -> DataFrame:
        return sg.customer_rfm(self.fact, "customer_unique_id", self.customers)

    @cached_property
    def segments(self) -> DataFrame:
        return sg.rfm_segments(
            sg.rfm_scaled(self.rfm), "customer_id", SEGMENT_COUNT, SEGMENT_SEED, SEGMENT_STARTS
        )[0]

    @cached_property
    def topics(self) -> DataFrame:
        return tp.negative_review_topics(self.scored, k=TOPIC_COUNT, seed=SEGMENT_SEED)

    @cached_property
    def first_orders(self) -> DataFrame:
        return rp.first_orders(self.fact, self.customers)


# --- warehouse ---------------------------------------------------------------

def fact_orders(spark, raw_dir):
    """Order facts: one row per order, parsed milestones, payment total, latest review."""
    return _load(spark, raw_dir, "fact_orders")


def dim_customer(spark, raw_dir):
    """Customer dimension: one row per per-order customer id with its person id, city and state."""
    return _load(spark, raw_dir, "dim_customer")


def dim_product(spark, raw_dir):
    """Product dimension with the English category name looked up exactly."""
    return _load(spark, raw_dir, "dim_product")


def dim_seller(spark, raw_dir):
    """Seller dimension: one row per seller with city and state."""
    return _load(spark, raw_dir, "dim_seller")


def fact_marketing_funnel(spark, raw_dir):
    """Every marketing-qualified lead with its closed deal, if any."""
    return _load(spark, raw_dir, "fact_marketing_funnel")


def order_funnel_stages(spark, raw_dir):
    """Per-order funnel view: four milestone times, a reviewed flag and the review."""
    return wh.order_funnel_stages(Sources(spark, raw_dir).fact)


def order_payment_totals(spark, raw_dir):
    """Total paid per order, keeping no payment rows apart from only missing values."""
    return wh.order_payment_totals(Sources(spark, raw_dir).clean("order_payments"))


def latest_review_per_order(spark, raw_dir):
    """The whole latest review row of each order; a missing date counts as latest."""
    return wh.latest_review_per_order(Sources(spark, raw_dir).raw.table("order_reviews"))


def key_violations(spark, raw_dir):
    """Primary-key and foreign-key breaches the warehouse tables would contain."""
    s = Sources(spark, raw_dir)
    leads = s.raw.optional("marketing_leads")
    from orderlens.sources.raw import null_missing_tokens

    return wh.key_violations(
        s.clean("shoppers"), s.clean("purchases"), s.clean("products"),
        s.clean("category_names"), s.clean("sellers"),
        null_missing_tokens(leads) if leads is not None else None,
    )


def untranslated_categories(spark, raw_dir):
    """Product categories without an English name, with the products and order lines they cover."""
    s = Sources(spark, raw_dir)
    return wh.untranslated_categories(
        s.clean("products"), s.clean("category_names"), s.clean("order_lines")
    )


def dim_date(spark, raw_dir, start: str | None = None, end: str | None = None):
    """Calendar dimension over the purchases' date span, or from ``start`` to ``end`` where given."""
    bounds = wh.purchase_date_bounds(Sources(spark, raw_dir).clean("purchases"))
    for name, day in zip(bounds.columns, (start, end)):
        if day is not None:
            bounds = bounds.withColumn(name, F.lit(day).cast("date"))
    return _stored(spark, raw_dir, "dim_date", wh.dim_date(bounds))


def category_review_scores(spark, raw_dir):
    """Orders, review scores and late deliveries per English product category."""
    s = Sources(spark, raw_dir)
    products = wh.dim_product(s.clean("products"), s.clean("category_names"))[0]
    return ct.category_review_scores(s.fact, s.clean("order_lines"), products)


def seller_delivery_scores(spark, raw_dir):
    """Orders, review scores and late deliveries per seller."""
    s = Sources(spark, raw_dir)
    return ct.seller_delivery_scores(s.fact, s.clean("order_lines"))


def state_delivery_scores(spark, raw_dir):
    """Orders, review scores and late deliveries per customer state."""
    s = Sources(spark, raw_dir)
    return ct.state_delivery_scores(s.fact, s.customers)


def approval_by_payment_type(spark, raw_dir):
    """Orders and hours from purchase to approval per payment type."""
    s = Sources(spark, raw_dir)
    return ct.approval_by_payment_type(s.fact, s.clean("order_payments"))


# --- funnel ------------------------------------------------------------------

def funnel_stage_counts(spark, raw_dir):
    """How many orders reached each funnel stage, each counted on its own."""
    return fn.funnel_stage_counts(Sources(spark, raw_dir).fact)


def funnel_drop_off(spark, raw_dir):
    """The five stages in order with the percentage lost against the previous one."""
    return fn.funnel_drop_off(fn.funnel_stage_counts(Sources(spark, raw_dir).fact))


def monthly_funnel_stage_counts(spark, raw_dir):
    """Funnel stage counts per purchase month."""
    return fn.monthly_funnel_stage_counts(Sources(spark, raw_dir).fact)


def funnel_by_order_status(spark, raw_dir):
    """Funnel stage counts per order status."""
    return fn.funnel_by_order_status(Sources(spark, raw_dir).fact)


def funnel_by_customer_state(spark, raw_dir):
    """Funnel stage counts per customer state."""
    s = Sources(spark, raw_dir)
    return fn.funnel_by_customer_state(s.fact, s.customers)


def delivery_days_by_review_score(spark, raw_dir):
    """Mean delivery days (midnights crossed, 0 to 60) per review score."""
    return fn.delivery_days_by_review_score(Sources(spark, raw_dir).fact)


def delivery_vs_estimate_by_review_score(spark, raw_dir):
    """Share of orders delivered after their estimate, per review score."""
    return fn.delivery_vs_estimate_by_review_score(Sources(spark, raw_dir).fact)


def approx_delivery_days_quantiles(spark, raw_dir):
    """Approximate delivery-day quartiles and 90th percentile per review score."""
    return fn.delivery_days_quantiles(Sources(spark, raw_dir).fact)


def time_to_convert(spark, raw_dir):
    """Count, mean and exact median hours between adjacent milestones."""
    return fn.time_to_convert(Sources(spark, raw_dir).fact)


def cohort_retention(spark, raw_dir):
    """Active customers per first-purchase month and month offset, by per-order customer id."""
    return fn.cohort_retention(Sources(spark, raw_dir).fact)


def cohort_retention_by_person(spark, raw_dir):
    """The cohort table keyed by the person, so repeat purchases show."""
    s = Sources(spark, raw_dir)
    return fn.cohort_retention(s.fact, "customer_unique_id", s.customers)


def approx_cohort_retention_by_person(spark, raw_dir):
    """The person cohort table within a few percent.

    Persons are reduced to one row per month first, so their exact count costs less than an
    estimate and is what this returns.
    """
    s = Sources(spark, raw_dir)
    cohorts = fn.cohort_retention(s.fact, "customer_unique_id", s.customers)
    return cohorts.withColumnRenamed("active_customers", "active_customers_approx")


def cohort_retention_rates(spark, raw_dir):
    """Person cohorts as retention rates over each cohort's size."""
    return fn.cohort_retention_rates(cohort_retention_by_person(spark, raw_dir))


def approx_monthly_active_persons(spark, raw_dir):
    """Orders and approximate distinct persons per purchase month."""
    s = Sources(spark, raw_dir)
    return fn.monthly_active_persons(s.fact, s.customers)


def approx_persons_by_period(spark, raw_dir):
    """Orders and different persons in every run of months, from stored monthly summaries."""
    s = Sources(spark, raw_dir)
    made = {"inputs": s.raw.version(dl.TABLE_INPUTS["fact_orders"] + dl.TABLE_INPUTS["dim_customer"])}
    summaries = _results(spark, raw_dir).table("persons_by_month", made, lambda: pd.month_summaries(s.fact, s.customers))
    return pd.persons_by_period(summaries)


# --- leads -------------------------------------------------------------------

def lead_conversion(spark, raw_dir):
    """Leads, wins, win rate and mean days to win per traffic origin."""
    return ld.lead_conversion(Sources(spark, raw_dir).marketing)


def lead_conversion_by_month(spark, raw_dir):
    """Leads, wins, win rate and median days to win per month of first contact."""
    return ld.lead_conversion_by_month(Sources(spark, raw_dir).marketing)


# --- review text ---------------------------------------------------------------

def written_reviews(spark, raw_dir):
    """Reviews with text, labelled by their star rating."""
    return Sources(spark, raw_dir).written


def lexicon_sentiment(spark, raw_dir):
    """Written reviews scored by the sentiment lexicon."""
    return Sources(spark, raw_dir).scored


def sentiment_agreement(spark, raw_dir):
    """Share of lexicon-scored reviews whose model label equals the rating label."""
    return st.sentiment_agreement(Sources(spark, raw_dir).scored)


def sentiment_distribution(spark, raw_dir):
    """How lexicon-scored reviews split over negative, neutral and positive."""
    return st.sentiment_distribution(Sources(spark, raw_dir).scored)


def monthly_review_sentiment(spark, raw_dir):
    """Written reviews, mean score and negative shares per purchase month."""
    s = Sources(spark, raw_dir)
    return st.monthly_review_sentiment(s.scored, s.fact)


def reviews_with_sentiment(spark, raw_dir, make_predict=None, model=None):
    """Written reviews scored by the caller's model, a factory for ``sentiment.batch_model_scores``.

    With the model's name and version in ``model``, scores are stored and later runs ask it for new
    texts only. Without a model, reviews are scored by naive Bayes classifiers fitted on the ratings
    of other texts.
    """
    written = Sources(spark, raw_dir).written
    if make_predict is None:
        return st.reviews_with_sentiment(written, clf.trained_scorer(written))
    scorer = lambda rows: st.batch_model_scores(rows, make_predict)
    return st.reviews_with_sentiment(written, stored_scorer(_results(spark, raw_dir), model, scorer) if model else scorer)


def sentiment_scorer_evaluation(spark, raw_dir, models=None):
    """Precision and recall of the lexicon, a trained model and the caller's models by name."""
    s = Sources(spark, raw_dir)
    return clf.compare_scorers(s.written, s.raw.table("sentiment_lexicon"), models)


def review_answer_hours(spark, raw_dir):
    """Hours from review creation to the seller's answer per review score."""
    return st.review_answer_hours(Sources(spark, raw_dir).clean("order_reviews"))


def review_star_classifier(spark, raw_dir):
    """Stars learnt from review text on the ratings, predicted for held-out reviews."""
    return clf.review_star_classifier(Sources(spark, raw_dir).written)


def approx_complaint_terms(spark, raw_dir):
    """Frequent terms of negative reviews with their counts, in one pass."""
    return tp.frequent_terms(tp.negative_reviews(Sources(spark, raw_dir).scored))


def negative_review_topics(spark, raw_dir):
    """Complaint topic of each negative review (k = 6, seeded)."""
    return Sources(spark, raw_dir).topics


def topic_summary(spark, raw_dir):
    """Size, name, top terms and sample texts of each complaint topic."""
    s = Sources(spark, raw_dir)
    return tp.topic_summary(s.topics, s.written)


def top_complaint_themes(spark, raw_dir):
    """The ten largest complaint topics, outliers left out."""
    s = Sources(spark, raw_dir)
    return tp.top_complaint_themes(tp.topic_summary(s.topics, s.written))


def complaint_themes(spark, raw_dir):
    """Theme of each negative review, as many as the data show, with a stored summary of the themes."""
    s = Sources(spark, raw_dir)
    themes = _stored(spark, raw_dir, "complaint_themes", th.complaint_themes(s.scored))
    _stored(spark, raw_dir, "complaint_theme_summary", tp.topic_summary(themes.withColumnRenamed("theme", "topic"), s.written))
    return themes


# --- journeys ------------------------------------------------------------------

def payment_reconciliation(spark, raw_dir):
    """Orders whose payments do not match the price and freight of their lines."""
    s = Sources(spark, raw_dir)
    return jn.payment_reconciliation(s.fact, s.clean("order_lines"), s.clean("order_payments"))


def person_journeys(spark, raw_dir):
    """Orders, deliveries, spend and review sentiment of every person, written as a table."""
    s = Sources(spark, raw_dir)
    return _stored(spark, raw_dir, "person_journeys", jn.person_journeys(s.fact, s.customers, s.scored))


def late_delivery_risk(spark, raw_dir):
    """How likely each recent order was to arrive late, judged by what was known at purchase."""
    s = Sources(spark, raw_dir)
    sellers = wh.dim_seller(s.clean("sellers"))[0]
    return dr.late_delivery_risk(s.fact, s.clean("order_lines"), s.customers, sellers)


def late_delivery_causes(spark, raw_dir):
    """Whether the seller, the carrier or both made each late order late."""
    s = Sources(spark, raw_dir)
    return dr.late_delivery_causes(s.fact, s.clean("order_lines"))


def dashboard_cube(spark, raw_dir):
    """Funnel, persons and review texts by month, state and category with all totals, written as a table."""
    fact, customers, products = (
        dl.stored_table(_results(spark, raw_dir), RawInputs(spark, raw_dir), name) for name in ("fact_orders", "dim_customer", "dim_product")
    )
    lines, scored = Sources(spark, raw_dir).clean("order_lines"), _scored_reviews(spark, raw_dir, fact)
    return _stored(spark, raw_dir, "dashboard_cube", db.dashboard_cube(fact, customers, products, lines, scored))


def lead_to_repeat_funnel(spark, raw_dir):
    """From lead to deal, sale, delivery and repeat purchase, per traffic origin."""
    s = Sources(spark, raw_dir)
    return jn.lead_to_repeat_funnel(s.marketing, s.clean("order_lines"), s.fact, s.customers)


def drop_off_reasons(spark, raw_dir):
    """Review terms at each stage where orders stop, against those of all other orders."""
    return jn.drop_off_reasons(Sources(spark, raw_dir).fact)


def synthesis_report(spark, raw_dir):
    """What delivery and reviews cost in repeat purchases; writes its parts beside the warehouse.

    Stored warehouse tables and scored reviews are read if the inputs are still the same.
    """
    fact, customers = (dl.stored_table(_results(spark, raw_dir), RawInputs(spark, raw_dir), name) for name in ("fact_orders", "dim_customer"))
    scored = _scored_reviews(spark, raw_dir, fact)
    persons = _stored(spark, raw_dir, "first_orders", rp.first_orders(fact, customers))
    for name, rows in {
        "repeat_purchase_by_late_delivery": rp.repeat_by_late_delivery(persons, fact),
        "repeat_purchase_by_review_sentiment": rp.repeat_by_review_sentiment(persons, scored),
        "drop_off_reasons": jn.drop_off_reasons(fact),
    }.items():
        _stored(spark, raw_dir, name, rows)
    return _stored(spark, raw_dir, "synthesis_report", rp.repeat_drivers(persons, fact, scored))


# --- segments ------------------------------------------------------------------

def customer_rfm(spark, raw_dir):
    """Recency, frequency and spend per customer id against the latest purchase."""
    return Sources(spark, raw_dir).rfm


def customer_rfm_by_person(spark, raw_dir):
    """Recency, frequency and spend per person."""
    return Sources(spark, raw_dir).person_rfm


def rfm_scaled(spark, raw_dir):
    """The customer features as z-scores with the population deviation."""
    return sg.rfm_scaled(Sources(spark, raw_dir).rfm)


def customer_rfm_segments(spark, raw_dir):
    """K-means segments of customers (k 4, seed 42, best of 10 starts)."""
    return _stored(spark, raw_dir, "customer_rfm_segments", Sources(spark, raw_dir).segments)


def person_rfm_segments(spark, raw_dir):
    """K-means segments of persons, where repeat buying shows."""
    s = Sources(spark, raw_dir)
    return sg.rfm_segments(
        sg.rfm_scaled(s.person_rfm), "customer_unique_id", SEGMENT_COUNT, SEGMENT_SEED,
        SEGMENT_STARTS,
    )[0]


def segment_repeat_rates(spark, raw_dir):
    """90-day repeat rate per person segment."""
    s = Sources(spark, raw_dir)
    segments = sg.rfm_segments(
        sg.rfm_scaled(s.person_rfm), "customer_unique_id", SEGMENT_COUNT, SEGMENT_SEED,
        SEGMENT_STARTS,
    )[0]
    return rp.repeat_by_segment(s.first_orders, segments)


def segment_profiles(spark, raw_dir):
    """Mean recency, frequency and spend and the size of each customer segment."""
    return _stored(
        spark, raw_dir, "segment_profiles", sg.segment_profiles(Sources(spark, raw_dir).segments)
    )


def segment_sentiment_crosstab(spark, raw_dir):
    """Model sentiment shares of each segment's reviews."""
    s = Sources(spark, raw_dir)
    return _stored(
        spark, raw_dir, "segment_sentiment_crosstab",
        sg.segment_sentiment_crosstab(s.scored, s.segments),
    )


def segment_complaint_topics(spark, raw_dir):
    """Complaint-topic shares of each segment's negative reviews."""
    s = Sources(spark, raw_dir)
    return sg.segment_complaint_topics(s.topics, s.written, s.segments)


# --- repeat purchase -------------------------------------------------------------

def repeat_purchase_by_review_sentiment(spark, raw_dir):
    """90-day repeat rate split by the sentiment of the first order's review."""
    s = Sources(spark, raw_dir)
    return rp.repeat_by_review_sentiment(s.first_orders, s.scored)


def repeat_purchase_by_late_delivery(spark, raw_dir):
    """90-day repeat rate split by whether the first order arrived late."""
    s = Sources(spark, raw_dir)
    return rp.repeat_by_late_delivery(s.first_orders, s.fact)


def repeat_purchase_by_complaint_phrase(spark, raw_dir, phrase: str = LATE_PHRASE):
    """90-day repeat rate of persons whose first review mentions a late delivery."""
    s = Sources(spark, raw_dir)
    return rp.repeat_by_phrase(s.first_orders, s.written, phrase)


def time_to_repeat(spark, raw_dir):
    """How soon persons come back after an on-time, late or missing first delivery."""
    s = Sources(spark, raw_dir)
    return rt.time_to_repeat(s.fact, s.customers)


def repeat_purchase_forecast(spark, raw_dir):
    """How likely each known customer is to buy again within 90 days."""
    s = Sources(spark, raw_dir)
    return rt.repeat_purchase_forecast(s.fact, s.customers)


def lost_customer_phrases(spark, raw_dir):
    """Phrases of first reviews whose writers come back least."""
    s = Sources(spark, raw_dir)
    return lc.lost_customer_phrases(s.first_orders, s.written)


def repeat_driver_effects(spark, raw_dir):
    """Repeat-rate ratios of late deliveries and bad reviews, adjusted for month and state, with intervals."""
    s = Sources(spark, raw_dir)
    return lc.driver_effects(s.first_orders, s.fact, s.scored, s.customers)


# --- whole jobs: one stored warehouse for every raw folder, a folder of results per job ------

def _run_dir(spark, name, raw_dir):
    return run_dir(spark, name, raw_dir)


def _results(spark, raw_dir):
    """The stored warehouse of a raw folder and the results beside it."""
    return Results(spark, _run_dir(spark, "warehouse", raw_dir))


def _load(spark, raw_dir, name):
    """Load a warehouse table with its quarantine and return it as stored."""
    return dl.load_table(_results(spark, raw_dir), RawInputs(spark, raw_dir), name)


def _stored(spark, raw_dir, name, df):
    """Store a result beside the warehouse in place of an earlier one, and return it."""
    folder = _results(spark, raw_dir).publish(name, {}, lambda out: df.write.parquet(out))
    return spark.read.schema(df.schema).parquet(folder)


def _scored_reviews(spark, raw_dir, fact):
    """The written reviews scored by the lexicon, stored until the reviews or the lexicon change."""
    raw = RawInputs(spark, raw_dir)
    made = {"inputs": raw.version(dl.TABLE_INPUTS["fact_orders"] + ("sentiment_lexicon",))}
    score = lambda: st.lexicon_sentiment(st.written_reviews(fact), raw.table("sentiment_lexicon"))
    return _results(spark, raw_dir).table("scored_reviews", made, score)


def _warehouse(spark, raw_dir):
    """Folder of the stored warehouse, built only if the inputs have changed since."""
    return dl.warehouse_folder(_results(spark, raw_dir), RawInputs(spark, raw_dir))


def build_warehouse(spark, raw_dir):
    """Load every raw input, check keys and write the star schema; rows written per table."""
    return dl.load_warehouse(_results(spark, raw_dir), RawInputs(spark, raw_dir))[1]


def funnel_report(spark, raw_dir):
    """Write the funnel results from the stored warehouse; returns the drop-off rows."""
    return jobs.funnel_report(spark, _warehouse(spark, raw_dir), _run_dir(spark, "funnel_report", raw_dir))


def review_sentiment_report(spark, raw_dir):
    """Score the stored warehouse's reviews, measure agreement and find topics.

    Returns the scored reviews.
    """
    out = _run_dir(spark, "review_sentiment_report", raw_dir)
    return jobs.review_sentiment_report(spark, _warehouse(spark, raw_dir), out).select(*st.SCORED_COLUMNS)


def customer_segmentation_report(spark, raw_dir):
    """Segment the stored warehouse's customers and profile them; returns the profiles."""
    warehouse, scored = _warehouse(spark, raw_dir), None
    if RawInputs(spark, raw_dir).has("sentiment_lexicon"):
        scored = _scored_reviews(spark, raw_dir, jobs.read_fact_orders(spark, warehouse))
    return jobs.customer_segmentation_report(
        spark, warehouse, _run_dir(spark, "customer_segmentation_report", raw_dir), scored=scored,
        k=SEGMENT_COUNT, seed=SEGMENT_SEED, n_init=SEGMENT_STARTS,
    )


def run_all_stages(spark, raw_dir):
    """Run load, funnel, review and segmentation jobs in order, resuming a stopped run."""
    out = _run_dir(spark, "run_all_stages", raw_dir)
    return jobs.run_all_stages(spark, RawInputs(spark, raw_dir), out, lambda: _warehouse(spark, raw_dir))


def warehouse_csv_export(spark, raw_dir):
    """Export the order facts as CSV and read them back unchanged."""
    return jobs.warehouse_csv_export(Sources(spark, raw_dir).fact, _run_dir(spark, "csv_export", raw_dir))


def raw_input_validation(spark, raw_dir):
    """Values and repeated rows that break the input rules, per table and column."""
    out = _run_dir(spark, "raw_input_validation", raw_dir)
    return jobs.raw_input_validation(RawInputs(spark, raw_dir), os.path.join(out, "quarantine"))


def fact_orders_upsert(spark, raw_dir):
    """Order facts kept in a stored table into which every run merges the new order exports."""
    from orderlens.plans import upsert
    from orderlens.sources.raw import null_missing_tokens

    s = Sources(spark, raw_dir)
    feed = null_missing_tokens(s.raw.table("purchases").select("*", upsert.arrival().alias("_arrival")))
    return upsert.update_facts(
        spark, feed, s.clean("order_payments"), s.clean("order_reviews"),
        _run_dir(spark, "fact_orders_upsert", raw_dir),
    )


# --- streaming -------------------------------------------------------------------

def streaming_fact_orders(spark, raw_dir):
    """Order facts kept current from the order, payment and review streams."""
    from orderlens.streaming import orders

    return orders.streaming_fact_orders(spark, raw_dir, _run_dir(spark, "streaming_fact_orders", raw_dir))


def streaming_funnel_stage_counts(spark, raw_dir):
    """Live funnel stage counts that follow the order and review streams."""
    from orderlens.streaming import funnel as live

    return live.live_funnel_counts(spark, raw_dir, _run_dir(spark, "streaming_funnel_stage_counts", raw_dir))


def streaming_daily_orders(spark, raw_dir):
    """Orders, delivered and canceled per purchase day from the order stream."""
    from orderlens.streaming import orders

    return orders.streaming_daily_orders(spark, raw_dir, _run_dir(spark, "streaming_daily_orders", raw_dir))


def streaming_review_scoring(spark, raw_dir):
    """Written reviews scored by the lexicon as they arrive."""
    from orderlens.streaming import orders

    lexicon = RawInputs(spark, raw_dir).table("sentiment_lexicon")
    return orders.streaming_review_scoring(
        spark, raw_dir, lexicon, _run_dir(spark, "streaming_review_scoring", raw_dir)
    )


def streaming_lead_conversion(spark, raw_dir):
    """Lead conversion by origin kept current from the lead and deal streams."""
    from orderlens.streaming import orders

    return orders.streaming_lead_conversion(
        spark, raw_dir, _run_dir(spark, "streaming_lead_conversion", raw_dir)
    )
