"""Live funnel stage counts from keyed streaming aggregates.

Two streams keep what decides an order's stages: its distinct export rows with their first
arrival, of which the latest sets approved, shipped and delivered, and its latest review, which
sets reviewed. Every micro-batch logs the keys that it changed, in a folder that a replay
overwrites. Counting takes each order's current state once, so an order whose later export fills
a milestone moves into that stage instead of being counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.funnel import funnel_stage_counts
from orderlens.streaming import orders as so

REVIEW_SCHEMA = "order_id string, _review struct<undated:boolean,date:string,id:string,score:int>"


def latest_scores_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keyed streaming aggregate: the latest review of every order, without its text."""
    reviews = so.read_stream(spark, raw_dir, "order_reviews").where(F.col("order_id").isNotNull())
    return reviews.groupBy("order_id").agg(F.max(so.review_key(with_text=False)).alias("_review"))


def live_funnel_counts(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Run the streams over everything available and return the current stage counts."""
    rows_log, reviews_log = (os.path.join(out_dir, name) for name in ("order_rows_log", "reviews_log"))
    queries = [
        so.start_to_log(so.order_rows_stream(spark, raw_dir), rows_log, os.path.join(out_dir, "_checkpoint_rows")),
        so.start_to_log(latest_scores_stream(spark, raw_dir), reviews_log, os.path.join(out_dir, "_checkpoint_reviews")),
    ]
    for query in queries:
        query.awaitTermination()
    reviews = so.latest_by_key(spark, reviews_log, "order_id", REVIEW_SCHEMA)
    facts = so.latest_orders(spark, rows_log).join(reviews, "order_id", "left")
    return funnel_stage_counts(facts.withColumn("review_score", F.col("_review.score")))
