"""Structured Streaming jobs over the order, review and lead exports.

Every job reads its exports as file streams (new files in the input folders are
new arrivals), keeps per-key state in Spark's state store, and writes what each
micro-batch changed to an append-only log: one folder per batch id, written in
overwrite mode, so a batch replayed after a restart replaces its own output
instead of duplicating it. The current table is the latest logged row per key.
Progress lives in the query's checkpoint folder, so a stopped job resumes where
it left off.

Nothing is dropped for lateness: the keyed state has no watermark, because late
rows must still update their order. State therefore grows with the number of
keys (orders, leads), not with the number of rows.

Arrival order is the position of a row in the feed: file modification time, file
path, then row index within the file.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, null_missing, parse_date, parse_time
from orderlens.operators import leads as ld
from orderlens.operators import sentiment as st
from orderlens.operators import warehouse as wh
from orderlens.sources.schemas import FACT_MARKETING_FUNNEL, FACT_ORDERS, MILESTONES, RAW_SCHEMAS

ORDER_COLUMNS = list(wh.ORDER_COLUMNS)


def _source_path(spark: SparkSession, raw_dir: str, name: str) -> str:
    """A directory of files streams as it is; a single file streams through a glob."""
    path = os.path.join(raw_dir, f"{name}.parquet")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, raw_dir: str, name: str, max_files: int = 1000) -> DataFrame:
    """Stream one export with its declared schema, missing tokens as NULL, and arrival.

    ``max_files`` bounds a micro-batch. Results do not depend on it: every row
    carries its own arrival position (file time, file path, row index), and the
    keyed state orders rows by that position rather than by micro-batch.
    """
    df = (
        spark.readStream.schema(RAW_SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files)
        .parquet(_source_path(spark, raw_dir, name))
    )
    arrival = F.struct(
        F.col("_metadata.file_modification_time").alias("t"),
        F.col("_metadata.file_path").alias("f"),
        F.col("_metadata.row_index").alias("r"),
    )
    return _clean_with_arrival(df, name, arrival)


def _clean_with_arrival(df: DataFrame, name: str, arrival: Column) -> DataFrame:
    cols = []
    for f in RAW_SCHEMAS[name].fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            c = null_missing(c)
        cols.append(c.alias(f.name))
    return df.select(*cols, arrival.alias("_arrival"))


def start_to_log(stream: DataFrame, log_dir: str, checkpoint: str, output_mode: str = "update"):
    """Start ``stream`` over everything available, logging each micro-batch by batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log_dir, f"_batch={batch_id}"))

    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_to_log(
    stream: DataFrame, log_dir: str, checkpoint: str, output_mode: str = "update"
) -> None:
    """Run ``stream`` to the end of its input (see ``start_to_log``)."""
    start_to_log(stream, log_dir, checkpoint, output_mode).awaitTermination()


def latest_by_key(spark: SparkSession, log_dir: str, key: str, schema: str) -> DataFrame:
    """The last logged row of every key (an empty table if nothing was logged)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(log_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(log_dir)
    cols = [c for c in log.columns if c not in (key, "_batch")]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------------------
# Order facts


def order_rows_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keyed streaming aggregate: every distinct export row of an order, first arrival.

    The state is keyed by the whole parsed row, so exact copies of a row collapse into
    one entry however many arrive; the latest distinct row of an order is chosen
    when the table is read.
    """
    purchases = read_stream(spark, raw_dir, "purchases")
    parsed = purchases.select(
        "order_id", "customer_id", "order_status",
        *[parse_time(c).alias(c) for c in MILESTONES], "_arrival",
    )
    return parsed.where(F.col("order_id").isNotNull()).groupBy(*ORDER_COLUMNS).agg(
        F.min("_arrival").alias("_arrival")
    )


def order_extras_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keyed streaming aggregate per order: exact payment total and the latest review.

    Payment rows are de-duplicated first (state keyed by the whole row), so copies
    count once; the total, the number of distinct payment rows and the latest review
    by (creation date, NULL latest; review id) are kept per order.
    """
    pay = read_stream(spark, raw_dir, "order_payments").drop("_arrival")
    pay = pay.dropDuplicates(RAW_SCHEMAS["order_payments"].names)
    rev = read_stream(spark, raw_dir, "order_reviews")
    events = pay.select(
        "order_id",
        F.col("payment_value").cast(MONEY).alias("_pay"),
        F.lit(1).alias("_pay_row"),
        F.lit(None).cast(_review_type()).alias("_review"),
    ).unionByName(rev.select(
        "order_id",
        F.lit(None).cast(MONEY).alias("_pay"),
        F.lit(None).cast("int").alias("_pay_row"),
        review_key().alias("_review"),
    ))
    return events.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("_pay").alias("_pay"),
        F.count("_pay_row").alias("_pay_rows"),
        F.max("_review").alias("_review"),
    )


def review_key(with_text: bool = True) -> Column:
    """A review's values in an order whose greatest is the latest review."""
    return F.struct(
        F.col("review_creation_date").isNull().alias("undated"),
        F.col("review_creation_date").alias("date"),
        F.col("review_id").alias("id"),
        F.col("review_score").alias("score"),
        *([F.col("review_comment_message").alias("message")] if with_text else []),
    )


def _review_type() -> str:
    return "struct<undated:boolean,date:string,id:string,score:int,message:string>"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def latest_orders(spark: SparkSession, log_dir: str) -> DataFrame:
    """Per order, the distinct export row whose first arrival is latest."""
    row = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    if not _exists(spark, log_dir):
        return spark.createDataFrame([], FACT_ORDERS).select(*ORDER_COLUMNS)
    rows = spark.read.parquet(log_dir).groupBy(*ORDER_COLUMNS).agg(F.min("_arrival").alias("_arrival"))
    latest = rows.groupBy("order_id").agg(F.max_by(row, F.col("_arrival")).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in ORDER_COLUMNS])


EXTRAS_SCHEMA = f"order_id string, _pay decimal(30,2), _pay_rows bigint, _review {_review_type()}"


def facts(orders: DataFrame, extras: DataFrame) -> DataFrame:
    """Fact rows: order columns with the payment total and the latest review."""
    return orders.join(extras, "order_id", "left").select(
        *ORDER_COLUMNS,
        F.when(F.col("_pay_rows") > 0, F.coalesce(F.col("_pay"), F.lit(0).cast(MONEY)))
        .cast("double").alias("payment_value"),
        F.col("_review.score").alias("review_score"),
        F.col("_review.message").alias("review_comment_message"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in FACT_ORDERS.fields])


def streaming_fact_orders(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Run the order streams to the end of their input and return the fact table."""
    rows_log = os.path.join(out_dir, "order_rows_log")
    extras_log = os.path.join(out_dir, "order_extras_log")
    # The two keyed streams are independent, so they run side by side.
    queries = [
        start_to_log(order_rows_stream(spark, raw_dir), rows_log,
                     os.path.join(out_dir, "_checkpoint_rows")),
        start_to_log(order_extras_stream(spark, raw_dir), extras_log,
                     os.path.join(out_dir, "_checkpoint_extras")),
    ]
    for q in queries:
        q.awaitTermination()
    extras = latest_by_key(spark, extras_log, "order_id", EXTRAS_SCHEMA)
    return facts(latest_orders(spark, rows_log), extras)


def streaming_daily_orders(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Orders, delivered and canceled per purchase date, from the order stream alone."""
    rows_log = os.path.join(out_dir, "order_rows_log")
    run_to_log(order_rows_stream(spark, raw_dir), rows_log, os.path.join(out_dir, "_checkpoint_rows"))
    orders = latest_orders(spark, rows_log)
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.col("order_purchase_timestamp").cast("date").alias("purchase_date"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            F.count("order_delivered_customer_date").cast("long").alias("delivered"),
            F.count_if(F.col("order_status") == "canceled").cast("long").alias("canceled"),
        )
    )


# ---------------------------------------------------------------------------
# Review scoring


def streaming_review_scoring(
    spark: SparkSession, raw_dir: str, lexicon: DataFrame, out_dir: str
) -> DataFrame:
    """Score written reviews with the lexicon as they arrive; append to a Parquet table.

    Exact copies and repeated (review id, order id) pairs are scored once; only written
    reviews are remembered for that. Each micro-batch is scored as a table of its own and
    written to its own folder, which a replay after a restart overwrites.
    """
    from orderlens.functions.expressions import is_written, rating_label

    key = ("review_id", "order_id")
    reviews = read_stream(spark, raw_dir, "order_reviews").where(is_written("review_comment_message"))
    written = reviews.dropDuplicates(list(key)).select(
        *key, "review_score", "review_comment_message",
        rating_label("review_score").alias("rating_sentiment"),
    )
    table = os.path.join(out_dir, "scored_reviews")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        scored = st.lexicon_scores(batch.persist(), lexicon, key_cols=key)
        scored.write.mode("overwrite").parquet(os.path.join(table, f"_batch={batch_id}"))
        batch.unpersist()

    q = (
        written.writeStream.outputMode("append")
        .foreachBatch(score_batch)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(table).drop("_batch")


# ---------------------------------------------------------------------------
# Lead conversion


def lead_state_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per lead id: smallest and largest distinct lead row, and the greatest deal row.

    A lead whose smallest and largest rows differ has conflicting rows. Deals may
    arrive before their lead; their state waits for it.
    """
    leads = read_stream(spark, raw_dir, "marketing_leads")
    deals = read_stream(spark, raw_dir, "closed_deals")
    lead_row = F.struct(
        parse_date("first_contact_date").alias("first_contact_date"),
        "landing_page_id", "origin",
    )
    deal_row = F.struct(
        "seller_id", parse_time("won_date").cast("date").alias("won_date"),
        "business_segment", "lead_type",
    )
    null_lead = F.lit(None).cast("struct<first_contact_date:date,landing_page_id:string,origin:string>")
    null_deal = F.lit(None).cast(
        "struct<seller_id:string,won_date:date,business_segment:string,lead_type:string>"
    )
    events = leads.select("mql_id", lead_row.alias("_lead"), null_deal.alias("_deal")).unionByName(
        deals.select("mql_id", null_lead.alias("_lead"), deal_row.alias("_deal"))
    )
    return events.where(F.col("mql_id").isNotNull()).groupBy("mql_id").agg(
        F.min("_lead").alias("_lo"), F.max("_lead").alias("_hi"), F.max("_deal").alias("_deal")
    )


LEAD_STATE_SCHEMA = (
    "mql_id string, _lo struct<first_contact_date:date,landing_page_id:string,origin:string>, "
    "_hi struct<first_contact_date:date,landing_page_id:string,origin:string>, "
    "_deal struct<seller_id:string,won_date:date,business_segment:string,lead_type:string>"
)


def streaming_lead_conversion(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    log = os.path.join(out_dir, "lead_state_log")
    run_to_log(lead_state_stream(spark, raw_dir), log, os.path.join(out_dir, "_checkpoint"))
    state = latest_by_key(spark, log, "mql_id", LEAD_STATE_SCHEMA)
    funnel = state.where(F.col("_lo").isNotNull() & F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        "mql_id", "_lo.*", "_deal.*"
    ).select(*[F.col(f.name).cast(f.dataType) for f in FACT_MARKETING_FUNNEL.fields])
    return ld.lead_conversion(funnel)


# ---------------------------------------------------------------------------
# The same result as plain SQL over the raw tables, for checking with DuckDB.

def _review_scoring_sql() -> str:
    from orderlens.operators.warehouse import sql_clean

    label = ("CASE WHEN {s} >= 4 THEN 'positive' WHEN {s} = 3 THEN 'neutral' "
             "ELSE 'negative' END")
    return rf"""
WITH r AS (
  SELECT DISTINCT {sql_clean('review_id')} AS review_id, {sql_clean('order_id')} AS order_id,
    review_score, {sql_clean('review_comment_message')} AS review_comment_message
  FROM order_reviews),
w AS (SELECT *, {label.format(s='review_score')} AS rating_sentiment FROM r
      WHERE review_comment_message IS NOT NULL
        AND regexp_matches(review_comment_message, '[^\p{{Zs}}]')),
lex AS (SELECT lower(term) AS term, sum(weight) AS weight FROM sentiment_lexicon GROUP BY 1),
tok AS (SELECT review_id, order_id,
          lower(unnest(regexp_extract_all(review_comment_message, '\p{{L}}+'))) AS t FROM w),
s AS (SELECT tok.review_id, tok.order_id, sum(lex.weight) AS ssum
      FROM tok JOIN lex ON tok.t = lex.term GROUP BY 1, 2),
x AS (SELECT w.*, COALESCE(s.ssum, 0) AS ssum FROM w LEFT JOIN s USING (review_id, order_id))
SELECT review_id, order_id, review_score, review_comment_message, rating_sentiment,
  CAST(least(greatest(3 + ssum, 1), 5) AS INTEGER) AS model_stars,
  least(1.0, abs(ssum) / 3.0) AS model_confidence,
  {label.format(s='least(greatest(3 + ssum, 1), 5)')} AS model_sentiment
FROM x
"""


STREAMING_REVIEW_SCORING_SQL = _review_scoring_sql()
