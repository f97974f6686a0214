"""Keep ``fact_orders`` current by merging order exports batch by batch.

The order export is a change feed: the later of two different rows of an order
wins, and an exact copy of a row already received counts at its first arrival.
Each row carries its arrival position (file time, file path, row); the stored state holds every
distinct order row with its first arrival, so applying the same batch twice, or the rows in other
batch sizes, gives the same state; the facts take, per order, the row that arrived last.

State and facts lie in buckets by a hash of the order id. A batch adds a layer of its new rows to
the buckets that it touches, and only the facts of those buckets are written anew, with those of
buckets whose payments or reviews have changed. One small record names the folders that count. It
is written last, so a job that stops half-way leaves the earlier facts in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.expressions import parse_time
from orderlens.operators import warehouse as wh
from orderlens.plans.results import Results
from orderlens.sources.schemas import FACT_ORDERS

#: Layers a bucket may have before they are merged into one.
MAX_LAYERS = 8

ORDER_COLUMNS = list(wh.ORDER_COLUMNS)


def arrival():
    """A row's place in the feed: the time and path of its file, then its place in the file."""
    return F.struct(
        F.col("_metadata.file_modification_time").alias("time"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def parsed_orders(feed: DataFrame) -> DataFrame:
    """Order rows with parsed milestones and their ``_arrival``."""
    return feed.select(
        "order_id", "customer_id", "order_status", *[parse_time(c).alias(c) for c in wh.MILESTONES], "_arrival"
    )


def merge_orders(state: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """State after a batch: every distinct order row with its first arrival.

    Keeping each distinct row (not only the latest) is what makes the result
    independent of batching: a copy of an older row re-sent later still counts at
    its first arrival. Orders have few distinct rows, so the state stays close to
    the number of orders.
    """
    rows = batch_rows if state is None else state.unionByName(batch_rows)
    return rows.groupBy(*ORDER_COLUMNS).agg(F.min("_arrival").alias("_arrival"))


def new_rows(state: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """The batch's rows that would change the state: unknown ones, and those that arrived before their known copy."""
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ORDER_COLUMNS]
    earlier = F.col("known._arrival") <= F.col("new._arrival")
    return batch_rows.alias("new").join(state.alias("known"), [*same, earlier], "left_anti")


def latest_orders(state: DataFrame) -> DataFrame:
    """Per order, the distinct row that arrived last."""
    row = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    latest = state.groupBy("order_id").agg(F.max_by(row, F.col("_arrival")).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in ORDER_COLUMNS])


def fact_from_state(state: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    totals = wh.order_payment_totals(payments).select("order_id", "payment_value")
    latest = wh.latest_review_values(reviews)
    return (
        state.join(totals, "order_id", "left")
        .join(latest, "order_id", "left")
        .select(*[F.col(f.name).cast(f.dataType) for f in FACT_ORDERS.fields])
    )


def _bucket(count: int):
    """An order's bucket. Shuffles use the same hash, so their tasks write few buckets each."""
    return F.pmod(F.hash("order_id"), F.lit(count)).alias("_bucket")


def _in_buckets(rows: DataFrame, count: int, wanted: set[int]) -> DataFrame:
    return rows if len(wanted) == count else rows.where(_bucket(count).isin(*wanted))


def _contents(rows: DataFrame, count: int) -> dict[int, str]:
    """A digest of each bucket's rows in any order, from one pass without moving rows."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
    per = rows.groupBy(_bucket(count)).agg(F.concat_ws(" ", F.count("*"), digest).alias("digest"))
    return {r["_bucket"]: r["digest"] for r in per.collect()}


class OrderBuckets:
    """The stored order state and facts below one folder.

    ``buckets`` counts for a new store only; by default it is the session's number of shuffle
    partitions. Jobs may read while one merges; of two that merge at once, one fails and can be
    run again.
    """

    def __init__(self, spark: SparkSession, out: str, buckets: int | None = None):
        self.spark, self.out = spark, out.rstrip("/")
        self.results = Results(spark, out)
        self.number, made = self.results.newest("fact_orders")
        self.count = made.get("buckets") or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.layers: dict[int, list[str]] = {int(b): parts for b, parts in made.get("layers", {}).items()}
        self.fact_parts: dict[int, str] = {int(b): part for b, part in made.get("facts", {}).items()}
        self.inputs: dict[int, str] = {int(b): digest for b, digest in made.get("inputs", {}).items()}

    def _read(self, parts: list[tuple[int, str]], schema) -> DataFrame:
        paths = [f"{self.out}/parts/{part}/_bucket={bucket}" for bucket, part in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame) -> tuple[str, set[int]]:
        """Write rows by bucket; returns the name of the part and the buckets that it has."""
        part = uuid.uuid4().hex
        path = f"{self.out}/parts/{part}"
        rows.withColumn("_bucket", _bucket(self.count)).write.partitionBy("_bucket").parquet(path)
        schema = rows.select("order_id", F.lit(0).alias("_bucket")).schema
        return part, {r["_bucket"] for r in self.spark.read.schema(schema).parquet(path).select("_bucket").distinct().collect()}

    def state(self, buckets: set[int], schema) -> DataFrame:
        """The order rows received for some buckets."""
        return self._read([(b, part) for b in sorted(buckets) for part in self.layers.get(b, [])], schema)

    def facts(self) -> DataFrame:
        return self._read(sorted(self.fact_parts.items()), FACT_ORDERS)

    def merge(self, feed: DataFrame, payments: DataFrame, reviews: DataFrame) -> set[int]:
        """Merge order rows; returns the buckets whose facts were written anew."""
        batch = merge_orders(None, parsed_orders(feed))
        if self.layers:
            touched = {r["_bucket"] for r in feed.select(_bucket(self.count)).distinct().collect()}
            batch = new_rows(self.state(touched, batch.schema), batch)
        part, changed = self._write(batch)
        for bucket in changed:
            self.layers.setdefault(bucket, []).append(part)

        reviews = reviews.select("order_id", "review_id", "review_creation_date", "review_score", "review_comment_message")
        paid, reviewed = _contents(payments, self.count), _contents(reviews, self.count)
        inputs = {b: f"{paid.get(b)} {reviewed.get(b)}" for b in self.layers}
        stale = changed | {b for b in self.layers if inputs[b] != self.inputs.get(b)}
        if not stale:
            return stale
        full = {b for b in changed if len(self.layers[b]) > MAX_LAYERS}
        if full:
            merged, _ = self._write(merge_orders(None, self.state(full, batch.schema)))
            self.layers.update({b: [merged] for b in full})
        facts = fact_from_state(
            latest_orders(self.state(stale, batch.schema)),
            _in_buckets(payments, self.count, stale), _in_buckets(reviews, self.count, stale),
        )
        part, _ = self._write(facts)
        self.fact_parts.update({b: part for b in stale})
        self.inputs = inputs
        made = {"buckets": self.count, "layers": self.layers, "facts": self.fact_parts, "inputs": inputs}
        self.results.follow("fact_orders", self.number, made)
        self.number += 1
        return stale


def update_facts(
    spark: SparkSession, feed: DataFrame, payments: DataFrame, reviews: DataFrame, out: str, buckets: int | None = None
) -> DataFrame:
    """Merge the feed's rows into the orders stored under ``out``; returns the facts of all orders.

    ``payments`` and ``reviews`` are whole tables, ``feed`` any part of the order exports.
    """
    store = OrderBuckets(spark, out, buckets)
    store.merge(feed, payments, reviews)
    return store.facts()
