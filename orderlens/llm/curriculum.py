"""Mixing sources to target weights that change over the course of training.

Every source has a schedule: its weight at evenly spaced moments from the start of training to
the end, in straight lines between them. The schedule's integral sets how many words the source
gives in all, its inverse when each of its documents is due.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import new_column, store

#: Documents of a source that one task puts in order.
BUCKET = 50_000

Schedule = tuple[float, ...]


def total_weight(schedule: Schedule) -> float:
    """The integral of a schedule over training, which lasts from 0 to 1."""
    return sum((a + b) / 2 for a, b in zip(schedule, schedule[1:], strict=False)) / (len(schedule) - 1)


def due(schedule: Schedule, share: Column) -> Column:
    """The moment at which a source has given `share` (0 to 1) of its words."""
    step, whole, before = 1 / (len(schedule) - 1), total_weight(schedule), 0.0
    moment = F.lit(1.0)
    parts = []
    for i, (a, b) in enumerate(zip(schedule, schedule[1:], strict=False)):
        gain = (a + b) / 2 * step
        if gain > 0:
            rest = F.greatest(share * whole - before, F.lit(0.0))
            root = F.sqrt(F.greatest(F.lit(a * a) + 2 * (b - a) / step * rest, F.lit(0.0)))
            inside = F.coalesce(F.try_divide(2 * rest, a + root), F.lit(0.0))
            parts.append((before + gain, i * step + F.least(inside, F.lit(step))))
            before += gain
    for end, value in reversed(parts):
        moment = F.when(share * whole <= end, value).otherwise(moment)
    return moment


def source_targets(sources: DataFrame, schedules: list[Schedule], total_share: float, most_repeats: float) -> DataFrame:
    """sources (source, source_size) with kind (its schedule's number) and target (its words).

    Sources take the schedules in turn, by code point order with null last. Targets divide
    `total_share` times all words by weight; none exceeds `most_repeats` times its source's words,
    and what is cut goes to the others by weight. Sources that reach their limit are those with
    the smallest ratio of limit to weight, so going through them in that order settles all.
    """
    weights = F.element_at(F.array(*(F.lit(total_weight(s)) for s in schedules)), F.col("kind") + 1)
    ranked = sources.withColumn("kind", ((F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(schedules)).cast("int"))
    ranked = ranked.withColumn("weight", weights).withColumn("limit", most_repeats * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (total_share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    settled = ranked.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(every)["level"]
    target = F.when(common.isNull(), F.col("limit")).otherwise(F.least(F.col("limit"), common * F.col("weight")))
    return settled.withColumn("target", target).select("source", "source_size", "kind", "target")


def word_count(text_col: str) -> Column:
    """Words of a text, which end at ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_plan(
    docs: DataFrame,
    schedules: list[Schedule],
    total_share: float = 1.5,
    most_repeats: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: id, size (its words), source_size, target (both its source's),
    taken (words that the mix takes, repeats counted) and positions (when in training, from 0 to 1,
    each of its copies is due; empty if it is left out).

    A source goes round its documents in an order drawn from their ids until its target is met,
    so no document is taken more than once more often than another. Words end at ASCII white
    space; null texts have none. Repeated rows are taken on their own.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")]
    sizes, _ = store(docs.select(columns), "word-counts")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / BUCKET).alias("buckets"))
    targets = source_targets(totals.select("source", "source_size"), schedules, total_share, most_repeats)
    targets = targets.join(totals.select(F.col("source").alias("s"), "buckets"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit("order")), 11) / F.lit(float(1 << 53))
    placed = (
        sizes.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .withColumn("draw", draw)
        .withColumn("bucket", F.floor(F.col("draw") * F.col("buckets")))
    )
    # Words before each document: those of its source's earlier buckets, and those in its own.
    group = ["source", "bucket"]
    by_bucket = placed.groupBy(group).agg(F.sum("size").alias("words"))
    earlier = by_bucket.select(
        F.col("source").alias("s"), F.col("bucket").alias("b"),
        (F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")).alias("earlier"),
    )
    inside = F.sum("size").over(Window.partitionBy(group).orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (
        placed.withColumn("inside", inside)
        .join(earlier, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("before", F.col("earlier") + F.col("inside"))
    )
    rounds = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.col("target") - rounds * F.col("source_size")
    again = (F.col("before") + F.col("size") / 2 <= rest).cast("long")
    copies = F.when(F.col("size") > 0, rounds + again).otherwise(F.lit(0)).cast("int")

    def position(copy: Column) -> Column:
        share = F.least(F.try_divide(copy * F.col("source_size") + F.col("before"), "target"), F.lit(1.0))
        moment = F.lit(None).cast("double")
        for i, schedule in enumerate(schedules):
            moment = F.when(F.col("kind") == i, due(schedule, share)).otherwise(moment)
        return moment

    most = math.ceil(most_repeats) + 1
    positions = F.slice(F.array(*(position(F.lit(i)) for i in range(most))), F.lit(1), copies)
    return placed.select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * copies).alias("taken"), positions.alias("positions")
    )


def arrange(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mix itself: each document once per copy that the plan takes, sorted by position.

    Rows that share an id are one document. Documents without words or an id are left out.
    """
    key, position = new_column(docs, "key"), new_column(docs, "position")
    copies = plan.dropDuplicates([id_col]).select(F.col(id_col).alias(key), F.explode("positions").alias(position))
    return (
        docs.dropDuplicates([id_col])
        .join(copies, docs[id_col] == copies[key])
        .repartitionByRange(position, key)
        .sortWithinPartitions(position, key)
        .select(docs.columns)
    )
