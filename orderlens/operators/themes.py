"""Complaint themes whose number comes from the data: dense groups of similar reviews, and outliers.

Reviews with the same words are one text with a count. Two texts can only be similar if they share
one of their rarest words, so texts meet by these words and by their size, never all with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.components import connected_groups
from orderlens.functions.expressions import tokens
from orderlens.operators.topics import negative_reviews
from orderlens.plans.storage import materialize


def word_sets(reviews: DataFrame) -> DataFrame:
    """(text, words, reviews) per distinct set of words; text is the smallest order_id that has it.

    Words stand from the rarest to the most frequent.
    """
    sets = reviews.select("order_id", F.array_sort(F.array_distinct(tokens("review_comment_message"))).alias("words"))
    sets = sets.where(F.size("words") > 0).groupBy("words").agg(F.min("order_id").alias("text"), F.count(F.lit(1)).alias("reviews"))
    sets = materialize(sets)
    words = sets.select("text", "reviews", F.explode("words").alias("word"))
    spread = words.groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    ranked = F.array_sort(F.collect_list(F.struct("texts", "word")))
    return words.join(spread, "word").groupBy("text", "reviews").agg(F.transform(ranked, lambda w: w["word"]).alias("words"))


def similar_texts(sets: DataFrame, least: float) -> DataFrame:
    """(a, b, share) for all pairs a < b whose common words are at least ``least`` of all their words.

    Of a text with n words, two similar ones share a word among its first n - ceil(least n) + 1,
    and the smaller has at least ``least`` times the words of the larger.
    """
    size = F.size("words")
    needed = lambda n: F.ceil(n * least - 1e-9).cast("int")
    firsts = sets.select("text", "words", size.alias("n"), F.explode(F.slice("words", F.lit(1), size - needed(size) + 1)).alias("word"))
    large = firsts.select("word", F.explode(F.sequence(needed(F.col("n")), "n")).alias("n"), F.col("text").alias("x"), F.col("words").alias("xs"))
    small = firsts.select("word", "n", F.col("text").alias("y"), F.col("words").alias("ys"))
    same = (F.size("xs") > F.size("ys")) | (F.col("x") < F.col("y"))
    common = F.size(F.array_intersect("xs", "ys"))
    share = common / (F.size("xs") + F.size("ys") - common)
    pairs = large.join(small, ["word", "n"]).where(same & (F.col("x") != F.col("y")) & (share >= least))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), share.alias("share")).distinct()


def complaint_themes(scored: DataFrame, least: float = 0.7, min_reviews: int = 10, min_share: float = 0.005, more_than: int = 50) -> DataFrame:
    """(order_id, theme) per negative review; -1 for those that fit no theme.

    A review is central if those alike to it, itself included, number at least ``min_reviews`` and
    ``min_share`` of all. Central reviews that chain together are a theme; others join the theme
    of the central review most similar to them, ties to the smallest order_id. Themes count from 0
    by falling size, ties to the theme with the smallest order_id. Empty with ``more_than``
    negative reviews or fewer.
    """
    reviews = materialize(negative_reviews(scored).select("order_id", "review_comment_message"))
    total = reviews.count()
    if total <= more_than:
        return reviews.sparkSession.createDataFrame([], "order_id string, theme int")
    sets = materialize(word_sets(reviews))
    pairs = materialize(similar_texts(sets, least))
    links = pairs.union(pairs.select("b", "a", "share"))
    counts = sets.select("text", "reviews")
    around = links.join(counts.withColumnRenamed("text", "b"), "b").groupBy(F.col("a").alias("text")).agg(F.sum("reviews").alias("around"))
    alike = F.col("reviews") + F.coalesce("around", F.lit(0))
    central = counts.join(around, "text", "left").where(alike >= max(min_reviews, min_share * total)).select(F.col("text").alias("node"))
    central = materialize(central)
    inner = pairs.join(central.select(F.col("node").alias("a")), "a").join(central.select(F.col("node").alias("b")), "b")
    groups = connected_groups(central, inner)
    nearest = (
        links.join(central.select(F.col("node").alias("a")), "a", "left_anti")
        .join(groups, F.col("b") == F.col("node"))
        .groupBy(F.col("a").alias("node"))
        .agg(F.min_by("group", F.struct(-F.col("share"), "b")).alias("group"))
    )
    grouped = groups.union(nearest)
    words = F.array_sort(F.array_distinct(tokens("review_comment_message")))
    named = sets.join(grouped, F.col("text") == F.col("node")).select(F.array_sort("words").alias("words"), "group")
    placed = materialize(reviews.select("order_id", words.alias("words")).join(named, "words", "left").select("order_id", "group"))
    return placed.join(_numbers(placed), "group", "left").select("order_id", F.coalesce("theme", F.lit(-1)).alias("theme"))


def _numbers(placed: DataFrame) -> DataFrame:
    """(group, theme): the groups' numbers. Each has a central review with a least share of all, so they are few."""
    sizes = placed.where(F.col("group").isNotNull()).groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.min("order_id").alias("first"))
    order: list[Column] = [F.desc("n"), F.asc("first")]
    return sizes.select("group", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("theme"))
