"""Complaint topics in negative reviews: clustering, term ranking, summaries.

Messages become token-count vectors weighted by inverse document frequency and
scaled to unit length; k-means from a seeded start groups them. Topics are then
renumbered by size, and each is described by class-based TF-IDF terms: a term's
count in the topic times ``ln(1 + A / f)``, where ``f`` is its count in all negative
messages and ``A`` the mean number of token occurrences per topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.expressions import tokens
from orderlens.functions.sparse_kmeans import fit_centers, with_cluster

# Terms are counted in this many hashed slots, so no vocabulary is gathered or cut.
TERM_SLOTS = 1 << 16
REVIEWS_PER_TASK = 50_000

TOPIC_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("topic", T.IntegerType()),
])


def negative_reviews(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("model_sentiment") == "negative")


def negative_review_topics(
    scored: DataFrame,
    k: int = 6,
    seed: int = 42,
    min_reviews: int = 51,
) -> DataFrame:
    """Assign each negative review a topic in 0..k-1, or -1 when it has no token.

    With fewer than ``min_reviews`` negative reviews the result is empty. Topics are
    numbered by descending size, ties to the topic holding the smallest order id.
    Identical token counts give identical vectors and therefore the same topic.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, HashingTF, Normalizer

    from orderlens.plans.storage import materialize

    spark = scored.sparkSession
    neg = negative_reviews(scored).select(
        "order_id", tokens("review_comment_message").alias("tokens")
    )
    # The negative reviews are cut from their lineage once; the size gate and every
    # model fit below then read that copy instead of recomputing the scoring plan.
    neg = materialize(neg)
    if neg.limit(min_reviews).count() < min_reviews:
        return spark.createDataFrame([], TOPIC_SCHEMA)
    try:
        with_tokens = neg.where(F.size("tokens") > 0)
        empty = neg.where(F.size("tokens") == 0).select("order_id", F.lit(-1).alias("topic"))
        if with_tokens.limit(1).count() == 0:
            return empty.select("order_id", F.col("topic").cast("int").alias("topic"))
        tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TERM_SLOTS).transform(with_tokens)
        idf = IDF(inputCol="tf", outputCol="tfidf").fit(tf)
        vectors = Normalizer(inputCol="tfidf", outputCol="features", p=2.0).transform(
            idf.transform(tf)
        )
        # The start is drawn and the means are summed by partition and row, so both must not
        # depend on the session's settings.
        parts = 1 + with_tokens.count() // REVIEWS_PER_TASK
        vectors = materialize(
            vectors.select("order_id", "features").repartition(parts, "order_id").sortWithinPartitions("order_id")
        )
        # Spark ML only draws the start: each of its passes would send whole centers to the driver.
        start = KMeans(k=k, seed=seed, maxIter=0, featuresCol="features").fit(vectors)
        centers = fit_centers(vectors, "features", start.clusterCenters())
        clustered = with_cluster(vectors, "order_id", "features", centers)
        sizes = clustered.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), F.min("order_id").alias("first_id")
        )
        # At most k rows: the renumbering window runs on the k cluster summaries only.
        order = Window.orderBy(F.desc("n"), F.asc("first_id"))
        renumber = sizes.select(
            "cluster", (F.row_number().over(order) - 1).cast("int").alias("topic")
        )
        assigned = clustered.join(F.broadcast(renumber), "cluster").select("order_id", "topic")
        return assigned.unionByName(empty).select(
            "order_id", F.col("topic").cast("int").alias("topic")
        )
    finally:
        neg.unpersist()


def topic_terms(assigned: DataFrame, messages: DataFrame, n_terms: int = 10) -> DataFrame:
    """Top ``n_terms`` class-based TF-IDF terms per topic, ties to the smaller term."""
    occ = assigned.join(messages.select("order_id", "review_comment_message"), "order_id").select(
        "topic", F.explode(tokens("review_comment_message")).alias("term")
    )
    tf = occ.groupBy("topic", "term").agg(F.count(F.lit(1)).alias("tf"))
    f = tf.groupBy("term").agg(F.sum("tf").alias("f"))
    n_topics = assigned.agg(F.count_distinct("topic").alias("_k"))
    total = tf.agg(F.sum("tf").alias("_all"))
    scale = total.crossJoin(n_topics).select((F.col("_all") / F.col("_k")).alias("_a"))
    weighted = tf.join(f, "term").crossJoin(F.broadcast(scale)).select(
        "topic", "term", (F.col("tf") * F.log(F.lit(1.0) + F.col("_a") / F.col("f"))).alias("w")
    )
    # Row numbers per topic keep the best n_terms; Spark limits each topic's rows
    # within every task before the shuffle, so a large topic is cut down map-side.
    rank = Window.partitionBy("topic").orderBy(F.desc("w"), F.asc("term"))
    top = weighted.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= n_terms)
    return top.groupBy("topic").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_r", "term"))), lambda s: s["term"]
        ).alias("terms")
    )


def topic_summary(assigned: DataFrame, messages: DataFrame, n_terms: int = 10,
                  n_samples: int = 3) -> DataFrame:
    """Per topic (-1 included): size, name, top terms and up to three sample texts."""
    sizes = assigned.groupBy("topic").agg(F.count(F.lit(1)).cast("long").alias("n_reviews"))
    terms = topic_terms(assigned, messages, n_terms)
    texts = assigned.join(messages.select("order_id", "review_comment_message"), "order_id")
    first = Window.partitionBy("topic").orderBy("order_id")
    samples = (
        texts.withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= n_samples)
        .groupBy("topic")
        .agg(F.transform(
            F.array_sort(F.collect_list(F.struct("_r", "review_comment_message"))),
            lambda s: s["review_comment_message"],
        ).alias("sample_texts"))
    )
    out = sizes.join(terms, "topic", "left").join(samples, "topic", "left")
    terms_col = F.coalesce(F.col("terms"), F.array().cast("array<string>"))
    name = F.concat(
        F.col("topic").cast("string"), F.lit("_"), F.array_join(F.slice(terms_col, 1, 4), "_")
    )
    return out.select(
        F.col("topic").cast("int"),
        "n_reviews",
        name.alias("name"),
        terms_col.alias("terms"),
        F.coalesce(F.col("sample_texts"), F.array().cast("array<string>")).alias("sample_texts"),
    )


def top_complaint_themes(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest topics, outliers (-1) left out, ranked from 1."""
    top = summary.where(F.col("topic") != -1).orderBy(F.desc("n_reviews"), F.asc("topic")).limit(n)
    rank = Window.orderBy(F.desc("n_reviews"), F.asc("topic"))
    return top.select(
        F.row_number().over(rank).cast("int").alias("rank"), "topic", "n_reviews", "name", "terms"
    )


def frequent_terms(messages: DataFrame, support: float = 0.005) -> DataFrame:
    """Terms holding at least ``support`` of all token occurrences, with their counts.

    Tokens are counted per term before the shuffle, and the total is the sum of these
    counts, so the messages are read once.
    """
    counts = (
        messages.select(F.explode(tokens("review_comment_message")).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("count_approx"))
    )
    total = counts.agg(F.sum("count_approx").alias("_total"))
    share = F.col("count_approx") / F.col("_total")
    return counts.crossJoin(F.broadcast(total)).where(share >= support).select(
        "term", "count_approx", share.alias("share")
    )
