"""Review-text operators: written reviews, rating labels, scorers and their summaries.

A *scorer* is any function ``DataFrame -> DataFrame`` that adds ``model_stars``
(int 1..5) and ``model_confidence`` (double in [0, 1]) to the written reviews. Three
are provided: the lexicon scorer (``lexicon_scores``), a batch scorer around a
caller's model (``batch_model_scores``), and a classifier trained on the ratings
(``orderlens.operators.classifier``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.expressions import (
    clamp,
    is_written,
    month_start,
    rating_label,
    tokens,
)
from orderlens.operators.warehouse import FACT_ORDERS_SQL

WRITTEN_COLUMNS = (
    "order_id", "customer_id", "review_score", "review_comment_message", "rating_sentiment",
)
SCORED_COLUMNS = WRITTEN_COLUMNS + ("model_stars", "model_confidence", "model_sentiment")


def written_reviews(fact: DataFrame) -> DataFrame:
    """Orders whose review message holds a character that is not a Unicode space.

    The message is returned untrimmed; the label comes from the star rating.
    """
    return fact.where(is_written("review_comment_message")).select(
        "order_id",
        "customer_id",
        "review_score",
        "review_comment_message",
        rating_label("review_score").alias("rating_sentiment"),
    )


def with_model_sentiment(scored: DataFrame) -> DataFrame:
    return scored.withColumn("model_sentiment", rating_label("model_stars"))


def lexicon_weights(lexicon: DataFrame) -> DataFrame:
    """Lexicon as (term lower-cased, summed weight)."""
    return lexicon.groupBy(F.lower("term").alias("term")).agg(
        F.sum("weight").cast("long").alias("weight")
    )


def _stars_and_confidence(score_sum):
    return (
        clamp(F.lit(3) + score_sum, 1, 5).cast("int").alias("model_stars"),
        F.least(F.lit(1.0), F.abs(score_sum).cast("double") / F.lit(3.0)).alias(
            "model_confidence"
        ),
    )


def lexicon_scores(
    reviews: DataFrame,
    lexicon: DataFrame,
    text_col: str = "review_comment_message",
    key_cols: tuple[str, ...] = ("order_id",),
) -> DataFrame:
    """Sum the lexicon weights of a message's tokens and map the sum to stars.

    Stars are ``3 + sum`` clamped to 1..5 and the confidence is ``min(1, |sum| / 3)``.
    Tokens are joined with the lexicon on the term, whatever its size, and summed per
    ``key_cols``, which must identify a row of ``reviews``.
    """
    sums = (
        reviews.select(*key_cols, F.explode(tokens(text_col)).alias("term"))
        .join(lexicon_weights(lexicon), "term")
        .groupBy(*key_cols)
        .agg(F.sum("weight").alias("_sum"))
    )
    out = reviews.join(sums, list(key_cols), "left").withColumn(
        "_sum", F.coalesce(F.col("_sum"), F.lit(0).cast("long"))
    )
    stars, confidence = _stars_and_confidence(F.col("_sum"))
    return out.select(*reviews.columns, stars, confidence).transform(with_model_sentiment)


def lexicon_sentiment(written: DataFrame, lexicon: DataFrame) -> DataFrame:
    return lexicon_scores(written, lexicon).select(*SCORED_COLUMNS)


def batch_model_scores(
    reviews: DataFrame,
    make_predict: Callable[[], Callable],
    batch_size: int = 64,
    text_col: str = "review_comment_message",
) -> DataFrame:
    """Score messages with a caller's model in Arrow batches on the executors.

    ``make_predict()`` runs once per Python worker and returns ``predict(texts)``, where
    ``texts`` is a NumPy array of strings and the result is a pair of arrays
    ``(labels, confidence)``. A label starts with its stars: 4 and ``4 stars`` are 4. Typical models are ONNX sentiment classifiers loaded with
    ``onnxruntime`` and a ``tokenizers`` tokenizer, truncating long texts.
    """
    from pyspark.ml.functions import predict_batch_udf

    def loader():
        predict = make_predict()

        def run(texts):
            import numpy as np

            labels, conf = predict(texts)
            return {
                "model_stars": np.array([int(str(label)[0]) for label in labels], dtype="int32"),
                "model_confidence": np.asarray(conf, dtype="float64"),
            }

        return run

    udf = predict_batch_udf(
        loader,
        return_type=T.StructType([
            T.StructField("model_stars", T.IntegerType()),
            T.StructField("model_confidence", T.DoubleType()),
        ]),
        batch_size=batch_size,
        input_tensor_shapes=None,
    )
    scored = reviews.withColumn("_s", udf(F.col(text_col).cast("string")))
    return scored.select(
        *reviews.columns,
        F.col("_s.model_stars").alias("model_stars"),
        F.col("_s.model_confidence").alias("model_confidence"),
    ).transform(with_model_sentiment)


def reviews_with_sentiment(written: DataFrame, scorer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply any scorer to the written reviews and label its stars."""
    scored = scorer(written)
    if "model_sentiment" not in scored.columns:
        scored = with_model_sentiment(scored)
    return scored.select(*SCORED_COLUMNS)


def sentiment_agreement(scored: DataFrame) -> DataFrame:
    """Rows scored and the share whose model label equals the rating label."""
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("n_reviews"),
        F.try_divide(
            F.count_if(F.col("rating_sentiment") == F.col("model_sentiment")).cast("double"),
            F.count(F.lit(1)).cast("double"),
        ).alias("agreement"),
    )


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Rows per model label and their share of all scored rows.

    The total is a one-row aggregate joined back by broadcast (one row is a fixed size).
    """
    counts = scored.groupBy("model_sentiment").agg(F.count(F.lit(1)).alias("n_reviews"))
    total = scored.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "model_sentiment",
        F.col("n_reviews").cast("long"),
        (F.col("n_reviews") / F.col("_total")).cast("double").alias("share"),
    )


def monthly_review_sentiment(scored: DataFrame, fact: DataFrame) -> DataFrame:
    """Per purchase month: written reviews, mean score and negative shares."""
    months = fact.select(
        "order_id", month_start("order_purchase_timestamp").alias("purchase_month")
    )
    rows = scored.join(months, "order_id", "left")
    n = F.count(F.lit(1))
    return rows.groupBy("purchase_month").agg(
        n.cast("long").alias("written_reviews"),
        F.avg("review_score").cast("double").alias("mean_score"),
        (F.count_if(F.col("rating_sentiment") == "negative") / n).cast("double").alias(
            "rating_negative_share"
        ),
        (F.count_if(F.col("model_sentiment") == "negative") / n).cast("double").alias(
            "model_negative_share"
        ),
    )


def review_answer_hours(reviews: DataFrame) -> DataFrame:
    """Per review score: distinct reviews, answered ones, and mean and exact median
    hours from review creation to the seller's answer.

    ``reviews`` are raw review rows after the missing-token rule; exact repeated rows
    count once, and a review is answered when both times parse.
    """
    from orderlens.functions.expressions import elapsed_seconds, parse_time
    from orderlens.operators.funnel import exact_median

    rows = reviews.distinct().select(
        "review_score",
        elapsed_seconds(
            parse_time("review_creation_date"), parse_time("review_answer_timestamp")
        ).alias("seconds"),
    )
    stats = rows.groupBy("review_score").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.count("seconds").cast("long").alias("answered"),
        F.avg(F.col("seconds") / F.lit(3600.0)).cast("double").alias("mean_hours_to_answer"),
    )
    medians = exact_median(rows.where(F.col("seconds").isNotNull()), "review_score", "seconds")
    return stats.join(medians, stats["review_score"].eqNullSafe(medians["review_score"]), "left") \
        .select(
            stats["review_score"], "reviews", "answered", "mean_hours_to_answer",
            (F.col("median") / F.lit(3600.0)).cast("double").alias("median_hours_to_answer"),
        )


# ---------------------------------------------------------------------------
# The same results as plain SQL over the raw tables, for checking with DuckDB.

_LABEL = ("CASE WHEN {s} >= 4 THEN 'positive' WHEN {s} = 3 THEN 'neutral' "
          "ELSE 'negative' END")

WRITTEN_REVIEWS_SQL = rf"""
WITH fact_orders AS ({FACT_ORDERS_SQL})
SELECT order_id, customer_id, review_score, review_comment_message,
  {_LABEL.format(s='review_score')} AS rating_sentiment
FROM fact_orders
WHERE review_comment_message IS NOT NULL AND regexp_matches(review_comment_message, '[^\p{{Zs}}]')
"""

LEXICON_SENTIMENT_SQL = rf"""
WITH w AS ({WRITTEN_REVIEWS_SQL}),
lex AS (SELECT lower(term) AS term, sum(weight) AS weight FROM sentiment_lexicon GROUP BY 1),
tok AS (SELECT order_id, lower(unnest(regexp_extract_all(review_comment_message, '\p{{L}}+'))) AS t
        FROM w),
s AS (SELECT tok.order_id, sum(lex.weight) AS ssum FROM tok JOIN lex ON tok.t = lex.term
      GROUP BY 1),
x AS (SELECT w.*, COALESCE(s.ssum, 0) AS ssum FROM w LEFT JOIN s USING (order_id))
SELECT order_id, customer_id, review_score, review_comment_message, rating_sentiment,
  CAST(least(greatest(3 + ssum, 1), 5) AS INTEGER) AS model_stars,
  least(1.0, abs(ssum) / 3.0) AS model_confidence,
  {_LABEL.format(s='least(greatest(3 + ssum, 1), 5)')} AS model_sentiment
FROM x
"""

SENTIMENT_AGREEMENT_SQL = f"""
WITH s AS ({LEXICON_SENTIMENT_SQL})
SELECT count(*) AS n_reviews,
  CASE WHEN count(*) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE rating_sentiment = model_sentiment)) / count(*) END AS agreement
FROM s
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
WITH s AS ({LEXICON_SENTIMENT_SQL})
SELECT model_sentiment, count(*) AS n_reviews, count(*) / (SELECT count(*) FROM s) AS share
FROM s GROUP BY 1
"""

MONTHLY_REVIEW_SENTIMENT_SQL = f"""
WITH fact_orders AS ({FACT_ORDERS_SQL}), s AS ({LEXICON_SENTIMENT_SQL})
SELECT CAST(date_trunc('month', f.order_purchase_timestamp) AS DATE) AS purchase_month,
  count(*) AS written_reviews, avg(s.review_score) AS mean_score,
  (count(*) FILTER (WHERE s.rating_sentiment = 'negative')) / count(*) AS rating_negative_share,
  (count(*) FILTER (WHERE s.model_sentiment = 'negative')) / count(*) AS model_negative_share
FROM s LEFT JOIN fact_orders f USING (order_id) GROUP BY 1
"""


def _review_answer_hours_sql() -> str:
    from orderlens.operators.warehouse import sql_clean, sql_time

    cols = ("review_id", "order_id", "review_comment_title", "review_comment_message",
            "review_creation_date", "review_answer_timestamp")
    distinct = ", ".join([f"{sql_clean(c)} AS {c}" for c in cols] + ["review_score"])
    return f"""
WITH r AS (SELECT DISTINCT {distinct} FROM order_reviews),
x AS (SELECT review_score, date_diff('second', {sql_time('review_creation_date')},
                                     {sql_time('review_answer_timestamp')}) AS secs FROM r)
SELECT review_score, count(*) AS reviews, count(secs) AS answered,
  avg(secs / 3600.0) AS mean_hours_to_answer, median(secs) / 3600.0 AS median_hours_to_answer
FROM x GROUP BY 1
"""


REVIEW_ANSWER_HOURS_SQL = _review_answer_hours_sql()
