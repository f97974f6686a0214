"""A review-star classifier trained on the ratings, usable as a scorer.

Text is split into letter tokens and hashed into a fixed-width term-frequency
vector (no vocabulary is gathered on the driver), and a multinomial naive Bayes
model labelled with the review score is fitted in one aggregate pass. Prediction
is a narrow projection, so it scales with the reviews.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import rating_label, tokens
from orderlens.operators.sentiment import batch_model_scores, lexicon_scores, with_model_sentiment

if TYPE_CHECKING:
    from pyspark.ml import PipelineModel

HELD_OUT_SUFFIXES = ("0", "1")


def star_pipeline(num_features: int = 1 << 16, smoothing: float = 1.0):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF

    return Pipeline(stages=[
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=num_features),
        NaiveBayes(
            featuresCol="_features", labelCol="_label", predictionCol="_pred",
            probabilityCol="_prob", rawPredictionCol="_raw", modelType="multinomial",
            smoothing=smoothing,
        ),
    ])


class StarModel(NamedTuple):
    """A fitted pipeline and the stars that its classes, numbered from 0, stand for."""

    pipeline: PipelineModel
    stars: list[int]


def fit_star_model(train: DataFrame, text_col: str = "review_comment_message") -> StarModel | None:
    """Learn stars from the ratings, those outside 1 to 5 counting as the nearest; None without any."""
    stars = F.least(F.greatest(F.col("review_score").cast("int"), F.lit(1)), F.lit(5))
    rows = train.where(F.col("review_score").isNotNull()).select(tokens(text_col).alias("_tokens"), stars.alias("_stars"))
    found = sorted(r["_stars"] for r in rows.select("_stars").distinct().collect())
    if not found:
        return None
    place = F.array_position(F.array(*map(F.lit, found)), F.col("_stars")) - 1
    return StarModel(star_pipeline().fit(rows.withColumn("_label", place.cast("double"))), found)


def predict_stars(model: StarModel | None, reviews: DataFrame, text_col: str = "review_comment_message") -> DataFrame:
    """Add ``model_stars`` and ``model_confidence`` (the winning class probability)."""
    from pyspark.ml.functions import vector_to_array

    if model is None:  # nothing to learn from: no row can be scored
        return reviews.limit(0).select(
            "*", F.lit(1).alias("model_stars"), F.lit(0.0).alias("model_confidence")
        )
    scored = model.pipeline.transform(reviews.withColumn("_tokens", tokens(text_col)))
    prob = vector_to_array(F.col("_prob"))
    stars = F.get(F.array(*map(F.lit, model.stars)), F.col("_pred").cast("int"))
    return scored.select(
        *reviews.columns,
        stars.alias("model_stars"),
        F.array_max(prob).cast("double").alias("model_confidence"),
    )


def is_held_out(order_id: str = "order_id"):
    return F.substring(F.col(order_id), -1, 1).isin(*HELD_OUT_SUFFIXES)


def review_star_classifier(written: DataFrame) -> DataFrame:
    """Train on reviews whose order id ends in neither '0' nor '1'; predict the rest."""
    train = written.where(~is_held_out())
    held = written.where(is_held_out())
    model = fit_star_model(train)
    scored = predict_stars(model, held)
    return scored.select(
        "order_id",
        "review_score",
        F.col("model_stars").alias("predicted_stars"),
        F.col("model_confidence").alias("confidence"),
        rating_label("model_stars").alias("predicted_sentiment"),
    )


def trained_scorer(train: DataFrame, text_col: str = "review_comment_message"):
    """A scorer (``DataFrame -> DataFrame``) backed by models fitted on ``train``.

    No text is scored by a model that has seen its rating: texts fall into two halves by hash, and
    each half is scored by the model of the other. A half without ratings lends its model from all
    of ``train``.
    """
    half = F.pmod(F.xxhash64(text_col), F.lit(2))
    models = [fit_star_model(train.where(half != own), text_col) for own in (0, 1)]
    if None in models:
        rest = fit_star_model(train, text_col)
        models = [model or rest for model in models]

    def score(reviews: DataFrame) -> DataFrame:
        columns = reviews.columns
        for own, model in enumerate(models):
            scores = F.struct("model_stars", "model_confidence").alias(f"_half_{own}")
            reviews = predict_stars(model, reviews, text_col).select(*reviews.columns, scores)
        chosen = F.when(half == 0, F.col("_half_0")).otherwise(F.col("_half_1"))
        return reviews.select(*columns, chosen["model_stars"].alias("model_stars"), chosen["model_confidence"].alias("model_confidence"))

    return score


SENTIMENTS = ("negative", "neutral", "positive")


def _precision_recall(scored: DataFrame, scorer: str) -> DataFrame:
    """Three rows, one per sentiment, also when nothing was scored."""
    rated, predicted = F.col("rating_sentiment"), F.col("model_sentiment")
    counts = scored.agg(*[
        F.struct(
            F.lit(label).alias("label"),
            F.count_if(rated == label).alias("n_rated"),
            F.count_if(predicted == label).alias("n_predicted"),
            F.count_if((rated == label) & (predicted == label)).alias("n_correct"),
        ).alias(label)
        for label in SENTIMENTS
    ])
    correct = F.col("n_correct").cast("double")
    return counts.select(F.inline(F.array(*SENTIMENTS))).select(
        F.lit(scorer).alias("scorer"), "*",
        F.try_divide(correct, F.col("n_predicted").cast("double")).alias("precision"),
        F.try_divide(correct, F.col("n_rated").cast("double")).alias("recall"),
    )


def compare_scorers(
    written: DataFrame, lexicon: DataFrame, models: dict[str, Callable[[], Callable]] | None = None
) -> DataFrame:
    """Precision and recall of review scorers per sentiment, on held-out rated reviews.

    Compares the lexicon, a classifier trained on the other reviews (left out if there are
    none), and the caller's ``models``: for each name a factory as ``batch_model_scores`` takes.
    """
    rated = written.where(F.col("review_score").isNotNull())
    held = rated.where(is_held_out())
    scored = {"lexicon": lexicon_scores(held, lexicon)}
    model = fit_star_model(rated.where(~is_held_out()))
    if model is not None:
        scored["trained"] = with_model_sentiment(predict_stars(model, held))
    for name, make_predict in (models or {}).items():
        scored[name] = batch_model_scores(held, make_predict)
    return reduce(DataFrame.union, [_precision_recall(rows, name) for name, rows in scored.items()])
