"""Scores of texts: stored ones are not computed again, and trained ones come from other texts."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators import classifier as clf
from orderlens.plans.results import Results
from orderlens.plans.scores import stored_scorer

REVIEWS = "order_id string, review_comment_message string, review_score int"


@pytest.fixture
def asked(spark):
    """A made-up scorer, stars by length, that notes the texts it is asked for."""
    texts = []

    def scorer(rows):
        texts.append(sorted(r.review_comment_message for r in rows.collect()))
        return rows.withColumn("model_stars", F.least(F.length("review_comment_message"), F.lit(5))).withColumn("model_confidence", F.lit(0.5))

    scorer.texts = texts
    return scorer


def scored(df):
    return sorted(((r.order_id, r.model_stars) for r in df.collect()), key=str)


def test_a_text_is_scored_once(spark, tmp_path, asked):
    """Made-up reviews with a repeated text and a missing one."""
    results = Results(spark, str(tmp_path))
    first = spark.createDataFrame([("a", "bom", 5), ("b", "bom", 4), ("c", "ok", 3), ("d", None, 1)], REVIEWS)
    more = first.union(spark.createDataFrame([("e", "pessimo", 1), ("f", "ok", 2)], REVIEWS))
    score = lambda reviews, model: scored(stored_scorer(results, model, asked)(reviews))
    expected = [("a", 3), ("b", 3), ("c", 2), ("d", None)]
    assert score(first, "stars 1") == expected
    assert score(first, "stars 1") == expected
    assert score(more, "stars 1") == [*expected, ("e", 5), ("f", 2)]
    assert asked.texts == [["bom", "ok"], [], ["pessimo"]]
    score(first, "stars 2")
    assert asked.texts[-1] == ["bom", "ok"]


def test_two_runs_that_score_at_once(spark, tmp_path, asked):
    """The second run finishes while the first still scores; both add, and no row doubles."""
    results = Results(spark, str(tmp_path))
    reviews = spark.createDataFrame([("a", "bom", 5), ("b", "ok", 3)], REVIEWS)

    def slow(rows):
        stored_scorer(results, "stars", asked)(reviews.where("order_id = 'a'")).count()
        return asked(rows)

    assert scored(stored_scorer(results, "stars", slow)(reviews)) == [("a", 3), ("b", 2)]
    assert scored(stored_scorer(results, "stars", asked)(reviews)) == [("a", 3), ("b", 2)]
    assert asked.texts == [["bom"], ["bom", "ok"], []]


def test_no_text_is_scored_by_a_model_that_saw_it(spark):
    """Made-up reviews, each text with a word of its own: a text's rating says nothing about the other half."""
    rows = [(f"o{i}", f"palavra{chr(97 + i % 26)}{chr(97 + i // 26)}", 1 + 4 * (i % 2)) for i in range(200)]
    reviews = spark.createDataFrame(rows, REVIEWS)
    right = clf.trained_scorer(reviews)(reviews).where("model_stars = review_score").count()
    assert 60 < right < 140
    seen = clf.predict_stars(clf.fit_star_model(reviews), reviews).where("model_stars = review_score").count()
    assert seen > 180


def test_scoring_with_ratings_in_one_half_or_none(spark):
    one = spark.createDataFrame([("a", "bom", 5), ("b", "bom", 5)], REVIEWS)
    assert scored(clf.trained_scorer(one)(one)) == [("a", 5), ("b", 5)]
    none = one.withColumn("review_score", F.lit(None).cast("int"))
    assert scored(clf.trained_scorer(none)(none)) == []
