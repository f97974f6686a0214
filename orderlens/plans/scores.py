"""Scores of texts, stored so that a model reads every text only once.

A store belongs to one model in one version. It grows by one part for each run that meets new
texts; parts never share a text. Texts are found by their hash and compared in full.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.results import Results

SCORES = "hash long, text string, model_stars int, model_confidence double"

Scorer = Callable[[DataFrame], DataFrame]


def _without_known(texts: DataFrame, known: DataFrame) -> DataFrame:
    return texts.join(known, ["hash", "text"], "left_anti")


def stored_scorer(results: Results, model: str, scorer: Scorer, text_col: str = "review_comment_message") -> Scorer:
    """A scorer that asks ``scorer`` only for texts that no earlier run has scored.

    ``model`` names the model and its version; a new name starts a new store. ``scorer`` gets one
    row per text, with the column ``text_col`` and no other to rely on. Rows without a text get no
    scores. Runs may add to one store at the same time.
    """
    name = f"text_scores_{hashlib.sha256(model.encode()).hexdigest()[:16]}"
    spark = results.spark

    def read(parts: list[str]) -> DataFrame:
        paths = [f"{results.root}/{name}/{part}" for part in parts]
        return spark.read.schema(SCORES).parquet(*paths) if paths else spark.createDataFrame([], SCORES)

    def add(texts: DataFrame) -> list[str]:
        """Score and store the unknown texts; returns the parts of the whole store."""
        found = None  # a part that this run has scored and not yet added
        while True:
            number, made = results.newest(name)
            parts = made.get("parts", [])
            new = _without_known(texts if found is None else read([found]), read(parts))
            if found is None:
                new = scorer(new.withColumnRenamed("text", text_col)).withColumnRenamed(text_col, "text")
            part = uuid.uuid4().hex
            values = "hash", "text", "int(model_stars) AS model_stars", "double(model_confidence) AS model_confidence"
            new.selectExpr(*values).write.parquet(f"{results.root}/{name}/{part}")
            if read([part]).isEmpty():
                return parts
            try:
                results.follow(name, number, {"model": model, "parts": [*parts, part]})
                return [*parts, part]
            except RuntimeError:  # another run was first and may have scored some of these texts
                found = part

    def score(reviews: DataFrame) -> DataFrame:
        texts = reviews.select(F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
        scores = read(add(texts.withColumn("hash", F.xxhash64("text")))).alias("scores")
        rows = reviews.alias("rows")
        same = (F.xxhash64(F.col(f"rows.{text_col}")) == F.col("scores.hash")) & (F.col(f"rows.{text_col}") == F.col("scores.text"))
        return rows.join(scores, same, "left").select("rows.*", "scores.model_stars", "scores.model_confidence")

    return score
