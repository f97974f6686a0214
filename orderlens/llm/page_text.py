"""Main text of web pages: boosted trees judge every block, and a decoder makes the judgements agree."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.page_examples import MARK, example_pages
from orderlens.llm.page_tree import PageTree, figures

#: Log-odds that it costs to divide a block between article and rest.
DIVISION = 1.0
_SPLIT = re.compile(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")

Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def labelled_blocks(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Figures of all blocks with text in example pages, and whether most of it is the article's."""
    rows, labels = [], []
    for html in pages:
        page = PageTree(html)
        size, good = np.zeros(len(page.parent) + 1), np.zeros(len(page.parent) + 1)
        for block, text in page.runs:
            size[block + 1] += len(text)
            good[block + 1] += len(text) * (MARK in text)
        page.runs = [(block, text.replace(MARK, "")) for block, text in page.runs]
        size, good = np.cumsum(size), np.cumsum(good)
        at, end = np.arange(len(page.parent)), np.array(page.end)
        chars = size[end] - size[at]
        rows.append(figures(page)[chars > 0])
        labels.append((2 * (good[end] - good[at]) > chars)[chars > 0])
    return np.concatenate(rows), np.concatenate(labels)


def train_blocks(spark: SparkSession, pages: int = 400, trees: int = 12, depth: int = 5, seed: int = 7) -> list[tuple[float, Tree]]:
    """Gradient-boosted trees for the blocks of `pages` example pages: (weight, tree) each."""
    rows, labels = labelled_blocks(example_pages(pages, seed))
    table = pa.table({"label": labels.astype(np.float64), "values": list(rows)})
    data = spark.createDataFrame(table).select("label", array_to_vector("values").alias("features")).coalesce(2).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(data)
    data.unpersist()
    return [(w, _nodes(t.toDebugString)) for w, t in zip(model.treeWeights, model.trees, strict=True)]


def _nodes(described: str) -> Tree:
    """A tree as arrays: figure to compare (-1 in leaves), threshold, right child, value; the left child comes next."""
    feature, threshold, right, value, open_ = [], [], [], [], []
    for line in map(str.strip, described.splitlines()):
        if split := _SPLIT.match(line):
            if line.startswith("Else"):
                right[open_.pop()] = len(feature)
                continue
            open_.append(len(feature))
            feature.append(int(split[1]))
            threshold.append(float(split[3]))
        elif line.startswith("Predict:"):
            feature.append(-1)
            threshold.append(0.0)
        else:
            continue
        right.append(0)
        value.append(float(line.split()[1]) if line.startswith("Predict:") else 0.0)
    return np.array(feature), np.array(threshold), np.array(right), np.array(value)


def log_odds(model: list[tuple[float, Tree]], rows: np.ndarray) -> np.ndarray:
    """The model's log-odds that each row's block belongs to the article."""
    margin, every = np.zeros(len(rows)), np.arange(len(rows))
    for weight, (feature, threshold, right, value) in model:
        node = np.zeros(len(rows), np.int64)
        while (inner := feature[node] >= 0).any():
            below = rows[every, np.maximum(feature[node], 0)] <= threshold[node]
            node = np.where(inner, np.where(below, node + 1, right[node]), node)
        margin += weight * value[node]
    return 2 * margin


def decode(page: PageTree, odds: list[float]) -> list[bool]:
    """Which blocks give their own text, so that no choice contradicts one above or below it.

    A block is taken with all that lies in it, or left with all that lies in it, or divided. The
    best combination under the model's probabilities is found from the leaves up; dividing a block
    costs DIVISION, and its own text then follows its own odds.
    """
    n = len(page.parent)
    take, leave, divide, inner = [0.0] * n, [0.0] * n, [-DIVISION] * n, [False] * n
    filled = [False] * n
    for block, _ in page.runs:
        filled[block] = True
    for i in range(n - 1, -1, -1):
        if filled[i]:
            take[i] += min(odds[i], 0.0)
            leave[i] += min(-odds[i], 0.0)
        if not inner[i]:
            divide[i] = -1e300
        up = page.parent[i]
        if up >= 0 and filled[i]:
            filled[up] = inner[up] = True
            take[up] += take[i]
            leave[up] += leave[i]
            divide[up] += max(take[i], leave[i], divide[i])
    chosen: list[bool | None] = [None] * n
    for i in range(n):
        above = chosen[page.parent[i]] if i else None
        if above is not None:
            chosen[i] = above
        elif divide[i] <= max(take[i], leave[i]):
            chosen[i] = take[i] >= leave[i]
    return [odds[i] > 0 if c is None else c for i, c in enumerate(chosen)]


def main_text(pages: DataFrame, html_col: str = "html", model: list[tuple[float, Tree]] | None = None) -> DataFrame:
    """The pages with a column text: the article's blocks in page order, joined by one space.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are
    left out. Character references are decoded and white space becomes one space. A page without
    an article, an empty and a null one have an empty text. All other columns stay, except one
    named text.
    """
    model = model or train_blocks(pages.sparkSession)
    names = pages.drop("text").columns
    place = names.index(html_col)
    schema = pages.drop("text").schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                trees = [PageTree(h.as_py() or "") for h in part.column(place)]
                odds = log_odds(model, np.concatenate([figures(t) for t in trees]))
                texts, at = [], 0
                for tree in trees:
                    own = odds[at : at + len(tree.parent)].tolist()
                    at += len(own)
                    chosen = decode(tree, own)
                    texts.append(" ".join(" ".join(text for block, text in tree.runs if chosen[block]).split()))
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=[*names, "text"])

    return pages.drop("text").mapInArrow(run, schema)
