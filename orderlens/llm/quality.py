"""Document quality by weak supervision: rules vote or abstain, and their accuracies are learnt.

No rule rejects a document alone. Expectation maximisation estimates how often each rule
votes right, from how the rules agree over the whole corpus, and the posterior probability
of good quality decides.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import store

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_LETTER = re.compile(r"[^\W\d_]")
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_ended_lines", "n_letters", "n_upper", "n_exclaims", "n_distinct_words",
]


def _repeat_words(codes: np.ndarray) -> int:
    """Words that lie in a 3-word window which the text has twice or more."""
    if len(codes) < 4:
        return 0
    _, pairs = np.unique(codes[:-1] * (int(codes.max()) + 1) + codes[1:], return_inverse=True)
    keys = pairs[:-1] * (int(codes.max()) + 1) + codes[2:]
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    inside = np.zeros(len(codes), bool)
    for i in range(3):
        inside[again + i] = True
    return int(inside.sum())


def count_text(text: str | None) -> list[int]:
    """The figures of COUNTS for one text; zeros for a null text. Words end at ASCII white space."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    if not words:
        return [0] * len(COUNTS)
    code: dict[bytes, int] = {}
    codes = np.fromiter((code.setdefault(w, len(code)) for w in words), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip(_SPACE)]
    return [
        len(words),
        len(b"".join(words).decode()),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeat_words(codes),
        len(lines),
        sum(line.rstrip(_SPACE).endswith((b".", b"?", b"!", b'"', "”".encode(), "。".encode())) for line in lines),
        len(_LETTER.findall(text)),
        len(_UPPER.findall(text)),
        raw.count(b"!"),
        len(code),
    ]


def text_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: its id and the figures of COUNTS."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([count_text(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(COUNTS))
            yield pa.record_batch([batch.column(0), *(pa.array(c) for c in table.T)], names=["id", *COUNTS])

    schema = ", ".join(["id long", *(f"{c} long" for c in COUNTS)])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote from the text counts: 1 good, -1 bad, 0 abstains."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    rules = {
        # name: (figure, good when at most / at least, bad when beyond)
        "few_symbols": (share("n_symbols", "n_words"), "<", 0.03, 0.1),
        "few_repeats": (share("n_repeat_words", "n_words"), "<", 0.2, 0.4),
        "few_repeated_lines": (share("n_dup_lines", "n_lines"), "<", 0.1, 0.3),
        "few_capitals": (share("n_upper", "n_letters"), "<", 0.2, 0.5),
        "mostly_letters": (share("n_letters", "word_chars"), ">", 0.85, 0.7),
        "few_exclaims": (share("n_exclaims", "n_words"), "<", 0.05, 0.2),
        "ended_lines": (share("n_ended_lines", "n_lines"), ">", 0.6, 0.2),
        "varied_words": (share("n_distinct_words", "n_words"), ">", 0.25, 0.08),
    }
    votes = {}
    for name, (figure, side, good, bad) in rules.items():
        votes[name] = _vote(figure, *((figure < good, figure > bad) if side == "<" else (figure > good, figure < bad)))
    length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    votes["usual_word_length"] = _vote(length, length.between(3, 9), ~length.between(2, 14))
    return votes


def fit_rules(patterns: list[tuple[tuple[int, ...], int]], tolerance: float = 1e-6) -> tuple[float, np.ndarray]:
    """Prior log-odds of good quality and, per rule, what a vote of -1, 0 or 1 adds to them.

    patterns: how many documents have each combination of votes. The start trusts every rule
    a little more than chance; expectation maximisation then weighs each rule by how it agrees
    with the others, until the likelihood stands still. A vote never counts against its own side.
    """
    rules = len(patterns[0][0])
    votes = np.array([p for p, _ in patterns]).reshape(-1, rules) + 1
    times = np.array([n for _, n in patterns], float)
    chosen = votes[:, :, None] == np.arange(3)
    good = 1 / (1 + np.exp(-(votes - 1).sum(axis=1).astype(float)))
    last = -math.inf
    while True:
        mass = np.stack([(1 - good) * times, good * times])
        prior = (mass.sum(axis=1) + 1) / (times.sum() + 2)
        rates = np.einsum("yp,prv->yrv", mass, chosen) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        weights = np.log(rates[1]) - np.log(rates[0])
        weights[:, 0], weights[:, 2] = np.minimum(weights[:, 0], 0), np.maximum(weights[:, 2], 0)
        odds = math.log(prior[1] / prior[0]) + np.einsum("prv,rv->p", chosen, weights)
        good = 1 / (1 + np.exp(-odds))
        logs = np.log(prior)[:, None] + np.einsum("prv,yrv->yp", chosen, np.log(rates))
        now = float((times * np.logaddexp(*logs)).sum())
        if abs(now - last) <= tolerance * abs(now):
            return math.log(prior[1] / prior[0]), weights
        last = now


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, max_repeat_percent: int = 50, threshold: float = 0.5
) -> DataFrame:
    """One row per document: id, the text counts, base_failed, quality (the posterior
    probability that the document is good) and kept.

    A document fails the base when it has fewer than `min_words` words or when more than
    `max_repeat_percent` percent of its words lie in repeated 3-word windows; it is never kept.
    The others are kept at a quality of at least `threshold`. The votes of all documents that
    pass the base train the rules; the driver sees one row per combination of votes, at most
    3 to the power of the rules. Null and blank texts count zero words. Repeated rows repeat
    their result.
    """
    counts, _ = store(text_counts(docs, id_col, text_col), "text-counts")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    votes = rule_votes()
    patterns = counts.where(~failed).groupBy(*(v.alias(k) for k, v in votes.items())).count().collect()
    if patterns:
        prior, weights = fit_rules([(tuple(r)[:-1], r["count"]) for r in patterns])
        odds = F.lit(prior)
        for vote, (bad, none, good) in zip(votes.values(), weights.tolist(), strict=True):
            odds += F.when(vote == 1, good).when(vote == -1, bad).otherwise(none)
        quality = 1 / (1 + F.exp(-odds))
    else:
        quality = F.lit(0.0)
    return counts.select(
        F.col("id").alias(id_col), *COUNTS, failed.alias("base_failed"), quality.alias("quality"),
        (~failed & (quality >= threshold)).alias("kept"),
    )


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """The documents that `judge_quality` keeps, with all their columns.

    Rows that share an id stay or go together: they stay if one of them is kept. Rows
    without an id go.
    """
    kept = judge_quality(docs, id_col, text_col, **limits).where("kept").select(id_col).distinct()
    return docs.join(kept, id_col, "left_semi")
