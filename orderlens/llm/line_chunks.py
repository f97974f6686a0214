"""Removal of passages that repeat across documents, found as content-defined chunks of lines.

Chunks end where the lines themselves say so, not after a count, so a passage is cut alike
wherever it stands. A line that holds a whole paragraph is taken sentence by sentence, or a
passage in its midst would go unseen. Hashes are shuffled first; texts are compared only where
hashes repeat. Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import new_column, store

#: A line ends behind a line break, and behind a sentence that another follows.
LINE = r"[^\n.!?]*+(?:[.!?](?! )[^\n.!?]*+)*+(?:\n|[.!?] |\z)"
#: Neighbours of a small chunk that are looked at one by one before all in reach are.
CLOSE = 6


def text_lines(text: Column) -> Column:
    """A text's lines as an array; joined they give the text again."""
    return F.regexp_extract_all(text, F.lit(LINE), F.lit(0))


def _bare(line: Column) -> Column:
    """A line without its line break and the blanks at its end."""
    return F.rtrim(F.replace(F.replace(line, F.lit("\n"), F.lit("")), F.lit("\r"), F.lit("")))


def _let(value: Column, use) -> Column:
    """use(value), with value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _line_marks(lines: Column, long_words: int) -> Column:
    """What chunks are made from: for each line its hash, its characters, and if it has `long_words` words."""
    blanks = lambda line: F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    is_long = lambda line: (F.octet_length(line) >= 2 * long_words - 1) & (blanks(line) >= long_words - 1)
    return _let(
        F.transform(lines, lambda line: _bare(line)),
        lambda bare: F.struct(
            F.transform(bare, lambda line: F.xxhash64(line)).alias("hashes"), F.transform(bare, lambda line: F.length(line)).alias("chars"), F.transform(bare, is_long).alias("long")
        ),
    )


def _chunk_starts(marks: Column) -> Column:
    """Positions (from 0) of the lines that begin a chunk, and one past the end.

    A hash rolls over the hashes of each two neighbouring lines; a chunk ends where it is greater
    than the one before and the one behind, so chunks have two lines or more, three on average.
    A long line is a chunk of its own.
    """
    hashes, long = marks["hashes"], marks["long"]

    def starts(rolled: Column) -> Column:
        def begins(i: Column) -> Column:
            here = F.get(rolled, i - 1)
            return (i == 0) | ((here > F.get(rolled, i - 2)) & (here > F.get(rolled, i))) | F.get(long, i) | F.get(long, i - 1)

        size = F.size(hashes)
        return F.concat(F.filter(F.sequence(F.lit(0), size - 1), begins), F.array(size))

    return _let(F.transform(hashes, lambda h, i: F.xxhash64(F.get(hashes, i - 1), h)), starts)


def passages(text: Column, least_chars: int, long_words: int) -> Column:
    """What is looked for elsewhere, as an array of (line, count, hash): `count` lines from a line on.

    A passage has `least_chars` characters or more, and several lines or one of `long_words` words
    or more. A chunk that is too small for one counts only with its neighbours: with as many of
    those behind it as it takes, and with as many of those before it.
    """

    def found(marks: Column, starts: Column, chars: Column) -> Column:
        def passage(first: Column, last: Column) -> Column:
            """The lines of the chunks from first to last."""
            line = F.get(starts, first)
            count = F.get(starts, last + 1) - line
            return F.struct(line.alias("line"), count.alias("count"), F.xxhash64(F.slice(marks["hashes"], line + 1, count)).alias("hash"))

        def needed(i: Column, step: int) -> Column:
            """How many neighbours on one side a small chunk takes; null if all are too few."""
            total, sums = F.get(chars, i), []
            for n in range(1, CLOSE + 1):
                total = total + F.get(chars, i + step * n)
                sums.append(total)
            reach = 2 * least_chars  # of two neighbours, one at least is not blank
            part = F.slice(chars, i + 1, F.lit(reach)) if step > 0 else F.reverse(F.slice(chars, F.greatest(i + 2 - reach, F.lit(1)), F.least(i + 1, F.lit(reach))))
            state = lambda count, size: F.struct(count.alias("count"), size.alias("size"))
            add = lambda s, size: F.when(s["size"] >= least_chars, s).otherwise(state(s["count"] + 1, s["size"] + size))
            far = F.aggregate(part, state(F.lit(-1), F.lit(0)), add, lambda s: F.when(s["size"] >= least_chars, s["count"]))
            out = F.when(sums[-1].isNotNull(), far)  # else the text ends before
            for n in range(CLOSE, 0, -1):
                out = F.when(sums[n - 1] >= least_chars, F.lit(n)).otherwise(out)
            return out

        def spans(size: Column, i: Column) -> Column:
            line = F.get(starts, i)
            whole = (size >= least_chars) & ((F.get(starts, i + 1) - line > 1) | F.get(marks["long"], line))
            behind = _let(needed(i, 1), lambda n: F.when(n.isNotNull(), passage(i, i + n)))
            before = _let(needed(i, -1), lambda n: F.when(n.isNotNull(), passage(i - n, i)))
            return F.when(whole, F.array(passage(i, i))).otherwise(F.array(behind, before))

        return F.filter(F.flatten(F.transform(chars, spans)), lambda p: p.isNotNull())

    def sizes(marks: Column, starts: Column) -> Column:
        size = lambda i: F.aggregate(F.slice(marks["chars"], F.get(starts, i) + 1, F.get(starts, i + 1) - F.get(starts, i)), F.lit(0), lambda a, b: a + b)
        return F.transform(F.sequence(F.lit(0), F.size(starts) - 2), size)

    return _let(
        _line_marks(text_lines(text), long_words),
        lambda marks: _let(_chunk_starts(marks), lambda starts: _let(sizes(marks, starts), lambda chars: found(marks, starts, chars))),
    )


def drop_repeated_chunks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40, long_words: int = 50
) -> DataFrame:
    """The documents with every repeated passage removed from all places but its first.

    Passages are chunks of several lines, or of one line with at least `long_words` words. Those
    shorter than `least_chars` go only as part of a longer run that repeats as a whole, as short
    phrases repeat by chance. The first place is that with the smallest id, then the earliest in
    the text. Passages with equal hashes are removed only if all their texts are equal byte by
    byte, white space at the ends of lines aside. A document keeps its row and other columns even
    if nothing of its text is left; a null text stays null. Rows that share an id are one document,
    so repeated rows keep their text. Rows without an id keep theirs too, and take none from others.
    """
    places = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.explode(passages(F.col(text_col), least_chars, long_words)).alias("passage")
    )
    places, _ = store(places.select("id", "passage.line", "passage.count", "passage.hash"), "passages")
    repeated = places.groupBy("hash").agg(F.count("*").alias("times"), F.min(F.struct("id", "line")).alias("first")).where("times > 1")
    key, repeats = new_column(docs, "key"), new_column(docs, "repeats")
    found = (
        places.join(repeated, "hash")
        .groupBy(F.col("id").alias(key))
        .agg(F.collect_list(F.struct("line", "count", "hash", (F.struct("id", "line") == F.col("first")).alias("first"))).alias(repeats))
    )
    marked, _ = store(docs.join(found, docs[id_col] == found[key], "left").drop(key), "marked-documents")

    def compared(lines: Column) -> Column:
        content = lambda p: F.array_join(F.transform(F.slice(lines, p["line"] + 1, p["count"]), lambda line: _bare(line)), "\n")
        return F.transform(F.col(repeats), lambda p: F.struct(p["hash"].alias("hash"), content(p).alias("content")))

    texts = marked.where(F.col(repeats).isNotNull()).select(
        F.explode(_let(text_lines(F.col(text_col)), compared)).alias("p")
    )
    # Different texts with one hash: none in a terabyte, thousands in a hundred.
    unlike = texts.groupBy("p.hash").agg(F.min("p.content").alias("low"), F.max("p.content").alias("high")).where("low <> high")
    unlike = [row["hash"] for row in unlike.select("hash").toLocalIterator()]

    def left(lines: Column) -> Column:
        again = F.filter(F.col(repeats), lambda p: ~p["first"] & ~p["hash"].isin(unlike))
        gone = F.flatten(F.transform(again, lambda p: F.sequence(p["line"], p["line"] + p["count"] - 1)))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "")

    text = F.when(F.col(repeats).isNull(), F.col(text_col)).otherwise(_let(text_lines(F.col(text_col)), left))
    return marked.withColumn(text_col, text).select(docs.columns)
