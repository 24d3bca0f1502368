"""Spellings of one word: words that differ by one letter, joined by asymmetric chunks.

Of two words to compare, one contributes two disjoint chunks, its halves, and
the other its grams at the places where these can lie. One edit touches one
half only; the other is found unchanged, in place or shifted by one. Words that
share a chunk are compared letter by letter.

Frequent chunks are shared by thousands of words. There the same step is taken
again: the edit lies in what remains of both words beside the chunk, so the
halves of the rest are chunks in turn. Each step leaves half as many letters
open, and words that agree but for one letter are no more than there are letters,
so groups stay small without leaving out a pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlens.llm.common import SLICE_ROWS, numbered
from screenlens.session import cut_lineage, ship_package

#: Words that share a chunk are compared at once up to this number; more of them are divided by further chunks.
GROUP = 32
#: Distinct words a task counts before it hands them on.
HELD_WORDS = 500_000
# Letters are A-Z, a-z and U+00C0 to U+00FF, which UTF-8 writes as the byte C3 and a second one.
_FOREIGN = re.compile(rb"[\xc2\xc4-\xff][\x80-\xbf]*")
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_words(docs: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``(word, n)``: runs of letters in all texts, A-Z in lower case, of at least ``shortest`` letters and ``rarest`` occurrences."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()).cast(pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                text = " ".join(t for t in batch["text"].slice(start, SLICE_ROWS).to_pylist() if t)
                counts.update(w for w in _FOREIGN.sub(b" ", text.encode()).translate(_LETTERS).split() if len(w) >= shortest)
                if len(counts) >= HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    found = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return found.where((F.length("word") >= shortest) & (F.col("n") >= rarest))


def _halved(rows: DataFrame) -> DataFrame:
    """Each row once for either half of its open letters, from ``start`` to ``stop``; ``chunk`` is all of the word around that half."""
    middle = F.expr("(start + stop + 1) div 2")
    halves = F.array(F.struct("start", middle.alias("stop")), F.struct(middle.alias("start"), "stop"))
    rows = rows.select("id", "word", "size", F.explode(halves).alias("open")).select("id", "word", "size", "open.*").where("start < stop")
    return rows.withColumn("chunk", F.expr("concat(left(word, start), ' ', right(word, size - stop))"))


def near_words(words: DataFrame) -> DataFrame:
    """``(a, b)``, in both directions, for all ``words (id, word)`` that differ by one letter inserted, deleted or replaced."""
    length = F.length("word")
    # ``size`` is the length of the shorter word of a pair; the longer one may have a letter more.
    rows = words.select("id", "word", F.explode(F.array(length, length - 1)).alias("size")).selectExpr("*", "0 start", "size stop")
    ready, group = [], ["size", "start", "stop", "chunk"]
    while True:
        halves = _halved(rows)
        shared = halves.groupBy(*group).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        halves = cut_lineage(halves.join(shared, group))
        small = (F.col("members") <= GROUP) | (F.col("stop") - F.col("start") == 1)
        ready.append(halves.where(small))
        rows = halves.where(~small)
        if rows.isEmpty():
            break
    members = ready[0]
    for more in ready[1:]:
        members = members.union(more)
    short = members.where(F.length("word") == F.col("size")).select(*group, F.col("id").alias("a"), F.col("word").alias("word_a"))
    other = members.select(*group, F.col("id").alias("b"), F.col("word").alias("word_b"), (F.length("word") > F.col("size")).alias("longer"))
    # A letter inserted beside an equal one can lie in two halves: the first difference decides.
    first = F.expr("stop = size or left(word_a, stop) != left(word_b, stop)")
    pairs = short.join(other, group).where("a != b").where(first).where(F.levenshtein("word_a", "word_b", 1) == 1)
    both = F.when(F.col("longer"), F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).otherwise(F.array(F.struct("a", "b")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def group_spellings(docs: DataFrame, shortest: int = 5, rarest: int = 3, dominance: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the texts with enough letters and occurrences.

    ``n`` counts a word and ``n_near`` the words that differ from it by one
    letter. Its form is the most frequent of those, of equal ones the first in
    code-point order, if it is at least ``dominance`` times as frequent;
    following the forms leads to the root, which is the word itself when it has
    none. NULL and empty texts have no words, repeated rows count each time, and
    columns other than ``text`` are ignored.
    """
    if dominance < 2:
        raise ValueError("a form must be more frequent than its word")
    words = numbered(count_words(docs, shortest, rarest), [F.desc("n"), "word"], "id")  # the smaller of two ids is the better form
    near = near_words(words).groupBy("a").agg(F.count(F.lit(1)).alias("n_near"), F.min("b").alias("best"))
    best = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = words.join(near, words["id"] == near["a"], "left").join(best, "best", "left")
    has_form = F.col("form_n") >= dominance * F.col("n")
    kept = lambda column: F.when(has_form, F.col(column)).alias(column)
    found = cut_lineage(found.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), kept("form"), kept("form_n"), F.when(has_form, F.col("best")).alias("up")))

    roots = found.where("up is not null").select("id", "up")
    while True:
        above = roots.select(F.col("id").alias("up"), F.col("up").alias("next"))
        jumped = cut_lineage(roots.join(above, "up", "left").select("id", F.coalesce("next", "up").alias("up"), F.col("next").isNotNull().alias("moved")))
        roots = jumped.select("id", "up")
        if jumped.where("moved").isEmpty():
            break
    named = roots.join(words.select(F.col("id").alias("up"), F.col("word").alias("root")), "up").select("id", "root")
    return found.join(named, "id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
