"""Find and remove benchmark passages in documents.

Both sides are reduced to lower-case words. The benchmark's windows of
consecutive words, a few per item, form a broadcast hash table; every window of
every document is looked up in it by hash, a hit is verified by a second,
independent hash, and what was hit is added up per document. Only hits and one row per document are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm.common import ascii_lower, join_ids
from screenlens.session import cut_lineage

#: Runs of letters and digits; every non-ASCII character counts as a letter.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Consecutive words that count as copied from a benchmark item.
WINDOW_WORDS = 13
#: Broadcast the benchmark's windows up to this many; beyond, Spark joins them by a shuffle.
MAX_BROADCAST_WINDOWS = 5_000_000


def words_of(text) -> Column:
    """The lower-case words of a text; an empty array for NULL."""
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), F.lit(0)), F.array().cast("array<string>"))


def _placed(size: int):
    """Windows of one size with their places. Arrays are arguments of the functions, never read inside a lambda, which could make them anew for each element."""
    both = F.zip_with(f"h{size}", f"k{size}", lambda h, k: F.struct(h.alias("h"), k.alias("k")))
    return F.transform(both, lambda w, i: F.struct(i.alias("start"), F.lit(size).alias("size"), w["h"].alias("h"), w["k"].alias("k")))


def _with_window_hashes(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """Add columns ``h<n>`` and ``k<n>``: two independent hashes of every window of n ``words``, for each n in ``sizes``.

    A window's hash is made from those of two halves, so a long window costs
    a few steps and no window's text is built.
    """
    needed = set()
    for n in sizes:
        while n > 1:
            needed |= {n, n - n % 2}
            n //= 2
    rows = rows.withColumn("h1", F.transform("words", lambda w: F.xxhash64(w))).withColumn("k1", F.transform("words", lambda w: F.xxhash64(F.lit(7), w)))
    for n in sorted(needed - {1}):
        left, right = (n // 2, n // 2) if n % 2 == 0 else (n - 1, 1)
        count = F.greatest(F.size("words") - n + 1, F.lit(0))
        for c in "hk":
            halves = F.slice(f"{c}{left}", 1, count), F.slice(f"{c}{right}", left + 1, count)
            rows = rows.withColumn(f"{c}{n}", F.zip_with(*halves, lambda x, y: F.xxhash64(x, y)))
    return rows


def _windows(rows: DataFrame, sizes: list[int], *keep: str) -> DataFrame:
    """One row ``(*keep, start, size, h, k)`` per window of the given sizes, and one with start -1 per row."""
    none = F.lit(None).cast("bigint")
    places = [F.array(F.struct(F.lit(-1).alias("start"), F.lit(0).alias("size"), none.alias("h"), none.alias("k")))]
    for n in sizes:
        places.append(_placed(n))
    return _with_window_hashes(rows, sizes).select(*keep, F.inline(F.concat(*places)))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, list[int]]:
    """``(size, h, k, items)``: each distinct window of the items with the items, as strings, that hold it; and the sizes.

    An item with fewer words than a window is one window of all its words; an
    item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of("text").alias("words"))
    items = items.withColumn("own_size", F.least(F.size("words"), F.lit(window))).where("own_size > 0")
    sizes = sorted(row.own_size for row in items.select("own_size").distinct().collect())  # at most `window` numbers
    windows = _windows(items, sizes, "item", "own_size").where("size = own_size")
    return cut_lineage(windows.groupBy("size", "h", "k").agg(F.collect_set("item").alias("items"))), sizes


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_hit, hits, items)`` for each row of ``docs (doc_id, text)``.

    ``hits`` lists the document's windows ``(start, end)``, in words, that
    occur in the benchmark; ``n_hit`` counts the words they cover; ``items``
    lists the ids, as strings, of the items they come from. NULL and empty
    texts have no words and no hits; repeated rows each give a row; other
    columns are ignored. An empty benchmark hits nothing.
    """
    table, sizes = benchmark_windows(benchmark, window)
    if table.count() <= MAX_BROADCAST_WINDOWS:
        table = F.broadcast(table)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of("text").alias("words"))
    windows = _windows(rows, sizes, "row", "doc_id", F.size("words").cast("long").alias("n_words"))
    found = windows.join(table, ["size", "h", "k"], "left").where("items is not null or start < 0")
    hit = F.when(F.col("start") >= 0, F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    per_doc = found.groupBy("row", "doc_id", "n_words").agg(F.sort_array(F.collect_set(hit)).alias("hits"), F.collect_set("items").alias("items"))
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, h: F.struct(F.greatest(a["end"], h["end"]).alias("end"), (a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(a["end"], h["start"]))).alias("n")),
        lambda a: a["n"],
    )
    return per_doc.select("doc_id", "n_words", covered.alias("n_hit"), "hits", F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def is_contaminated() -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that :func:`is_contaminated` names, columns unchanged; rows without an id stay."""
    return join_ids(docs, find_contamination(docs, benchmark).where(is_contaminated()).select("doc_id"), "left_anti")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, hit words, benchmark items and verdict for each document."""
    found = find_contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
