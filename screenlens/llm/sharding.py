"""Place documents on shards by a permutation-filled lookup table.

The table has a prime number of slots. Each shard has its own order of
preference over all slots, a start and a step from hashes of its name, and the
shards take turns claiming their next free slot until the table is full. Every
shard then holds an equal share of the slots to within one, and when a shard is
added or removed, few slots of the others change hands. A document's slot is a
hash of its id, looked up in the broadcast table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlens.session import work_dir

#: Slots of the table, a prime; about a hundred per shard keep the load even to one percent.
SLOTS = 65_537
#: Shards of the registered report.
SHARDS = 64


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (its place in ``shards``) of each slot. ``slots`` must be a prime, at least as large as the shards are many."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("needs distinct shard names and a prime number of slots, no fewer than the shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8]) % slots for d in digests]
    steps = [int.from_bytes(d[8:16]) % (slots - 1) + 1 for d in digests]
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + steps[shard]) % slots
        table[at[shard]] = shard
    return table


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (its name) to each row by ``key``; columns of those names are replaced.

    Rows with equal keys go to one shard, rows with a NULL key to the shard of
    slot 0. An empty table stays empty.
    """
    rows = [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots))]
    table = F.broadcast(docs.sparkSession.createDataFrame(rows, "slot int, shard string"))
    slot = F.coalesce(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)), F.lit(0)) * F.col(key).isNotNull().cast("int")
    placed = docs.drop(*({"slot", "shard"} - {key})).withColumn("slot", slot.cast("int"))
    return placed.join(table, "slot").select(*(c for c in placed.columns if c != "slot"), "slot", "shard")


def write_shards(docs: DataFrame, shards: list[str], path: str, files_per_shard: int = 8) -> None:
    """Write the rows to one folder per shard; rows of a shard are dealt to several tasks, so that none grows with the corpus."""
    placed = assign_shards(docs, shards)
    spread = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(files_per_shard))
    placed.repartition(len(shards) * files_per_shard, "shard", spread).write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to shards; their slots and shards as read back, with their lengths for balance checks."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = work_dir(spark, "shards")
    write_shards(docs, [f"shard-{i:05d}" for i in range(SHARDS)], path)
    written = T.StructType([*docs.schema, T.StructField("slot", T.IntegerType()), T.StructField("shard", T.StringType())])
    return spark.read.schema(written).parquet(path).select("doc_id", "n_chars", "slot", "shard")
