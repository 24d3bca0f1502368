"""Binary files of token ids with compact document boundaries.

A file holds the ids of its documents in one array, two bytes each while the
vocabulary allows, after two rising lists in Elias-Fano form: where each
document ends in the array, and the documents' own ids. Such a list keeps the
lower bits of its numbers side by side and the rest as gaps in a bitmap, about
two bits a number above the lower ones; the place of every 256th number is
noted, so that one document is found by reading a few hundred bits.

Documents are written in ascending order of their ids: a range partition is one
task's, which writes its files one after the other, so that neither files nor
tasks grow with the corpus.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from screenlens.llm.common import SLICE_ROWS
from screenlens.llm.words import WordIds
from screenlens.session import cut_lineage, ship_package, work_dir
from screenlens.sources.files import write_files
from screenlens.sources.results import make_folder

#: A file is closed once it has so many token ids or documents.
FILE_IDS = 4_000_000
FILE_DOCS = 65_536
#: Distance of the numbers whose place in the bitmap is noted.
SAMPLE = 256
END_ID = 0
_LIST = struct.Struct("<QBQ")
_HEADER = struct.Struct("<4sBQQqQQ")
_MAGIC = b"IDS1"


class RisingList:
    """Numbers in ascending order, repeated ones among them, in Elias-Fano form."""

    def __init__(self, data: memoryview):
        self.count, self._low_bits, self._high_size = _LIST.unpack_from(data)
        samples = _LIST.size + 8 * -(-self.count // SAMPLE)
        lows = samples + -(-self.count * self._low_bits // 8)
        self._samples = np.frombuffer(data[_LIST.size : samples], "<u8")
        self._lows = np.frombuffer(data[samples:lows], np.uint8)
        self._highs = np.frombuffer(data[lows : lows + self._high_size], np.uint8)

    @staticmethod
    def pack(numbers: np.ndarray) -> bytes:
        numbers = numbers.astype(np.uint64)
        count, top = len(numbers), int(numbers[-1]) if len(numbers) else 0
        low_bits = max((top // max(count, 1)).bit_length() - 1, 0)
        places = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bitmap = np.zeros(places[-1] + 1 if count else 0, np.uint8)
        bitmap[places] = 1
        highs = np.packbits(bitmap, bitorder="little").tobytes()
        lows = (numbers[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        return b"".join([
            _LIST.pack(count, low_bits, len(highs)), places[::SAMPLE].astype("<u8").tobytes(), np.packbits(lows, bitorder="little").tobytes(), highs,
        ])

    def _numbers(self, first: int, places: np.ndarray) -> np.ndarray:
        """The numbers from ``first`` on whose places in the bitmap are given."""
        start, stop = first * self._low_bits, (first + len(places)) * self._low_bits
        bits = np.unpackbits(self._lows[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start]
        lows = bits.reshape(len(places), self._low_bits).astype(np.uint64) @ (np.uint64(1) << np.arange(self._low_bits, dtype=np.uint64))
        return ((places - np.arange(first, first + len(places))).astype(np.uint64) << np.uint64(self._low_bits)) + lows

    def __getitem__(self, i: int) -> int:
        """Number ``i``, found from the last noted place before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = i // SAMPLE
        start = int(self._samples[block])
        stop = int(self._samples[block + 1]) if block + 1 < len(self._samples) else 8 * self._high_size
        bits = np.unpackbits(self._highs[start // 8 : stop // 8 + 1], bitorder="little")[start % 8 :]
        return int(self._numbers(i, np.flatnonzero(bits)[i % SAMPLE : i % SAMPLE + 1] + start)[0])

    def all(self) -> np.ndarray:
        return self._numbers(0, np.flatnonzero(np.unpackbits(self._highs, bitorder="little")))


def pack_file(doc_ids: list[int | None], lengths: list[int], ids: bytes, width: int) -> bytes:
    """One file: documents in ascending order, NULL ids first, and their token ids of ``width`` bytes each."""
    nameless = sum(i is None for i in doc_ids)
    named = np.array(doc_ids[nameless:], np.int64)
    base = int(named[0]) if len(named) else 0
    ends, names = RisingList.pack(np.cumsum(lengths)), RisingList.pack(named.view(np.uint64) - np.int64(base).view(np.uint64))
    return _HEADER.pack(_MAGIC, width, len(doc_ids), nameless, base, len(ends), len(names)) + ends + names + ids


class TokenFile:
    """A file's documents, in place: ``document(i)`` reads no other document's ids."""

    def __init__(self, data: bytes):
        magic, width, self.count, self._nameless, self._base, ends, names = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a file of token ids")
        view = memoryview(data)[_HEADER.size :]
        self.ends, self._names = RisingList(view[:ends]), RisingList(view[ends : ends + names])
        self.ids = np.frombuffer(view[ends + names :], f"<u{width}")

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def doc_ids(self) -> list[int | None]:
        return [None] * self._nameless + (self._names.all() + np.int64(self._base).view(np.uint64)).view(np.int64).tolist()


class WordEncoder(WordIds):
    """Encodes texts with a byte-level BPE of the ``tokenizers`` library; each id takes ``width`` bytes."""

    def __init__(self, tokenizer: Tokenizer):
        code = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = array(code).itemsize
        merge = tokenizer.model.tokenize
        # Byte-level vocabularies write visible bytes as themselves and all others as the characters from U+0100 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        letters = "".join(chr(b if b in visible else next(others)) for b in range(256))
        super().__init__(lambda piece: array(code, [t.id for t in merge(charmap_decode(piece, "strict", letters)[0])]).tobytes())


@lru_cache(1)
def _encoder(tokenizer: bytes) -> WordEncoder:
    return WordEncoder(Tokenizer.from_buffer(tokenizer))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> None:
    """Encode ``docs (doc_id, text)`` and write the ids to files in ``folder``, in ascending order of doc_id.

    The tokenizer is a byte-level BPE in the JSON form of the ``tokenizers``
    library. Every document ends with id 0; a NULL text counts as empty.
    Documents without an id come first; those that share one are neighbours.
    Other columns are ignored. An empty table gives an empty folder.
    """
    make_folder(docs.sparkSession, folder)
    ship_package(docs.sparkSession)
    with open(tokenizer_path, "rb") as fh:
        tokenizer = docs.sparkSession.sparkContext.broadcast(fh.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer.value), TaskContext.get().partitionId()
        end = np.array([END_ID], f"<u{encoder.width}").tobytes()
        names, lengths, ids, size, files = [], [], [], 0, 0

        def file() -> pa.RecordBatch:
            content = pack_file(names, lengths, b"".join(ids), encoder.width)
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/part-{part:06d}-{files:06d}.ids"], "content": pa.array([content], pa.binary())})

        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                for name, encoded in zip(rows["doc_id"].to_pylist(), encoder.encode_all(rows["text"]).to_pylist()):
                    names.append(name)
                    ids.append(encoded + end)
                    lengths.append(len(ids[-1]) // encoder.width)
                    size += lengths[-1]
                    if size >= FILE_IDS or len(names) >= FILE_DOCS:
                        yield file()
                        names, lengths, ids, size, files = [], [], [], 0, files + 1
        if names:
            yield file()

    rows = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_files(rows.mapInArrow(pack, "path string, content binary"))


def read_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files of a folder.

    ``start`` counts the ids of all documents before it, in all files;
    ``ids_crc32`` is taken over the ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                file = TokenFile(content.as_py())
                ends = file.ends.all().astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(file.ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([path] * file.count, pa.string()), "doc_id": pa.array(file.doc_ids(), pa.int64()),
                    "start": starts, "n_tokens": ends - starts, "ids_crc32": pa.array(sums, pa.int64()),
                })

    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(folder).select("path", "content")
    found = cut_lineage(files.mapInArrow(read, "file string, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
    before = F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("size"))  # one row per file
    shifts = sizes.select("file", F.coalesce(before, F.lit(0)).alias("shift"))
    return found.join(shifts, "file").select("doc_id", (F.col("start") + F.col("shift")).alias("start"), "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids, and report each document's place, length and checksum as read back."""
    folder = work_dir(spark, "token-ids")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_boundaries(spark, folder)
