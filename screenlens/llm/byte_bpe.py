"""Byte-level BPE: encode texts to packed token ids and decode them again.

The merge ranks are compiled into a finite-state transducer that reads a piece
of text byte by byte. A run of tokens is a correct encoding exactly when every
adjacent pair is one (merging the joined bytes of the pair gives the pair
back), so exactly one token can end the encoding of what has been read. A state
is the longest end of the text that begins a token; the tokens that end there
come with it, and the one that may follow the token before it is noted. A walk
back from the end of the piece picks the tokens of the encoding, so memory
grows with the piece, by one entry a byte. Transitions are made when a text
first needs them.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm.common import map_slices
from screenlens.llm.words import WordIds

#: Transitions a worker remembers before it starts afresh.
MAX_TRANSITIONS = 1_000_000
#: Token ids decoded at a time.
DECODE_BLOCK = 65_536


class Encoder:
    """Transducer over one set of merge ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._openings = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self._merged = lru_cache(None)(self._merge)
        self._adjacent = lru_cache(200_000)(self._stay_apart)
        # A state's text, and the tokens that end with it, longest first.
        self._states: list[bytes] = [b""]
        self._ending: list[list[tuple[bytes, int]]] = [[]]
        self._ids = {b"": 0}
        self._moves: dict[int, int] = {}

    def _merge(self, token: bytes) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """The parts at a token's left and right end while it is merged, each with the rank that absorbs it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        left, right = [parts[0]], [parts[-1]]
        while len(parts) > 1:
            _, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if parts[0] != left[-1]:
                left.append(parts[0])
            if parts[-1] != right[-1]:
                right.append(parts[-1])
        absorbed = lambda ends: [*((a, self.ranks[b]) for a, b in zip(ends, ends[1:])), (token, len(self.ranks))]
        return absorbed(left), absorbed(right)

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge crosses the border of two tokens while each is merged on its own."""
        ends, starts = self._merged(left)[1], self._merged(right)[0]
        i = j = 0
        while True:
            (a, a_goes), (b, b_goes) = ends[i], starts[j]
            across = self.ranks.get(a + b, len(self.ranks))
            if across < a_goes and across <= b_goes and across < len(self.ranks):  # of equal ranks the leftmost merges first
                return False
            if i == len(ends) - 1 and j == len(starts) - 1:
                return True
            if a_goes <= b_goes and i < len(ends) - 1:
                i += 1
            else:
                j += 1

    def _move(self, state: int, byte: int) -> int:
        text = self._states[state] + bytes((byte,))
        while text not in self._openings:
            text = text[1:]
        to = self._ids.setdefault(text, len(self._states))
        if to == len(self._states):
            self._states.append(text)
            self._ending.append([(text[n:], len(text) - n) for n in range(len(text)) if text[n:] in self.ranks])
        if len(self._moves) >= MAX_TRANSITIONS:
            self._moves.clear()
        self._moves[state << 8 | byte] = to
        return to

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split text."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        moves, ending, adjacent, at, last = self._moves, self._ending, self._adjacent, 0, [b""]
        for end, byte in enumerate(piece, 1):
            key = at << 8 | byte
            at = moves[key] if key in moves else self._move(at, byte)
            for token, size in ending[at]:
                if size == end or adjacent(last[end - size], token):
                    last.append(token)
                    break
        out, end = [], len(piece)
        while end:
            out.append(self.ranks[last[end]])
            end -= len(last[end])
        return out[::-1]


class Vocabulary:
    """Encoder and decoder of whole texts for one file of merge ranks (a base64 token and its id on each line)."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._encoder = Encoder(ranks)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._words = WordIds(lambda piece: array("I", self._encoder.encode_piece(piece)).tobytes())

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return self._words.encode(text)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The same for each text of an array; a NULL text has no ids."""
        return self._words.encode_all(texts).cast(pa.binary())

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids.

        Tokens may end inside a character: an incremental UTF-8 decoder keeps
        the unfinished bytes between blocks. Bytes that are not UTF-8 become
        U+FFFD.
        """
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        tokens, numbers = self._tokens, array("I", ids)
        blocks = (numbers[i : i + DECODE_BLOCK] for i in range(0, len(numbers), DECODE_BLOCK))
        return "".join([characters.decode(b"".join([tokens[i] for i in block])) for block in blocks]) + characters.decode(b"", True)


@lru_cache(1)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """``(doc_id, token_ids, n_tokens)`` for every row of ``docs (doc_id, text)``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers. A
    NULL text counts as empty and has no tokens; repeated rows each give a row;
    columns other than the two are ignored.
    """
    with open(rank_path, "rb") as fh:
        ranks = docs.sparkSession.sparkContext.broadcast(fh.read())

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary = _vocabulary(ranks.value)
        return pa.RecordBatch.from_arrays([batch["doc_id"], vocabulary.encode_all(batch["text"])], ["doc_id", "token_ids"])

    rows = docs.select("doc_id", "text")
    encoded = map_slices(rows, encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids binary")
    return encoded.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add the ``text`` of packed ``token_ids`` to ``(doc_id, token_ids, n_tokens)``; NULL ids give an empty text."""
    with open(rank_path, "rb") as fh:
        ranks = encoded.sparkSession.sparkContext.broadcast(fh.read())

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary = _vocabulary(ranks.value)
        texts = pa.array([vocabulary.decode(i or b"") for i in batch["token_ids"].to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    rows = encoded.select("doc_id", "token_ids", "n_tokens")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, decode, f"doc_id {kind}, token_ids binary, n_tokens bigint, text string")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for each document."""
    rank_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_documents(encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), rank_path), rank_path)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )
