"""Packed token ids of whole texts, put together from those of their words."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: How the vocabularies split a text before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words that are remembered with their ids, twice: the latest ones and those before. Longer words are encoded anew.
KNOWN_WORDS = 150_000
LONGEST_KNOWN = 64
#: Kinds of characters; 0 stands for those beyond U+FFFF, which are never told apart.
LETTER, NUMBER, SIGN, SPACE, WHITE = 1, 2, 3, 4, 5


@lru_cache(1)
def _kinds() -> np.ndarray:
    """The kind of each character up to U+FFFF, as the split pattern sees it."""
    kinds = np.full(1 << 16, SIGN, np.uint8)
    kinds[0xD800:0xE000] = 0
    characters = "".join(map(chr, np.flatnonzero(kinds).tolist()))
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
        kinds[[ord(c) for c in regex.findall(pattern, characters)]] = kind
    kinds[ord(" ")] = SPACE
    return kinds


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, the kind of the character that it belongs to."""
    table = _kinds()
    kinds = np.concatenate([table[:128], np.zeros(128, np.uint8)])[data]
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    for first, last, size in ((0xC2, 0xDF, 2), (0xE0, 0xEF, 3)):
        at = np.flatnonzero((data >= first) & (data <= last))
        code = padded[at].astype(np.uint16) & (0xFF >> size + 1)
        for i in range(1, size):
            code = code << 6 | padded[at + i] & 63
        for i in range(size):
            kinds[np.minimum(at + i, len(data) - 1)] = table[code]
    return kinds


def word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the words of joined UTF-8 texts start: places that no piece of the split texts spans.

    That is where letters, numbers or other signs end, except for a possible
    contraction, before a space that leads a word, and after a single line
    break or tab. A word may still be several pieces.
    """
    kinds = _byte_kinds(data)
    visible = (kinds >= LETTER) & (kinds <= SIGN)
    cuts = np.zeros(len(data), bool)
    cuts[1:] = visible[:-1] & (kinds[1:] != kinds[:-1]) & (kinds[1:] != 0) & ~((data[:-1] == ord("'")) & (kinds[1:] == LETTER))
    cuts[2:] |= visible[:-2] & (kinds[1:-1] == WHITE) & visible[2:]
    leads = (kinds[:-1] == SPACE) & visible[1:]
    ends = text_starts[(text_starts > 0) & (text_starts < len(data))]
    leads[ends - 1] = False  # the last space of a text leads no word of the next one
    cuts[:-1] |= leads
    cuts[text_starts[text_starts < len(data)]] = True
    return np.flatnonzero(cuts)


class WordIds(dict):
    """Token ids by word; ``encode_piece`` gives the ids of one piece of the split text.

    Texts are cut into words many at a time, and each distinct word is looked
    up once for all of them; a frequent one is encoded once.
    """

    def __init__(self, encode_piece: Callable[[bytes], bytes]):
        self._encode_piece = encode_piece
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._before: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._before.get(word)
        if ids is None:
            pieces = [] if word.removeprefix(b" ").isalpha() else self._pieces(word.decode())
            ids = b"".join([self[p.encode()] for p in pieces]) if len(pieces) > 1 else self._encode_piece(word)
        if len(word) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_WORDS:
                self._before = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The packed ids of each text; a NULL text counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, places, content = texts.buffers()
        ends = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        if ends[0] == ends[-1]:
            return pa.array([b""] * len(texts), pa.large_binary())
        data = np.frombuffer(content, np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        starts = word_starts(data, ends)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        ).dictionary_encode()
        ids = pa.array(list(map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))), pa.large_binary()).take(words.indices)
        stops = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(starts, ends)]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(stops), ids.buffers()[2]])

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text]))[0].as_py()
