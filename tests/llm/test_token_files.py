"""Token files: ids equal the tokenizer's own, and boundaries come back as written."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from screenlens.llm import token_files, words


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_are_encoded_as_whole_texts_are(tokenizer_path, monkeypatch):
    monkeypatch.setattr(words, "KNOWN_WORDS", 50)
    tokenizer, rnd = Tokenizer.from_file(tokenizer_path), random.Random(1)
    encoder = token_files.WordEncoder(tokenizer)
    signs = "ab ' \n\t　 .,!12½²一éß\U0001F600sre"
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randrange(20))) for _ in range(3_000)] + ["x" * 5_000, " ", ""]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_many_texts_are_encoded_at_once_and_each_piece_once(tokenizer_path):
    tokenizer, encoded = Tokenizer.from_file(tokenizer_path), []
    encoder = token_files.WordEncoder(tokenizer)
    encode_piece = encoder._encode_piece
    encoder._encode_piece = lambda piece: encoded.append(piece) or encode_piece(piece)
    texts = ["left out", "ends with spaces  ", "the end.\nThe next, the end;\nThe last", None, "", "été, Été.\nIt's 12\u00a0km", "\n", "'s x", "end.\nThe end"]
    for _ in range(2):
        found = encoder.encode_all(pa.array(texts).slice(1)).to_pylist()
        assert [np.frombuffer(f, "<u2").tolist() for f in found] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts[1:]]
    assert len(encoded) == len(set(encoded))


@pytest.mark.parametrize("numbers", [[], [0], [7], [0] * 600, list(range(1_000)), [5, 5, 2**40, 2**63 - 1], sorted(random.Random(2).choices(range(10**6), k=700))])
def test_rising_lists_return_every_number(numbers):
    packed = token_files.RisingList.pack(np.array(numbers, np.uint64))
    found = token_files.RisingList(memoryview(packed))
    assert found.all().tolist() == numbers and [found[i] for i in range(len(numbers))] == numbers
    if numbers == list(range(1_000)):
        assert len(packed) < 1_000  # two to three bits a number


def test_files_hold_all_documents_in_order(spark, tokenizer_path, workdir, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 300)
    rnd = random.Random(3)
    rows = [(rnd.randrange(-500, 500), f"word {i} " * rnd.randrange(30), "x") for i in range(300)] + [(None, "no id", "x"), (7, None, None), (8, "", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start string").repartition(4)
    token_files.write_token_files(docs, tokenizer_path, workdir)
    assert len([f for f in os.listdir(workdir) if f.endswith(".ids")]) > 5
    found = sorted(token_files.read_boundaries(spark, workdir).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    sums = lambda text: (len(ids := [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]), zlib.crc32(np.array(ids, "<u4").tobytes()))
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found) == sorted((str(i), *sums(text)) for i, text, _ in rows)


def test_one_document_is_read_by_its_place():
    data = token_files.pack_file([None, -3, 9], [2, 1, 3], np.array([4, 0, 0, 8, 9, 0], "<u2").tobytes(), 2)
    file = token_files.TokenFile(data)
    assert file.doc_ids() == [None, -3, 9] and [file.document(i).tolist() for i in range(3)] == [[4, 0], [0], [8, 9, 0]]


def test_an_empty_table_gives_an_empty_folder(spark, tokenizer_path, workdir):
    folder = os.path.join(workdir, "none")
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer_path, folder)
    assert token_files.read_boundaries(spark, folder).count() == 0
