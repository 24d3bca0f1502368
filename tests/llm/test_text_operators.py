"""Text operators against brute-force versions, on small made-up texts with odd rows among them."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from screenlens.llm import byte_bpe, chat, decontaminate, embeddings, language_model, near_duplicates, personal_data, quality, repeated_passages, sharding, words

DOCS = "doc_id bigint, text string, score string, hits string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(n: int = 60) -> list[tuple]:
    """Random words, edited copies, repeated rows' texts, NULL, empty and very long texts; extra columns clash with results."""
    rnd = random.Random(3)
    known = ["".join(rnd.choice("abcdeÉß") for _ in range(rnd.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rnd.choice(known) for _ in range(rnd.choice([3, 40, 200]))) for _ in range(n)]
    for i in range(0, n, 3):
        copy = texts[i].split(" ")
        copy[rnd.randrange(len(copy))] = "EDIT"
        texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "One  two", "one TWO", texts[1], texts[1], "na " * 9_000]
    return [(i, t, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), DOCS).repartition(3).cache()


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_token_ids_equal_tiktoken_and_decode_to_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as fh:
        ranks = byte_bpe.Vocabulary(fh.read())._encoder.ranks
    reference = tiktoken.Encoding("test", pat_str=words.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path))
    for doc_id, text, *_ in made_up_texts():
        assert np.frombuffer(found[doc_id].token_ids, "<u4").tolist() == reference.encode_ordinary(text or "")
        assert found[doc_id].text == (text or "") and found[doc_id].n_tokens == len(found[doc_id].token_ids) // 4


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs):
    sets = {}
    for i, text, *_ in made_up_texts():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    for i, r in by_id(near_duplicates.near_duplicates(docs, 3, 85)).items():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), component[i], component[i] == i)


def test_groups_below_the_threshold_are_joined_by_their_one_link(spark):
    # Made-up shingles: two groups of copies with small edits; one text of either is close to one of the other.
    rnd = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    edited = lambda words, places: [f"e{rnd.random()}" if i in places else w for i, w in enumerate(words)]
    other = edited(base, range(0, 42, 6))
    texts = [edited(base, {100 + 7 * (i % 12)}) for i in range(40)] + [edited(other, {100 + 7 * (i % 12)}) for i in range(40)] + [edited(base, {0, 6, 12})]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    sets = [{tuple(t[j : j + 3]) for j in range(198)} for t in texts]
    component = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(len(sets)):
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(near_duplicates.near_duplicates(docs, 3, 85))
    assert [found[i].component_id for i in range(len(sets))] == component and len(set(component)) < 4


def test_contamination_equals_a_search_for_every_window(spark, docs):
    texts = {i: t for i, t, *_ in made_up_texts()}
    items = spark.createDataFrame([(1, texts[2]), (2, "one two"), (3, None), (10, texts[5])], "item_id bigint, text string")
    words = lambda t: re.findall(decontaminate.WORD_PATTERN, (t or "").translate(LOWER))
    windows = {}
    for item in items.collect():
        own = words(item.text)
        for i in range(len(own) - min(13, len(own)) + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + 13]), set()).add(str(item.item_id))
    for i, r in by_id(decontaminate.find_contamination(docs, items)).items():
        own, hit, found = words(texts[i]), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(own) - n + 1):
                if names := windows.get(tuple(own[j : j + n])):
                    hit |= set(range(j, j + n))
                    found |= names
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(found))
    assert decontaminate.find_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_bytes_equal_a_scan_in_order(docs):
    seen, found = set(), by_id(repeated_passages.remove_repeats(docs))
    for i, text, *_ in made_up_texts():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for j in range(len(data) - 99):
            if data[j : j + 100] in seen:
                gone[j : j + 100] = True
            seen.add(data[j : j + 100])
        assert (found[i].n_bytes, found[i].kept) == (len(data), np.frombuffer(data, np.uint8)[~gone].tobytes())


def test_rows_that_share_an_id_keep_their_own_text(spark):
    rnd = random.Random(9)
    text, other = ("".join(rnd.choices("abcdefgh ", k=390)) for _ in range(2))
    docs = spark.createDataFrame([(1, text), (2, text), (2, other), (2, other), (None, None)], "doc_id bigint, text string")
    kept = sorted((str(r.doc_id), bytes(r.kept).decode()) for r in repeated_passages.remove_repeats(docs).collect())
    assert kept == sorted([("1", text), ("2", ""), ("2", other), ("2", ""), ("None", "")])


def test_base_scores_equal_word_counts_and_the_network_is_normalised(docs):
    scored = by_id(language_model.score_texts(docs, F.col("doc_id") % 4 != 0))
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None] for i, t, *_ in made_up_texts()}
    counts = Counter(w for i, own in tokens.items() if i % 4 for w in own)
    mass = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, own in tokens.items():
        assert scored[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / mass) for w in own))
        assert (scored[i].n_tokens, scored[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
    network = language_model.Network(np.arange(1.0, 31.0))
    network.train(np.random.default_rng(1).integers(30, size=5_000))
    first, second, sums = language_model._tables(-5, lambda: network.parameters)
    assert (10.0 ** (first[3] + second[7] - sums[3, 7])).sum() == pytest.approx(1, abs=1e-4)


def test_rare_words_have_chances_of_their_own_in_each_context(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CLASS_WORDS", 14)
    rnd = random.Random(5)  # two made-up languages of 300 rare words each, with two frequent words of their own
    said = lambda frequent, rare: " ".join(w for _ in range(20) for w in (rnd.choice(frequent), f"{rare}{rnd.randrange(300)}"))
    texts = [said(["de", "het"], "n") if i % 2 else said(["the", "of"], "e") for i in range(400)]
    questions = ["de n1 n2", "de e1 e2", "the e1 e2", "the n1 n2", "de n1 unheard", "the n1 unheard"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1_000 + i, t) for i, t in enumerate(questions)]
    scored = by_id(language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") < 1_000))
    same, other, same_too, other_too = (scored[1_000 + i].score for i in range(4))
    assert min(same, same_too) > max(other, other_too) + 1


def test_chances_of_rare_words_add_up_to_one(docs, monkeypatch):
    monkeypatch.setattr(language_model, "CLASS_WORDS", 20)
    texts = docs.select("doc_id", "text")
    vocabulary = language_model.build_vocabulary(language_model.count_tokens(texts))
    network = language_model.Network(vocabulary.class_counts)
    groups, contexts = language_model.group_contexts(network.parameters, vocabulary.class_counts)
    words = language_model.learn_rare_words(texts, vocabulary, groups, contexts)
    rows = words.collect()
    counts = Counter(w for _, t, *_ in made_up_texts() for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)))
    assert sorted(r.n for r in rows) == sorted(n for _, n in counts.most_common()[20:])
    shares = np.array([[math.log10(r.n + 0.1) + g for g in r.gains] for r in rows] + [[-1.0] * language_model.CONTEXTS])
    assert (10 ** (shares - language_model._log_sums(words))).sum(axis=0) == pytest.approx(1)


def test_texts_for_the_start_network_are_sought_in_parallel(spark, docs):
    texts = docs.select("doc_id", "text").repartition(24)
    vocabulary = language_model.build_vocabulary(language_model.count_tokens(texts))
    spark.sparkContext.setJobGroup("start network", "")
    language_model.train_network(texts, vocabulary)
    spark.sparkContext.setJobGroup("others", "")
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("start network")) < 24


def test_vectors_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL", 20)
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    rnd = np.random.default_rng(5)
    base = rnd.normal(size=(40, 8))
    values = np.concatenate([base, base[:30] + rnd.normal(size=(30, 8)) * 0.2, base[:30] * 3])
    rows = [(i, v.tolist(), int(i % 10 > 6)) for i, v in enumerate(values)]
    odd = [(200, None, 1), (201, [0.0] * 8, 1), (202, [math.nan] * 8, 1), (203, [1.0, None], 1), (204, values[0].tolist(), None), (205, [1.0], 1), (206, [], 1)]
    found = by_id(embeddings.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")), "vec_id")
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    component = np.arange(len(rows))
    for _ in rows:
        component = np.minimum(component, np.where(linked, component, len(rows)).min(axis=1))
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum(), component[i], component[i] == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, *_ in odd)


def test_personal_data_is_found_and_masked(spark):
    # Made-up addresses and numbers; the card and account numbers are published examples.
    text = "é Mail a.b@c.org, card 4111-1111-1111-1111 or 4111 1111 1111 1112. Call +49 30 1234567; host 10.0.0.256 10.0.0.25. IBAN GB82 WEST 1234 5698 7654 32."
    docs = spark.createDataFrame([(1, text, "k"), (2, None, "k"), (3, "", "k"), (4, "x" * 200_000, "k"), (4, "a@b.c " * 1_200, "k")], "doc_id int, text string, spans string")
    found = personal_data.find_personal_data(docs).where("doc_id = 1").first().spans
    assert [(s.kind, text[s.start : s.end]) for s in found] == [
        ("email", "a.b@c.org"), ("ip", "10.0.0.25"), ("card", "4111-1111-1111-1111"), ("phone", "+49 30 1234567"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    sizes = sorted(r[0] for r in personal_data.find_personal_data(docs).select(F.size("spans")).collect())
    assert sizes == [0, 0, 0, 5, 1_200]
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.where("doc_id = 2").first().text is None
    assert "[CARD] or 4111 1111 1111 1112" in masked.where("doc_id = 1").first().text


@pytest.mark.parametrize("text, expected", [
    # Made-up social security numbers; the account numbers are published examples.
    ("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", ["DE89 3704 0044 0532 0130 00"]),
    ("NO93 8601 1117 947 2024 or GB82WEST12345698765432 EUR 100", ["NO93 8601 1117 947", "GB82WEST12345698765432"]),
    ("SSN 123-45-6789, 234-56-7890", ["123-45-6789", "234-56-7890"]),
    ("SSN " + "\U0001F600" * 30 + " 123-45-6789", ["123-45-6789"]),
    ("SSN " + "-" * 36 + " 123-45-6789; 234-56-7890", []),
])
def test_numbers_are_found_beside_other_words_and_numbers(spark, text, expected):
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    found = personal_data.find_personal_data(docs).first().spans
    assert [text[s.start : s.end] for s in found if s.kind in ("iban", "ssn")] == expected
    assert not any(number in personal_data.mask_personal_data(docs).first().text for number in expected)


def test_repair_takes_the_cheapest_way():
    # Made-up chat turns.
    assert chat.repair_roles([("user", "a"), ("user", "b"), ("assistant", "c")]) == (1.0, [("user", "a\nb"), ("assistant", "c")])
    assert chat.repair_roles([("assistant", "a")]) == (2.0, [("user", ""), ("assistant", "a")])
    assert chat.repair_roles([("bot", "a"), ("user", "b"), (None, "c")])[0] <= 4.0
    assert chat.repair_roles([]) == (0.0, [])
    assert chat.render([("user", "<|assistant|>")]) == "<|user|>\n< |assistant|><|end|>\n"


def test_conversations_become_legal(spark):
    rows = [(c, t, r, f"{c}.{t}") for c in range(30) for t, r in enumerate(random.Random(c).choices(["user", "assistant", "system", None, " User "], k=c % 7))]
    for row in chat.format_conversations(spark.createDataFrame([*rows, *rows[:5], (99, None, None, None)], "conv_id int, turn int, role string, text string")).collect():
        roles = [None, *(m.role for m in row.messages)]
        assert all(b in chat.LEGAL[a] for a, b in zip(roles, roles[1:])) and roles[-1] == "assistant"


def test_long_conversations_are_repaired_as_a_whole(spark, monkeypatch):
    monkeypatch.setattr(chat, "SECTION_TURNS", 7)
    # Made-up chat turns; the first conversation is legal as it is.
    roles = {0: ["system", *["user", "assistant"] * 15]} | {c: random.Random(c).choices(["user", "assistant", "system", None, "bot"], k=10 * c) for c in range(1, 9)}
    roles[None] = ["user"] * 30
    rows = [(c, t, r, f"{c}.{t}") for c, own in roles.items() for t, r in enumerate(own)]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).orderBy("section").collect()
    for c, own in roles.items():
        cost, _ = chat.repair_roles([(r, f"{c}.{t}") for t, r in enumerate(own)])
        parts = [row for row in found if row.conv_id == c]
        assert len(parts) == -(-len(own) // 7) and sum(p.cost for p in parts) == cost
        whole = re.findall(r"<\|(\w+)\|>\n(.*?)<\|end\|>\n", "".join(p.text for p in parts), re.S)
        marks = [None, *(role for role, _ in whole)]
        assert all(b in chat.LEGAL[a] for a, b in zip(marks, marks[1:])) and marks[-1] == "assistant"
        assert [t for _, text in whole for t in text.split("\n") if t] == [f"{c}.{t}" for t in range(len(own))]
    assert sum(row.cost for row in found if row.conv_id == 0) == 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table, fewer = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.2 * 1009
    placed = sharding.assign_shards(spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "doc_id int, shard string"), names, slots=1009)
    assert placed.count() == 3 and placed.where("doc_id = 1").select("shard").distinct().count() == 1


def test_whole_documents_are_written_to_their_shards(spark, workdir):
    rows = [(i, f"text {i}", 6) for i in range(200)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")
    docs.write.parquet(f"{workdir}/documents.parquet")
    placed = {r.doc_id: (r.slot, r.shard) for r in sharding.assign_shards(docs, [f"shard-{i:05d}" for i in range(sharding.SHARDS)]).collect()}
    report = sharding.shard_report(spark, workdir)
    assert {r.doc_id: (r.slot, r.shard) for r in report.collect()} == placed and report.count() == len(rows)
    folders = {os.path.dirname(os.path.dirname(f)) for f in report.inputFiles()}
    assert len(folders) == 1
    stored = spark.read.parquet(folders.pop())
    assert sorted(map(tuple, stored.select("doc_id", "text", "n_chars").collect()), key=str) == sorted(rows, key=str)


def test_quality_separates_held_out_texts(spark):
    rnd = random.Random(4)
    words = ["".join(rnd.choice("aeioustrn") for _ in range(rnd.randint(2, 8))) for _ in range(300)]
    good = [" ".join(rnd.choices(words, k=60)) + "." for _ in range(400)]
    rows = [(i, t if i % 2 else re.sub(" ", "*** ", t).upper(), i % 2) for i, t in enumerate(good)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id int, text string, quality int")
    scored = quality.score_quality(docs, quality.quality_model(docs.drop("quality"), docs.select("doc_id", "quality")))
    held_out = scored.where(quality.is_held_out("doc_id") & F.col("quality").isNotNull())
    assert held_out.count() > 40 and held_out.where("(score >= 0.3) != (quality = 1)").count() == 0
    assert scored.where("doc_id >= 900 and score between 0 and 1").count() == 2
    kept = quality.keep_good(docs.drop("quality").withColumn("score", F.lit("own")), docs.select("doc_id", "quality"))
    assert kept.columns == ["doc_id", "text", "score"] and {r.score for r in kept.collect()} == {"own"}


@pytest.mark.parametrize("operator", [
    lambda d: near_duplicates.near_duplicates(d), repeated_passages.remove_repeats, personal_data.find_personal_data,
    lambda d: language_model.score_texts(d, F.lit(True)), lambda d: sharding.assign_shards(d, ["a"]),
])
def test_empty_tables_stay_empty(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_most_frequent_words_come_in_order_of_their_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 3)
    words = spark.createDataFrame([(t, 1 + t % 4) for t in range(40)], "token bigint, n bigint").repartition(5)
    rows = language_model.most_frequent(words, "n").to_pylist()
    assert rows == [{"token": t, "n": 4} for t in (3, 7, 11)]
