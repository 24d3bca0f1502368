"""Score texts by a log-bilinear neural language model.

Word counts come from all training texts. The most frequent words are the
classes of the network, and all others share one class. The network predicts a class from the two before it: the score of class
w after u and v is ``b[w] + q[w] . (r1[u] + r2[v])``. Every partition trains a
copy by noise-contrastive estimation on all of its texts, and the copies are
averaged. As the two contexts add up in the exponent, one matrix product gives
the normalising sum of every pair of contexts, so that each token has a true
probability.

A second level tells the words of the shared class apart. Each of them, however
many the corpus has, gets a vector of its own: after a context c its share is
``(n + 0.1) * exp(q[w] . r[c])``, divided by the sum over all of these words.
Contexts are groups of frequent words after which similar words follow; what
counts is the last frequent word before. As the context vectors are fixed by
then, the vectors of different words do not depend on each other and are
estimated where Spark has brought their counts together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm.common import map_slices
from screenlens.llm.shingles import word_hashes
from screenlens.session import cut_lineage, ship_package

#: Words that are classes of their own; two more classes are the end of a text and all other words.
CLASS_WORDS = 1_022
#: Most frequent words whose counts are broadcast; the counts of all others are joined.
FREQUENT_WORDS = 300_000
#: What is added to each word's count.
SMOOTHING = 0.1
DIMENSIONS = 16
#: Positions per training step, noise classes they share, and the step size.
BATCH = 1_024
NOISE = 64
#: Texts, about, but no more than a tenth, that the driver reads one by one to train the network from which all partitions start.
START_TEXTS = 4_000
STEP = 0.2
#: Contexts in which the words of the shared class are told apart, the dimensions of these words' vectors, and how strongly they are drawn to zero.
CONTEXTS = 16
WORD_DIMENSIONS = 8
DECAY = 0.5
#: Texts counted together before their counts are shuffled.
COUNTED_TEXTS = 4_096

END, OTHER = 0, 1
#: Stands for the end of a text among the hashes of words.
END_HASH = -1


def _tokens(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, and the end."""
    return np.append(word_hashes(text or "").view(np.int64), END_HASH)


def count_tokens(texts: DataFrame) -> DataFrame:
    """``(token, n)``: how often each word, by its hash, and the end occur in ``texts (text)``."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, COUNTED_TEXTS):
                found = [_tokens(t) for t in batch["text"].slice(start, COUNTED_TEXTS).to_pylist()]
                tokens, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts.astype(np.int64))], ["token", "n"])

    return texts.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Frequent tokens in the order of their hash, with their counts and classes; totals over all training tokens."""

    tokens: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_counts: np.ndarray
    n_tokens: int
    n_distinct: int

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token in the table, and whether it is there."""
        place = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return place, self.tokens[place] == tokens

    def classes_of(self, tokens: np.ndarray) -> np.ndarray:
        place, known = self.find(tokens)
        return np.where(known, self.classes[place], OTHER)

    @property
    def mass(self) -> float:
        """Smoothed count of all tokens, one unseen word included."""
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)


def most_frequent(words: DataFrame, column: str) -> pa.Table:
    """``token`` and ``column`` of the most frequent ``words (token, n)``, most frequent first.

    A task picks them: collecting an ordered limit would send the driver as many words from every partition.
    """
    return cut_lineage(words.orderBy(F.desc("n"), "token").limit(FREQUENT_WORDS).select("token", column)).toArrow()


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    rows = most_frequent(counts.where(F.col("token") != END_HASH), "n")
    ends = counts.where(F.col("token") == END_HASH).first()
    tokens = np.append(rows["token"].to_numpy(), END_HASH)
    n = np.append(rows["n"].to_numpy(), ends.n if ends else 0)
    classes = np.where(np.arange(len(tokens)) < CLASS_WORDS, np.arange(len(tokens)) + 2, OTHER)
    classes[-1] = END
    own = np.full(CLASS_WORDS + 2, SMOOTHING)
    np.add.at(own, classes[classes != OTHER], n[classes != OTHER])
    own[OTHER] = max(totals.n + SMOOTHING * (totals.v + 1) - (n[classes != OTHER] + SMOOTHING).sum(), SMOOTHING)
    order = np.argsort(tokens)
    return Vocabulary(tokens[order], n[order], classes[order], own, totals.n, totals.v)


class Network:
    """Parameters ``q``, ``r1`` and ``r2`` (a row per class) and ``b``, in one array of a column each."""

    def __init__(self, class_counts: np.ndarray, start: Network | None = None):
        random = np.random.default_rng(7)
        share = class_counts / class_counts.sum()
        self.noise, self.log_noise = share, np.log(share).astype(np.float32)  # steps stay in single precision
        vectors = random.normal(0, 0.1, (3, len(share), DIMENSIONS)).astype(np.float32)
        self.parameters = [*vectors, self.log_noise[:, None].copy()]
        self._squares = [np.full_like(p, 1e-2) for p in self.parameters]
        self._random = random
        self._waiting: list[np.ndarray] = []
        if start:
            self.parameters = [p.copy() for p in start.parameters]
            self._squares = [s.copy() for s in start._squares]

    def _descend(self, rows: np.ndarray, gradients: dict[int, np.ndarray]) -> None:
        """Adagrad step on some rows of the parameters named by number; each row is given once for every time it was used."""
        order = np.argsort(rows.astype(np.int16), kind="stable")  # short integers are sorted by radix
        rows = rows[order]
        first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        used, times = rows[first], np.concatenate([first[1:], [len(rows)]]) - first
        scale = 1 / np.sqrt(times.astype(np.float32))[:, None]
        for which, gradient in gradients.items():
            total = np.add.reduceat(gradient[order], first, axis=0) * scale
            squares = self._squares[which][used] + total * total
            self._squares[which][used] = squares
            self.parameters[which][used] += STEP * total / np.sqrt(squares)

    def read(self, classes: np.ndarray | None) -> None:
        """Train on single texts once they fill some steps; None trains on what is left."""
        if classes is not None:
            self._waiting.append(classes)
        if self._waiting and (classes is None or sum(map(len, self._waiting)) >= 8 * BATCH):
            self.train(np.concatenate(self._waiting))
            self._waiting = []

    def train(self, classes: np.ndarray) -> None:
        """One pass over a run of classes by noise-contrastive estimation; a step's positions share their noise."""
        q, r1, r2, b = self.parameters
        padded = np.concatenate([[END, END], classes])
        for start in range(0, len(classes), BATCH):
            word = classes[start : start + BATCH]
            u, v = padded[start + 1 : start + 1 + len(word)], padded[start : start + len(word)]
            v = np.where(u == END, END, v)
            noise = self._random.choice(len(self.noise), NOISE, p=self.noise)
            context = r1[u] + r2[v]
            surprise = lambda score, w: 1 / (1 + np.exp(np.clip(score - self.log_noise[w] - math.log(NOISE), -30, 30)))
            up = surprise((q[word] * context).sum(axis=1) + b[word, 0], word).astype(np.float32)
            down = (surprise(context @ q[noise].T + b[noise, 0], noise) - 1).astype(np.float32)
            to_context = up[:, None] * q[word] + down @ q[noise]
            words = np.concatenate([word, noise])
            self._descend(words, {0: np.concatenate([up[:, None] * context, down.T @ context]), 3: np.concatenate([up, down.sum(axis=0)])[:, None]})
            self._descend(u, {1: to_context})
            self._descend(v, {2: to_context})


def train_network(texts: DataFrame, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Average of the networks that the partitions of ``texts (doc_id, text)`` train, weighted by their tokens.

    All start from one network that has seen about :data:`START_TEXTS` texts:
    networks that grow apart from the beginning have no meaningful average.
    """
    ship_package(texts.sparkSession)
    total = max(1, vocabulary.counts[vocabulary.tokens == END_HASH].sum())
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < min(0.1, START_TEXTS / total) * 1_000_000
    start = Network(vocabulary.class_counts)
    few = cut_lineage(texts.where(chosen).select("text"))  # all partitions are searched at once
    for row in few.coalesce(1).toLocalIterator():
        start.read(vocabulary.classes_of(_tokens(row.text)))
    start.read(None)
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, start))
    shapes = [p.shape for p in Network(vocabulary.class_counts).parameters]

    def packed(total: np.ndarray, weight: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([weight], pa.int64())], ["network", "weight"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared.value
        network, weight = Network(known.class_counts, start), 0
        for batch in batches:
            for start in range(0, batch.num_rows, COUNTED_TEXTS):
                found = [_tokens(t) for t in batch["text"].slice(start, COUNTED_TEXTS).to_pylist()]
                classes = known.classes_of(np.concatenate(found))
                network.train(classes)
                weight += len(classes)
        if weight:
            yield packed(np.concatenate([p.ravel() for p in network.parameters]).astype(np.float64) * weight, weight)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight = 0.0, 0
        for batch in batches:
            for network, n in zip(batch["network"], batch["weight"].to_pylist()):
                total, weight = total + np.frombuffer(network.as_py()), weight + n
        if weight:
            yield packed(total, weight)

    trained = texts.select("text").mapInArrow(train, "network binary, weight bigint")
    groups = max(1, math.isqrt(texts.rdd.getNumPartitions()))
    sums = trained.repartition(groups).mapInArrow(add, "network binary, weight bigint").collect()  # a few networks of fixed size
    if not sums:
        return start.parameters
    mean = sum(np.frombuffer(s.network) for s in sums) / sum(s.weight for s in sums)
    cuts = np.cumsum([math.prod(s) for s in shapes])[:-1]
    return [part.reshape(shape).astype(np.float32) for part, shape in zip(np.split(mean, cuts), shapes)]


def group_contexts(parameters: list[np.ndarray], class_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of each class by its context vectors (k-means), and a short vector of unit length, about, for each group."""
    vectors = np.hstack(parameters[1:3]).astype(np.float64)
    centres = vectors[np.argsort(-class_counts, kind="stable")[:CONTEXTS]].copy()
    for _ in range(20):
        groups = ((vectors[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for group in np.unique(groups):
            centres[group] = np.average(vectors[groups == group], axis=0, weights=class_counts[groups == group])
    centres -= np.average(vectors, axis=0, weights=class_counts)
    own, size, _ = np.linalg.svd(centres, full_matrices=False)
    short = (own * size)[:, :WORD_DIMENSIONS]  # the directions in which the groups differ most
    return groups, short / max(np.sqrt((short**2).sum(axis=1).mean()), 1e-9)


def _contexts(classes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Context of each token in a run of texts: the group of the last class before it that is not the shared one."""
    last = np.maximum.accumulate(np.where(classes == OTHER, 0, np.arange(1, len(classes) + 1)))
    return groups[np.append(END, classes)[np.append(0, last[:-1])]]


def word_gains(uses: np.ndarray, totals: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """``q[w] . r[c]`` for words (rows) and contexts (columns), from how often each word occurs in each context.

    Noise-contrastive estimation whose noise words come up in every context as
    often as in the whole text; their expected counts stand in for a sample.
    """
    keys = uses.astype(np.uint64) @ np.random.default_rng(11).integers(1 << 63, size=len(totals), dtype=np.uint64)
    _, first, kind = np.unique(keys, return_index=True, return_inverse=True)  # most words are rare, and many rare words alike
    kinds = uses[first]
    noise = NOISE * np.outer(kinds.sum(axis=1), totals / max(totals.sum(), 1))
    size = contexts.shape[1]
    products = (contexts[:, :, None] * contexts[:, None]).reshape(len(contexts), -1)
    vectors = np.zeros((len(kinds), size))
    for _ in range(12):
        true = 1 / (1 + NOISE * np.exp(-vectors @ contexts.T))
        slope = (kinds * (1 - true) - noise * true) @ contexts - DECAY * vectors
        bend = (((kinds + noise) * true * (1 - true)) @ products).reshape(-1, size, size) + DECAY * np.eye(size)
        step = np.linalg.solve(bend, slope[:, :, None])[:, :, 0]
        longest = np.abs(step @ contexts.T).max(axis=1, initial=0)
        vectors += step / np.maximum(1, longest)[:, None]
        if longest.max(initial=0) < 1e-3:
            break
    return (vectors @ contexts.T)[kind]


def learn_rare_words(texts: DataFrame, vocabulary: Vocabulary, groups: np.ndarray, contexts: np.ndarray) -> DataFrame:
    """``(token, n, gains)`` for every word of the shared class in ``texts (text)``; ``gains`` has a log10 factor for each context."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, COUNTED_TEXTS):
                tokens = np.concatenate([_tokens(t) for t in batch["text"].slice(start, COUNTED_TEXTS).to_pylist()])
                classes = shared.value.classes_of(tokens)
                rare = classes == OTHER
                found, place = np.unique(tokens[rare], return_inverse=True)
                uses, counts = np.unique(place * CONTEXTS + _contexts(classes, groups)[rare], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[uses // CONTEXTS]), pa.array((uses % CONTEXTS).astype(np.int32)), pa.array(counts.astype(np.int64))], ["token", "context", "n"]
                )

    in_context = [F.sum(F.when(F.col("context") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in range(CONTEXTS)]
    counted = cut_lineage(texts.select("text").mapInArrow(count, "token bigint, context int, n bigint").groupBy("token").agg(*in_context))
    totals = np.array([n or 0 for n in counted.agg(*(F.sum(f"n{c}") for c in range(CONTEXTS))).first()], np.float64)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = np.column_stack([batch[f"n{c}"].to_numpy() for c in range(CONTEXTS)])
            gains = (word_gains(uses, totals, contexts) / math.log(10)).astype(np.float32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, gains.size + 1, CONTEXTS, dtype=np.int32)), pa.array(gains.ravel()))
            yield pa.RecordBatch.from_arrays([batch["token"], pa.array(uses.sum(axis=1)), lists], ["token", "n", "gains"])

    return cut_lineage(counted.mapInArrow(learn, "token bigint, n bigint, gains array<float>"))


def _frequent_gains(words: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Gains of the tokens in the vocabulary, a row each; classes of their own have none."""
    rows = most_frequent(words, "gains")
    gains = np.zeros((len(vocabulary.tokens), CONTEXTS), np.float32)
    place, found = vocabulary.find(rows["token"].to_numpy())
    gains[place[found]] = rows["gains"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, CONTEXTS)[found]
    return gains


def _log_sums(words: DataFrame) -> np.ndarray:
    """Log10 of what the shares of all words of the shared class, and one unseen word, add up to in each context."""
    share = lambda c: (F.col("n") + SMOOTHING) * F.pow(F.lit(10.0), F.get("gains", F.lit(c)))
    return np.log10([(total or 0) + SMOOTHING for total in words.agg(*(F.sum(share(c)) for c in range(CONTEXTS))).first()])


@lru_cache(1)
def _tables(key: int, load: Callable[[], list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of each class after each context class, for both contexts, and the log of the normalising sums."""
    q, r1, r2, b = (p.astype(np.float64) for p in load())
    first, second = r1 @ q.T + b[:, 0], r2 @ q.T
    top_1, top_2 = first.max(axis=1, keepdims=True), second.max(axis=1, keepdims=True)
    sums = np.log(np.exp(first - top_1) @ np.exp(second - top_2).T) + top_1 + top_2.T
    return tuple((t / math.log(10)).astype(np.float32) for t in (first, second, sums))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for each row of ``docs (doc_id, text)``.

    The model learns from the rows for which ``training`` holds. Scores are
    log10 probabilities of the whole text and its end: ``base_score`` by
    smoothed word counts alone, ``score`` by both levels of the network. NULL and empty texts
    are only an end; repeated rows each count and each give a row; other
    columns are ignored. Without any training text all words are alike.
    """
    examples = docs.where(training).select("doc_id", "text")
    vocabulary = build_vocabulary(cut_lineage(count_tokens(examples)))
    parameters = train_network(examples, vocabulary)
    groups, contexts = group_contexts(parameters, vocabulary.class_counts)
    words = learn_rare_words(examples, vocabulary, groups, contexts)
    log_sums = _log_sums(words)
    context = docs.sparkSession.sparkContext
    shared, network = context.broadcast((vocabulary, _frequent_gains(words, vocabulary))), context.broadcast(parameters)
    version = hash(parameters[0].tobytes())

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, gains = shared.value
        first, second, sums = _tables(version, _Loader(network))
        logs = np.log10(known.counts + SMOOTHING)
        rows, rare, rare_after = [], [], []
        for text in batch["text"].to_pylist():
            tokens = _tokens(text)
            place, found = known.find(tokens)
            classes = np.where(found, known.classes[place], OTHER)
            u, v = np.append(END, classes[:-1]), np.concatenate([[END, END], classes[:-2]])[: len(classes)]
            counted = logs[place[found]]
            chance = (first[u, classes] + second[v, classes] - sums[u, v]).sum(dtype=np.float64)
            after = _contexts(classes, groups)
            chance += counted[classes[found] == OTHER].sum() + gains[place[found], after[found]].sum(dtype=np.float64) - log_sums[after[classes == OTHER]].sum()
            rows.append((len(tokens), int((known.counts[place[found]] > 0).sum()), counted.sum(), chance))
            rare.append(tokens[~found])
            rare_after.append(after[~found])
        columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
        lists = [pa.array(rare, pa.list_(pa.int64())), pa.array(rare_after, pa.list_(pa.int32()))]
        return pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], *columns, *lists], names)

    names = ["row", "doc_id", "n_tokens", "known", "counted", "chance", "token", "context"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = cut_lineage(map_slices(rows, score, f"row bigint, doc_id {kind}, n_tokens bigint, known bigint, counted double, chance double, token array<bigint>, context array<int>"))
    joined = scored.select("row", F.inline(F.arrays_zip("token", "context"))).join(words, "token", "left")
    added = joined.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_counted"), F.sum(F.get("gains", "context")).alias("rare_gained"), F.count("n").alias("rare_known")
    )
    rare_counted, rare_gained = F.coalesce("rare_counted", F.lit(0.0)), F.coalesce("rare_gained", F.lit(0.0))
    return scored.join(added, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + rare_counted - F.col("n_tokens") * math.log10(vocabulary.mass)).alias("base_score"),
        (F.col("chance") + rare_counted + rare_gained).alias("score"),
    )


class _Loader:
    """Reads the broadcast network when its tables are not at hand; all loaders are equal, so that they may be a cache key."""

    def __init__(self, network):
        self._network = network

    def __call__(self) -> list[np.ndarray]:
        return self._network.value

    def __eq__(self, other) -> bool:
        return isinstance(other, _Loader)

    def __hash__(self) -> int:
        return 0


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents, a tenth of which the model has not seen."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
