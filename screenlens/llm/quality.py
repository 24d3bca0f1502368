"""Text quality by compression: which dictionary, built from good or from bad text, shortens a text more.

Pairs of Zstandard dictionaries are trained on labelled texts. A text is
compressed with both of a pair in blocks, so that its length does not matter;
the difference of the compressed sizes, normalised by the text's size and by the
compressed size, and the compression itself (repetition is a fault of its own)
become a probability by logistic regression on labelled texts that the
dictionaries have not seen. Each pair learns from other texts and the median
counts, so that a passage which one dictionary happens to hold decides nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm.common import map_slices

#: Labelled texts of each label that the driver reads to fit the model, and the longest it takes (characters).
SAMPLE_TEXTS = 3_000
SAMPLE_CHARS = 20_000
#: Size of each dictionary, and of the blocks a text is compressed in (bytes).
DICTIONARY_BYTES = 112_640
BLOCK_BYTES = 4_096
LEVEL = 3
#: Pairs of dictionaries.
PAIRS = 3
#: Texts with at least this score are good.
GOOD_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Pairs of trained dictionaries (good, bad), weights of the features, and the share of good texts among the labelled."""

    dictionaries: tuple[tuple[bytes, bytes], ...]
    weights: tuple[float, ...]
    good_share: float


@lru_cache(2 * PAIRS)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=shared, write_content_size=False, write_dict_id=False)


def _features(text: str, dictionaries: tuple[tuple[bytes, bytes], ...]) -> np.ndarray:
    data = text.encode()
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    size = lambda dictionary: sum(map(len, map(_compressor(dictionary).compress, blocks)))
    sizes = np.array([[size(good), size(bad)] for good, bad in dictionaries])
    difference, total = np.median(sizes[:, 0] - sizes[:, 1]), np.median(sizes.sum(axis=1))
    ratio = total / 2 / len(data)
    return np.array([1.0, 10 * difference / len(data), 10 * difference / total, ratio, ratio * ratio, 1 / (1 + len(data) / 100)])


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Newton's method for ridge-regularised logistic regression."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``docs (doc_id, text)`` and ``labels (doc_id, quality)``, where quality 1 is good and 0 bad.

    At most :data:`SAMPLE_TEXTS` texts of each label are read, chosen by a hash
    of their id. Rows with a NULL label or text are no examples. Where a label
    has fewer than thirty texts, the model only knows the share of good labels.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    counts = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_TEXTS) for q in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    sample = rows.where(F.length("text").between(1, SAMPLE_CHARS)).select("text", "quality", F.xxhash64("doc_id").alias("order")).collect()
    texts = {q: [r.text for r in sorted(sample, key=lambda r: (r.order, r.text)) if r.quality == q] for q in (0, 1)}
    if min(map(len, texts.values())) < 10 * PAIRS:
        return QualityModel((), (), share)
    dictionaries = tuple(tuple(_dictionary(texts[q][::2][i::PAIRS]) for q in (1, 0)) for i in range(PAIRS))
    x = np.array([_features(t, dictionaries) for q in (0, 1) for t in texts[q][1::2]])
    y = np.repeat([0.0, 1.0], [len(texts[q][1::2]) for q in (0, 1)])
    weights = _fit_logistic(x, y)
    seen = len(texts[1][1::2]) / len(y)  # the sample holds more bad texts than the labels do
    weights[0] += np.log(share / (1 - share)) - np.log(seen / (1 - seen))
    return QualityModel(dictionaries, tuple(weights), share)


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary trained on blocks of the texts; with too little text for training, the text itself."""
    blocks = [data[i : i + BLOCK_BYTES] for data in (t.encode() for t in texts) for i in range(0, len(data), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add the probability that ``text`` is good to each row, as ``name``; a column of that name is replaced.

    NULL and empty texts get the share of good texts among the labelled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        scores = [float(1 / (1 + np.exp(-np.clip(np.dot(_features(t, model.dictionaries), model.weights), -30, 30)))) if t and model.weights else model.good_share for t in batch["text"].to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, name])

    rows = docs.drop(name)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return map_slices(rows, score, f"{fields}, `{name}` double")


def is_held_out(doc_id) -> Column:
    """Documents whose labels are kept for testing: a fifth, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model fitted on all labels that are not held out."""
    return fit_quality_model(docs, labels.where(~is_held_out("doc_id")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score as good, columns unchanged.

    NULL and empty texts score like the average labelled document; repeated
    rows stay or go together.
    """
    name = "_".join(["score", *docs.columns])  # a column that the documents don't have
    return score_quality(docs, quality_model(docs, labels), name).where(F.col(name) >= GOOD_SCORE).select(*docs.columns)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict for each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
