"""One probability per image from several sources of unequal reliability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weigh_answers(answers: DataFrame, sources: list[str], tolerance: float = 1e-10) -> tuple[DataFrame, DataFrame]:
    """Weigh yes/no answers by how reliable each source proves to be.

    ``answers`` has a boolean column per source, NULL where it gives no answer.
    Returns the rows with an answer, with ``n_answers`` and ``probability``
    added, and ``(source, hit_rate, false_rate)``: how often a source says yes to
    images that are, and that are not, what is asked for. Images with the same
    answers share a probability, so that only the few combinations of answers
    are counted, and the rates are found from these counts.
    """
    code = sum(F.coalesce(F.col(s).cast("int") + 1, F.lit(0)) * 3**i for i, s in enumerate(sources))
    coded = answers.withColumn("_answers", code).where("_answers > 0")
    counts = coded.groupBy("_answers").count().orderBy("_answers").collect()  # at most 3 ** sources rows
    codes, n = np.array([r[0] for r in counts], np.int64), np.array([r[1] for r in counts], np.float64)
    said = codes[:, None] // 3 ** np.arange(len(sources)) % 3
    yes, no = said == 2, said == 1
    p = yes.sum(axis=1) / np.maximum((yes | no).sum(axis=1), 1)

    def rates(weight: np.ndarray) -> np.ndarray:
        return (1 + weight @ yes) / (2 + weight @ (yes | no))

    while True:
        hit, false = rates(n * p), rates(n * (1 - p))
        mean = n @ p / max(n.sum(), 1)
        if_true, if_false = (np.where(yes, r, np.where(no, 1 - r, 1)).prod(axis=1) for r in (hit, false))
        before, p = p, mean * if_true / np.maximum(mean * if_true + (1 - mean) * if_false, 1e-300)
        if np.abs(p - before).max(initial=0) <= tolerance:
            break

    spark = answers.sparkSession
    weighed = spark.createDataFrame([(int(c), int(k), float(x)) for c, k, x in zip(codes, (yes | no).sum(axis=1), p)], "_answers int, n_answers int, probability double")
    found = coded.join(F.broadcast(weighed), "_answers").drop("_answers")
    return found, spark.createDataFrame([(s, float(h), float(f)) for s, h, f in zip(sources, hit, false)], "source string, hit_rate double, false_rate double")
