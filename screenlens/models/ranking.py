"""Batch scoring with a shipped ranking model: images in, class names ranked best first.

The model file is shipped to executors once with ``SparkContext.addFile`` and
loaded at most once per Python worker; images are scored in batches of a
bounded size. Results never depend on batch size or partitioning, and empty
partitions simply produce no rows.

A model is an object with ``predict(images)``, which takes a list of
``(height, width, 3)`` arrays in blue, green, red order and returns one row of
class scores per image, and ``rank(scores)``, which names the classes of each
row, best first. Its loader is a function of the model file's path, named
``module:function``; ship the module with ``--py-files``.

The bundled loader reads a linear head over pooled channel statistics from a
small JSON file::

    {"classes": [...], "pooling": "floor_mean" | "mean",
     "weights": [[w_b, w_g, w_r, w_all], ...], "bias": [...]}

Scores are ``weights @ [b, g, r, all] + bias`` where ``b, g, r`` are the
channel means and ``all`` the mean of all bytes (floored with ``floor_mean``).
Ties rank by class name ascending.
"""

from __future__ import annotations

import importlib
import json
import os
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from screenlens.operators.images import map_images


class PooledLinearModel:
    def __init__(self, classes: Sequence[str], weights, bias, pooling: str = "floor_mean"):
        self.classes = list(classes)
        self.weights = np.asarray(weights, dtype=np.float64)
        self.bias = np.asarray(bias, dtype=np.float64)
        self.pooling = pooling
        order = sorted(range(len(self.classes)), key=lambda i: self.classes[i])
        self._name_rank = np.empty(len(self.classes), dtype=np.int64)
        self._name_rank[order] = np.arange(len(self.classes))

    def save(self, path: str) -> str:
        with open(path, "w") as fh:
            json.dump({"classes": self.classes, "weights": self.weights.tolist(), "bias": self.bias.tolist(), "pooling": self.pooling}, fh)
        return path

    def pooled(self, images: Sequence[np.ndarray]) -> np.ndarray:
        feats = np.empty((len(images), 4), dtype=np.float64)
        for i, a in enumerate(images):
            m = a.reshape(-1, 3).mean(axis=0, dtype=np.float64)
            feats[i, :3] = m
            feats[i, 3] = a.mean(dtype=np.float64)
        if self.pooling == "floor_mean":
            feats = np.floor(feats)
        return feats

    def predict(self, images: Sequence[np.ndarray]) -> np.ndarray:
        """Scores, one row per image and one column per class."""
        return self.pooled(images) @ self.weights.T + self.bias

    def rank(self, scores: np.ndarray) -> list[list[str]]:
        out = []
        for row in scores:
            order = np.lexsort((self._name_rank, -row))
            out.append([self.classes[j] for j in order])
        return out


def load_pooled_linear(path: str) -> PooledLinearModel:
    with open(path) as fh:
        spec = json.load(fh)
    return PooledLinearModel(spec["classes"], spec["weights"], spec["bias"], spec.get("pooling", "floor_mean"))


#: Loader of the bundled model format.
POOLED_LINEAR = f"{__name__}:load_pooled_linear"


def named_function(name: str) -> Callable:
    """The function that ``module:function`` names."""
    module, _, function = name.partition(":")
    if not function:
        raise ValueError(f"{name!r} names no function; write 'module:function'")
    return getattr(importlib.import_module(module), function)


@lru_cache(maxsize=2)
def load_model(path: str, loader: str = POOLED_LINEAR):
    """Load a model file, once per worker process."""
    return named_function(loader)(path)


def ship_model(spark, model_path: str) -> str:
    """Ship a model file to every executor once; returns the name to resolve with ``SparkFiles``.

    Files are shipped under a name that carries a digest of their content, so
    two different models with the same file name never clash and the same
    model is shipped only once per application.
    """
    import hashlib
    import shutil
    import tempfile

    with open(model_path, "rb") as fh:
        digest = hashlib.sha256(fh.read()).hexdigest()[:16]
    name = f"{digest}-{os.path.basename(model_path)}"
    sc = spark.sparkContext
    shipped = getattr(sc, "_screenlens_models", set())
    if name not in shipped:
        staged = os.path.join(tempfile.mkdtemp(prefix="screenlens-model-"), name)
        shutil.copyfile(model_path, staged)
        sc.addFile(staged)
        shipped.add(name)
        sc._screenlens_models = shipped
    return name


def rank_images(
    df: DataFrame, model_path: str, batch_size: int = 64, image_col: str = "image", output_col: str = "classes",
    keep_invalid: bool = False, loader: str = POOLED_LINEAR,
) -> DataFrame:
    """Add ``classes`` (names ranked best first) for each decodable image.

    Undecodable rows are left out, or kept with NULL ``classes`` when
    ``keep_invalid`` is set.

    Within each Arrow batch, images reach the model in lists of at most
    ``batch_size``.
    """
    return rank_with_models(df, {output_col: (model_path, loader)}, batch_size, image_col, keep_invalid)


def rank_with_models(
    df: DataFrame, models: Mapping[str, tuple[str, str]], batch_size: int = 64, image_col: str = "image", keep_invalid: bool = False,
) -> DataFrame:
    """Like :func:`rank_images` for several models at once: ``models`` gives each output column its model file and loader."""
    shipped = {column: (ship_model(df.sparkSession, path), loader) for column, (path, loader) in models.items()}

    def batch_fn(images):
        ranked = {}
        for column, (name, loader) in shipped.items():
            model = load_model(SparkFiles.get(name), loader)
            ranked[column] = model.rank(model.predict(images))
        return [[(None, dict(zip(ranked, row)))] for row in zip(*ranked.values())]

    return map_images(
        df, None, [(column, "array<string>") for column in shipped], image_col, keep_image=False,
        batch_fn=batch_fn, batch_size=max(1, int(batch_size)), keep_invalid=keep_invalid,
    )
