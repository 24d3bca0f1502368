"""Column expressions over object paths such as ``s3a://bucket/train-jpg/Crystals/12.jpeg``.

The image tree encodes its metadata in the path: the split in the third-to-last
segment, the class folder in the second-to-last and the image name in the last.
All functions here are built-in Spark expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenlens.functions.common import as_col


def segment_from_end(path, k: int) -> Column:
    """The k-th ``/``-separated segment counted from the end (1 = file name); NULL if absent."""
    return F.try_element_at(F.split(as_col(path), "/"), F.lit(-k))


def file_name(path) -> Column:
    """Last path segment."""
    return segment_from_end(path, 1)


def folder(path) -> Column:
    """Second-to-last segment: the class folder of an image."""
    return segment_from_end(path, 2)


def split_folder(path) -> Column:
    """Third-to-last segment: the split folder (``train-jpg`` or ``test-jpg``)."""
    return segment_from_end(path, 3)


def split_name(path) -> Column:
    """Split name without its ``-jpg`` suffix, taken from the split folder."""
    return F.regexp_replace(split_folder(path), r"-jpg$", "")


def bucket(path) -> Column:
    """Text between ``<scheme>://`` and the next ``/``."""
    return F.regexp_extract(as_col(path), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/]*)", 1)


def relative_path(path) -> Column:
    """Path after ``<scheme>://<bucket>/``; NULL when the path has no scheme and bucket."""
    p = as_col(path)
    rel = F.regexp_extract(p, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*/(.*)$", 1)
    return F.when(p.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*/"), rel)


def is_hidden(path) -> Column:
    """True when the file name starts with ``_`` or ``.``, which file listings skip."""
    return file_name(path).rlike(r"^[_.]")


def strip_last_extension(path) -> Column:
    """Path without the extension of its last segment.

    Only a dot in the last segment counts, so dots in buckets or folders
    (``s3a://b.bak/x/a.v2.jpeg`` -> ``s3a://b.bak/x/a.v2``) are kept.
    """
    return F.regexp_replace(as_col(path), r"\.[^./]*$", "")


def strip_scheme(path) -> Column:
    """Path without a leading ``<scheme>://``: the object key with its bucket."""
    return F.regexp_replace(as_col(path), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")


def rebase(path, from_prefix: str, to_prefix: str) -> Column:
    """Replace a leading ``from_prefix`` by ``to_prefix``; other paths pass unchanged.

    Used where a tree is listed under one root (a mount, a mirror) but its
    images keep the ids of their canonical location.
    """
    p = as_col(path)
    n = len(from_prefix)
    return F.when(
        p.startswith(from_prefix),
        F.concat(F.lit(to_prefix), F.substring(p, n + 1, 1 << 30)),
    ).otherwise(p)


def normalize_file_uri(path) -> Column:
    """One spelling for local file URIs: ``file:///a%20b`` and ``file:/a b`` both become ``file:/a b``.

    The binary-file source reports ``file:/...`` with raw characters, the image
    source ``file:///...`` percent-encoded; ids must not depend on the reader.
    """
    p = as_col(path)
    local = F.regexp_replace(p, r"^file:/+", "file:/")
    return F.when(p.startswith("file:") & p.contains("%"), F.url_decode(local)).otherwise(local)
