"""Class vocabulary, path verdicts and model-reply verdicts as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenlens.functions.common import as_col, strip_space
from screenlens.functions.paths import folder

#: The four class folders of the image tree; only the positive class marks a crystal.
CLASS_NAMES = ("Clear", "Crystals", "Other", "Precipitate")
POSITIVE_CLASS = "Crystals"
#: Text the model-free classifier looks for anywhere in a path (case-sensitive).
PATH_MARKER = "Crystal"
#: Split folders of the image tree.
SPLIT_FOLDERS = ("train-jpg", "test-jpg")


def label_of_class(class_name, classes=CLASS_NAMES, positive=POSITIVE_CLASS) -> Column:
    """1 for the positive class, 0 for another known class, NULL for anything else."""
    c = as_col(class_name)
    return F.when(c.isin(list(classes)), (c == F.lit(positive)).cast("int"))


def folder_label(path, classes=CLASS_NAMES, positive=POSITIVE_CLASS) -> Column:
    """Label from the class folder of a path (case-sensitive); NULL outside the known folders."""
    return label_of_class(folder(path), classes, positive)


def path_verdict(path, marker: str = PATH_MARKER) -> Column:
    """Model-free verdict: the path contains ``marker`` anywhere, case-sensitive."""
    return as_col(path).contains(marker)


def top_class(classes) -> Column:
    """First element of a ranked class list; NULL for a NULL or empty list."""
    return F.try_element_at(as_col(classes), F.lit(1))


def top_class_verdict(classes, positive=POSITIVE_CLASS) -> Column:
    """True when the first-ranked class is exactly ``positive``; no score threshold.

    NULL when the list is NULL or empty or its first element is NULL.
    """
    return top_class(classes) == F.lit(positive)


def exported_id(image_id) -> Column:
    """Integer id of an exported record id.

    Surrounding white space is trimmed; decimal digits (leading zeros allowed)
    optionally followed by a dot and more digits give the integer part when it
    fits a 32-bit signed integer, and anything else gives NULL.
    """
    t = strip_space(image_id)
    digits = F.regexp_extract(t, r"^([0-9]+)(\.[0-9]+)?$", 1)
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), digits.try_cast("int"))


def exported_verdict(label_text, positive=POSITIVE_CLASS) -> Column:
    """True exactly for the positive label (untrimmed, case-sensitive); never NULL."""
    return F.coalesce(as_col(label_text) == F.lit(positive), F.lit(False))
