"""Data-URI parsing and strict base64 decoding for uploaded images.

Browsers hand uploads over as ``data:<mime>;base64,<payload>``. The mime type
is whatever the browser guessed, so decoding never depends on it: the payload
is the text after the last comma, and only strictly valid base64 decodes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenlens.functions.common import as_col

_B64_BODY = r"^[A-Za-z0-9+/]*={0,2}\z"


def data_uri_mime(contents) -> Column:
    """Text between a leading ``data:`` and the first ``;``; NULL without the header."""
    c = as_col(contents)
    return F.when(c.startswith("data:"), F.substring_index(F.substring(c, 6, 1 << 30), ";", 1))


def has_data_header(contents) -> Column:
    return as_col(contents).startswith("data:")


def data_uri_payload(contents) -> Column:
    """Text after the last comma, or all of it when there is none."""
    return F.substring_index(as_col(contents), ",", -1)


def is_strict_base64(text) -> Column:
    """Groups of four base64 characters, with one or two ``=`` only at the very end.

    Written as a character-class match plus a length check rather than a
    repeated group, so very long payloads never exhaust the regex stack.
    """
    t = as_col(text)
    return t.rlike(_B64_BODY) & (F.length(t) % 4 == 0)


def decode_payload(contents) -> Column:
    """Decoded bytes of a data URI's payload; NULL for NULL contents or malformed base64."""
    payload = data_uri_payload(contents)
    return F.when(is_strict_base64(payload), F.unbase64(payload))
