"""Find and mask personal data in texts with column expressions only.

For each kind a regular expression proposes matches and a validator, such as
Luhn's or the mod-97 checksum, confirms them; words just before a match raise
its score, also when other matches stand between. Mail and IP addresses, card and phone numbers count whenever they
are valid; the other kinds need a minimum score. The patterns never retry
within a run of characters, so their time is linear in the text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters before a match in which context words count, and what they add to its score.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.4
#: Signs of an international bank account number in each country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, countries in IBAN_LENGTHS.items())
#: Matches below this score are no personal data.
MIN_SCORE = 0.5
#: Spans are gathered in blocks of this many, so that long lists are not copied for each new span.
BLOCK = 512


def _digits(match: Column) -> Column:
    return F.regexp_extract_all(match, F.lit("[0-9]"), F.lit(0))


def passes_luhn(match: Column) -> Column:
    """Luhn's checksum over the digits of a card number of 13 to 19 digits."""
    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(F.reverse(_digits(match)), value), F.lit(0), lambda a, v: a + v)
    return F.size(_digits(match)).between(13, 19) & (total % 10 == 0)


def passes_mod97(match: Column) -> Column:
    """The checksum of an international bank account number: its letters as numbers, the first four signs last."""
    signs = F.regexp_extract_all(match, F.lit("[A-Z0-9]"), F.lit(0))
    turned = F.concat(F.slice(signs, 5, 34), F.slice(signs, 1, 4))
    code = lambda a, c: F.when(c < "A", a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(turned, F.lit(0), code) == 1


def is_ip(match: Column) -> Column:
    """Four numbers of at most 255, leading zeros allowed."""
    return match.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|\z)){4}\z")


class Kind(NamedTuple):
    """One kind of personal data: a sign that every match has, its pattern, validator, context words and score without context."""

    name: str
    sign: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str
    score: float


KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), "mail|contact|write to", 0.6),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_ip, "ip|address|server|host", 0.6),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++", passes_luhn, "card|credit|visa|payment", 0.6),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.size(_digits(m)).between(9, 15), "phone|tel|call|mobile|fax", 0.6),
    Kind("iban", "", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", passes_mod97, "iban|account|bank", 0.6),
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000"), "ssn|social security", 0.2),
)


def _after_context(kind: Kind) -> str:
    """The kind's pattern; its first group is the context word that stands in the text before a match, if any."""
    any_sign = "[\\s\\S\U00010000]"  # with a sign beyond U+FFFF in the pattern, Java counts code points in a lookbehind
    words = "|".join(f"{word}{any_sign}{{0,{CONTEXT_CHARS - len(word)}}}" for word in kind.context.split("|"))
    return rf"(?={kind.pattern})(?:(?<=(\b(?i:{words})))|){kind.pattern}"


def _pieces(text: str, kind: Kind) -> Column:
    """The text cut at the pattern's matches: ``(gap, match, found)``; the last piece has no match."""
    may_match = F.contains(F.col(text), F.lit(kind.sign)) if kind.sign else F.lit(True)
    extracted = lambda pattern, group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    matches = F.when(may_match, F.arrays_zip(extracted(kind.pattern, 0).alias("match"), extracted(_after_context(kind), 1).alias("context")))

    def piece(gap: Column, found_match: Column) -> Column:
        match = found_match["match"]
        score = F.lit(kind.score) + F.when(found_match["context"] != "", CONTEXT_SCORE).otherwise(0.0)
        found = F.when(match.isNull(), False).otherwise(kind.valid(match) & (score >= MIN_SCORE))
        return F.struct(gap.alias("gap"), match.alias("match"), found.alias("found"), score.alias("score"))

    return F.when(F.size(matches) > 0, F.zip_with(F.split(text, kind.pattern, -1), matches, piece))


def _spans(pieces: Column, kind: str) -> Column:
    """``(kind, start, end, score)`` of the found matches, in code points, end exclusive."""
    span_type = "struct<kind:string,start:int,end:int,score:double>"

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["score"].alias("score")))
        full = F.size(state["open"]) >= BLOCK
        return F.struct(
            end.alias("at"),
            F.when(piece["found"] & full, F.concat(state["full"], F.array(state["open"]))).otherwise(state["full"]).alias("full"),
            F.when(~piece["found"], state["open"]).when(full, span).otherwise(F.concat(state["open"], span)).alias("open"),
        )

    none = F.array().cast(f"array<{span_type}>")
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span_type}>>").alias("full"), none.alias("open"))
    gathered = F.aggregate(pieces, start, step, lambda s: F.flatten(F.concat(s["full"], F.array(s["open"]))))
    return F.coalesce(gathered, none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for each row of ``docs (doc_id, text)``.

    Spans are in the order of :data:`KINDS`, then by start. Matches of one kind
    never overlap; those of different kinds may. NULL and empty texts have
    none; repeated rows each give a row; other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = rows.select("doc_id", *(_pieces("text", k).alias(k.name) for k in KINDS))
    return cut.select("doc_id", F.concat(*(_spans(F.col(k.name), k.name) for k in KINDS)).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind, such as ``[EMAIL]``; all columns stay, and NULL texts stay NULL.

    Kinds are masked one after the other, so what one kind leaves of an
    overlapping match is searched for the next.
    """
    masked = docs
    for kind in KINDS:
        shown = _shown(f"[{kind.name.upper()}]")
        whole = F.array_join(F.transform(_pieces("text", kind), shown), "")
        masked = masked.withColumn("text", F.coalesce(whole, "text"))
    return masked


def _shown(mask: str):
    return lambda p: F.concat(p["gap"], F.when(p["found"], mask).otherwise(F.coalesce(p["match"], F.lit(""))))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by kind, a digest of the four plain kinds' spans, and all spans, for each document."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    plain = [k.name for k in KINDS[:4]]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select(
        "doc_id", *(count(name) for name in plain),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(plain))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
