"""Repair the roles of conversations at the lowest cost and render them for training.

A legal conversation has at most one system message, at its start, then user
and assistant in turn, and ends with the assistant. Dynamic programming over the
automaton of legal turns finds the cheapest repair: a message is kept, given
another role, merged into the one before, or preceded by an empty message. Long
conversations are cut into sections: the lowest cost from each role before a section to
each role at its end is worked out first. These small tables, combined in order,
settle the roles at the borders before the sections are repaired.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm.common import map_slices
from screenlens.session import cut_lineage

#: Roles that may follow each role; None stands before the first message.
LEGAL = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
#: Costs of the repairs. A role outside the automaton has to change anyway.
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 1.0, 2.0, 3.0, 1.0
#: Turn numbers that one task repairs together.
SECTION_TURNS = 10_000

ROLES = tuple(LEGAL)
#: Empty messages that close a conversation after each role.
ENDS = {None: (), "system": ("user", "assistant"), "user": ("assistant",), "assistant": ()}
#: For each role, the costs when a conversation stands just after it: of the cheapest repair so far by last role.
AFTER = tuple(tuple(0.0 if r == last else math.inf for r in ROLES) for last in ROLES)


def _ways(last: str | None, role: str) -> tuple[float, tuple[str, ...]] | None:
    """Cost and empty messages needed for a message of ``role`` after ``last``; None when one empty message is not enough."""
    if role in LEGAL[last]:
        return 0.0, ()
    between = next((r for r in LEGAL[last] if role in LEGAL[r]), None)
    return (INSERT, (between,)) if between else None


def _known(role: str | None) -> str | None:
    return role if role in LEGAL else ""


@lru_cache(65_536)
def _step(costs: tuple[float, ...], role: str | None) -> tuple[tuple[float, ...], float, tuple]:
    """Read a message: the new costs less the least of them, that least, and for each new role the place of the last one, the empty messages between and whether they merge."""
    reached: dict[str, tuple[float, tuple]] = {}
    for place, last in enumerate(ROLES):
        for to in ROLES[1:]:
            change = 0.0 if to == role else RELABEL if role in LEGAL else NAME_UNKNOWN
            options = [(MERGE, (), True)] if last == to else []
            if way := _ways(last, to):
                options.append((*way, False))
            for extra, empty, merged in options:
                total = costs[place] + change + extra
                if total < reached.get(to, (math.inf,))[0]:
                    reached[to] = (total, (place, empty, merged))
    least = min(total for total, _ in reached.values())
    ways = [reached.get(r, (math.inf, None)) for r in ROLES]
    return tuple(total - least for total, _ in ways), least, tuple(way for _, way in ways)


def _last_role(costs: tuple[float, ...]) -> int:
    """Place of the role after which a conversation is closed at the lowest cost."""
    return min(range(len(ROLES)), key=lambda r: costs[r] + INSERT * len(ENDS[ROLES[r]]))


def _repair(turns: list[tuple[str | None, str]], start: int, leave: int | None) -> tuple[float, bool, list[tuple[str, str]]]:
    """Cost of a section, whether its first message continues the one before the section, and its messages.

    ``start`` and ``leave`` are the places of the roles before the section and
    at its end; with None for ``leave`` the conversation ends.
    """
    steps, cost, costs = [], 0.0, AFTER[start]
    for role, _ in turns:
        costs, least, back = _step(costs, _known(role))
        cost += least
        steps.append(back)
    at = _last_role(costs) if leave is None else leave
    closing = ENDS[ROLES[at]] if leave is None else ()
    cost += costs[at] + INSERT * len(closing)
    path = []
    for back in reversed(steps):
        path.append((ROLES[at], *back[at][1:]))
        at = back[at][0]
    continues = bool(path) and path[-1][2]
    messages: list[tuple[str, list[str]]] = [(path[-1][0], [])] if continues else []
    for (role, empty, merged), (_, text) in zip(reversed(path), turns):
        messages += [(r, []) for r in empty]
        if merged:
            messages[-1][1].append(text)
        else:
            messages.append((role, [text]))
    return cost, continues, [(r, "\n".join(texts)) for r, texts in messages] + [(r, "") for r in closing]


def repair_roles(turns: list[tuple[str | None, str]]) -> tuple[float, list[tuple[str, str]]]:
    """Cost and messages ``(role, text)`` of the cheapest legal conversation. Of equal costs the first in the order of roles wins."""
    cost, _, messages = _repair(turns, 0, None)
    return cost, messages


def _crossing(roles: list[str | None]) -> list[list[float]]:
    """For each role before a section, the lowest cost to end it with each role, then for each of these whether the first message continues the one before."""
    out = []
    for costs in AFTER:
        total, came = 0.0, None
        for role in roles:
            costs, least, back = _step(costs, _known(role))
            total += least
            came = [way and (came[way[0]] if came else float(way[2])) for way in back]
        out.append([*(total + c for c in costs), *(c or 0.0 for c in came)])
    return out


def _borders(crossings: list[list[list[float]]]) -> list[list[int]]:
    """For each section of a conversation: the places of the roles before it and at its end (-1 at the last), and whether its last message goes on."""
    places, entered = range(len(ROLES)), [AFTER[0]]
    for crossing in crossings:
        entered.append(tuple(min(entered[-1][a] + crossing[a][b] for a in places) for b in places))
    role, goes_on, borders = _last_role(entered.pop()), 0, []
    for costs, crossing in zip(reversed(entered), reversed(crossings)):
        before = min(places, key=lambda a: costs[a] + crossing[a][role])
        borders.append([before, role if borders else -1, goes_on])
        role, goes_on = before, int(crossing[before][len(ROLES) + role])
    return borders[::-1]


def render(messages: list[tuple[str, str]], continues: bool = False, goes_on: bool = False) -> str:
    """Messages between role marks; marks inside a text are broken up, so that no text can start a turn.

    The first message may continue one that was rendered before, and the last may go on later.
    """
    whole = "".join(f"<|{role}|>\n{text.replace('<|', '< |')}<|end|>\n" for role, text in messages)
    return ("\n" + whole.partition("\n")[2] if continues else whole).removesuffix("<|end|>\n" if goes_on else "")


def _section_borders(turns: DataFrame) -> DataFrame | None:
    """``(conv_id, section, border)`` for conversations that reach beyond the first section; None without any."""
    long = cut_lineage(turns.where("section != 0").select(F.col("conv_id").alias("long_id")).distinct())
    if long.isEmpty():
        return None
    own = turns.join(long, F.col("conv_id").eqNullSafe(F.col("long_id")), "left_semi")
    turn = F.struct("turn.turn", "turn.role", F.sha2("turn.text", 256).alias("text"))
    roles = own.groupBy("conv_id", "section").agg(F.sort_array(F.collect_set(turn))["role"].alias("roles"))
    kind = turns.schema["conv_id"].dataType.simpleString()

    def cross(batch: pa.RecordBatch) -> pa.RecordBatch:
        crossings = pa.array([_crossing(r) for r in batch["roles"].to_pylist()], pa.list_(pa.list_(pa.float64())))
        return pa.RecordBatch.from_arrays([batch["conv_id"], batch["section"], crossings], ["conv_id", "section", "crossing"])

    def settle(batch: pa.RecordBatch) -> pa.RecordBatch:
        borders = pa.array([_borders(c) for c in batch["crossings"].to_pylist()], pa.list_(pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays([batch["conv_id"], batch["sections"], borders], ["conv_id", "sections", "borders"])

    crossings = map_slices(roles, cross, f"conv_id {kind}, section bigint, crossing array<array<double>>")
    listed = crossings.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("section", "crossing"))).alias("all"))
    listed = listed.select("conv_id", F.col("all.section").alias("sections"), F.col("all.crossing").alias("crossings"))
    settled = map_slices(listed, settle, f"conv_id {kind}, sections array<bigint>, borders array<array<int>>")
    return settled.select("conv_id", F.explode(F.arrays_zip("sections", "borders")).alias("s")).select("conv_id", F.col("s.sections").alias("section"), F.col("s.borders").alias("border"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, section, continues, cost, messages, text)`` from ``turns (conv_id, turn, role, text)``.

    Turns are read in the order of their number, then role and text; NULL
    numbers come first. Exact copies of a turn count once. Roles are read
    without case or outer white space, and a NULL text is empty. Other columns
    are ignored.

    A conversation is repaired as a whole, but has one row for every
    :data:`SECTION_TURNS` turn numbers. The texts of its rows, joined in order,
    are the whole conversation, and their costs add up to its cost. Where
    ``continues`` holds, the first message is the rest of the last one of the
    row before.
    """
    section = F.coalesce(F.floor(F.col("turn") / SECTION_TURNS), F.lit(0)).cast("long").alias("section")
    turn = F.struct("turn", F.lower(F.trim("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", section, turn.alias("turn"))
    borders = _section_borders(rows)
    rows = rows.withColumn("border", F.lit(None).cast("array<int>"))
    if borders:
        rows = rows.unionByName(borders, allowMissingColumns=True)
    grouped = rows.groupBy("conv_id", "section").agg(F.sort_array(F.collect_set("turn")).alias("turns"), F.first("border", ignorenulls=True).alias("border"))

    def repair(batch: pa.RecordBatch) -> pa.RecordBatch:
        repaired, texts = [], []
        for own, border in zip(batch["turns"].to_pylist(), batch["border"].to_pylist()):
            start, leave, goes_on = border or (0, -1, 0)
            repaired.append(_repair([(t["role"], t["text"]) for t in own], start, None if leave < 0 else leave))
            texts.append(render(repaired[-1][2], repaired[-1][1], bool(goes_on)))
        costs, continues, found = zip(*repaired)
        messages = [[{"role": r, "text": t} for r, t in m] for m in found]
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["section"], pa.array(continues, pa.bool_()), pa.array(costs, pa.float64()), pa.array(messages, kind), pa.array(texts, pa.string())],
            ["conv_id", "section", "continues", "cost", "messages", "text"],
        )

    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_slices(grouped, repair, f"conv_id {kind}, section bigint, continues boolean, cost double, messages array<struct<role:string,text:string>>, text string")


def chat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations, repaired and rendered."""
    return format_conversations(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
