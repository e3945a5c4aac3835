"""Cheapest repair of damaged conversations, found as a lightest derivation.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn. What a repair has achieved so far is an item: how many rows it has
used, and whose turn came last. Keeping, re-labelling, deleting or inserting a turn
deduces further items from it at a cost. The agenda always takes the lightest item, by
cost and then by the letters of its edits; since no deduction makes an item lighter,
an item is final once taken, and the repair is done when the goal is.

Conversations are cut into segments of bounded length. Each segment is solved for every
way to enter it, wherever its rows are; the same agenda then joins the segments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import save
from eventide.plans import KeyedScan

SEGMENT = 256  # rows of a conversation that are solved together
SPACES = " \t\n\x0b\f\r"
START = "-"  # state before the first turn; the others are the initials of the last turn's role
NEXT = {START: "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; the last is that of keeping a truncated turn
GOAL = (-1, "")

Item = tuple[int, str]
Deduction = tuple[int, str, Item]  # added cost, added letters, conclusion


def lightest(start: Item, deduce: Callable[[Item], Iterable[Deduction]]) -> dict[Item, tuple[int, str, Item | None]]:
    """(cost, letters, item it was deduced from) of every item up to the goal, or of all if there is none."""
    agenda, final = [(0, "", start, start)], {}
    while agenda and GOAL not in final:
        cost, letters, item, source = heappop(agenda)
        if item in final:
            continue
        final[item] = cost, letters, source
        for more, letter, conclusion in deduce(item):
            if conclusion not in final:
                heappush(agenda, (cost + more, letters + letter, conclusion, item))
    return final


@lru_cache(100_000)
def solved(initials: str, marks: str, entry: str) -> list[tuple[str, str, int, str]]:
    """(entry, exit, cost, letters) of the cheapest way from ``entry`` through a segment to each state.

    ``marks`` has x for a row that must go and t for a truncated one.
    """
    def deduce(item: Item) -> Iterator[Deduction]:
        at, state = item
        then = NEXT[state]
        yield INSERT, "I", (at, then)
        if at < len(marks):
            yield DELETE, "D", (at + 1, state)
            if marks[at] != "x":
                extra = CUT_OFF if marks[at] == "t" else 0
                yield RELABEL + extra, "R", (at + 1, then)
                if initials[at] == then or (initials[at] == "s" and state == START):
                    yield extra, "K", (at + 1, initials[at])

    found = lightest((0, entry), deduce)
    return [(entry, state, cost, letters) for (at, state), (cost, letters, _) in found.items() if at == len(marks)]


def joined(segments: list[list[list]]) -> tuple[int, list[tuple[str, str]]]:
    """Cost of the cheapest sound conversation, and for each segment its entry state and letters."""
    def deduce(item: Item) -> Iterator[Deduction]:
        at, state = item
        if at == len(segments):
            if state in (START, "a"):
                yield 0, "", GOAL
            return
        for entry, leave, cost, letters in segments[at]:
            if entry == state:
                yield cost, letters, (at + 1, leave)

    final = lightest((0, START), deduce)
    cost, letters, item = final[GOAL]
    parts = []
    while item[0]:
        _, whole, before = final[item]
        parts.append((before[1], whole[len(final[before][1]):]))
        item = before
    return cost, parts[::-1]


def edited(initials: str, entry: str, letters: str) -> list[tuple[int | None, str | None]]:
    """(row of the segment, new role) of each turn that a segment has after its edits; no row for an inserted turn."""
    state, at, out = entry, 0, []
    for letter in letters:
        if letter == "K":
            out.append((at, None))
            state = initials[at]
        elif letter != "D":
            state = NEXT[state]
            out.append((at if letter == "R" else None, ROLES[state]))
        at += letter != "I"
    return out


def marked(conversations: DataFrame) -> DataFrame:
    """Every row with its place in its conversation (segment and row in it) and its first fault, stored once."""
    name = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    scan = KeyedScan(conversations.select(name.alias("conv"), "conv_id", "turn", "role", "text"), ["conv"], ["turn", "role", "text"])
    rows = scan.row_number(scan.data, "at").select("conv", "conv_id", "turn", "role", "text", (F.col("at") - 1).alias("at"))
    first = rows.groupBy("conv", "role", "text").agg(F.min("at").alias("at")).select("conv", "at", F.lit(True).alias("first"))
    end = F.substring(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES)), -1, 1)
    fault = (F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated"))
    return save(rows.join(first, ["conv", "at"], "left").select(
        "conv", "conv_id", "turn", "role", "text", F.floor(F.col("at") / SEGMENT).alias("segment"), (F.col("at") % SEGMENT).cast("int").alias("at"),
        fault.alias("fault")))


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as rows (conv_id, turn, role, text).

    Returns two tables. The first has one row per conversation: conv_id, gaps (turn numbers
    missing between the lowest and the highest), blank, duplicate, truncated (rows whose first fault
    that is), illegal (neighbours whose roles may not follow each other), cost and audit: the
    letters of the cheapest edits in order, K for keep, R for a new role, D for delete and I for
    insert; of equally cheap ones the first in ASCII order. The second has the repaired turns: conv_id, place
    (their order), role, text.

    Rows are taken by turn, nulls first, then by role and text. Blank rows and repeats of an
    earlier role and text are deleted. A null text is blank, a null role fits nowhere. Rows with a null
    conv_id are one conversation. Other columns are ignored.
    """
    rows = marked(conversations)
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise(".")

    @F.pandas_udf("array<struct<segment: long, entry: string, leave: string, cost: long, letters: string>>")
    def ways(initials: pd.Series, marks: pd.Series, segment: pd.Series) -> pd.Series:
        return pd.Series([[(number, *way) for entry in (NEXT if number else START) for way in solved(a, b, entry)]
                          for a, b, number in zip(initials, marks, segment)], dtype=object)

    @F.pandas_udf("cost long, illegal long, parts array<struct<entry: string, letters: string>>")
    def whole(initials: pd.Series, ways: pd.Series) -> pd.DataFrame:
        def one(initials: Iterable[str], ways: Iterable[dict]) -> tuple[int, int, list]:
            roles = "".join(initials)
            segments = [[] for _ in initials]
            for way in ways:
                number, *rest = way.values()
                segments[number].append(rest)
            cost, parts = joined(segments)
            return cost, sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), parts

        return pd.DataFrame([one(*row) for row in zip(initials, ways)], columns=["cost", "illegal", "parts"])

    @F.pandas_udf("array<struct<at: int, new_role: string>>")
    def turns(initials: pd.Series, entries: pd.Series, letters: pd.Series) -> pd.Series:
        return pd.Series([edited(*row) for row in zip(initials, entries, letters)], dtype=object)

    code = F.sort_array(F.collect_list(F.struct("at", initial.alias("initial"), mark.alias("mark"))))
    segments = rows.groupBy("conv", "segment").agg(code.alias("code")).select(
        "conv", "segment", F.array_join("code.initial", "").alias("initials"), F.array_join("code.mark", "").alias("marks"))
    in_order = F.sort_array(F.collect_list(F.struct("segment", "initials")))["initials"]
    best = save(segments.withColumn("ways", ways("initials", "marks", "segment"))
                .groupBy("conv").agg(in_order.alias("initials"), F.flatten(F.collect_list("ways")).alias("ways"))
                .select("conv", "initials", whole("initials", "ways").alias("best")).select("conv", "initials", "best.*"))

    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    report = (rows.groupBy("conv").agg(F.first("conv_id").alias("conv_id"), gaps.alias("gaps"), count("blank"), count("duplicate"), count("truncated"))
              .join(best, "conv").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("parts.letters", "").alias("audit")))

    parts = best.select("conv", F.posexplode(F.arrays_zip("initials", "parts")).alias("segment", "part"))
    made = parts.select("conv", F.col("segment").cast("long").alias("segment"),
                        F.posexplode(turns("part.initials", "part.parts.entry", "part.parts.letters")).alias("line", "turn")).select(
        "conv", "segment", "line", "turn.*")
    place = (F.col("segment") * 2**32 + F.col("line")).alias("place")
    named = F.when(F.col("conv") != "", F.substring("conv", 2, 2**31 - 1)).cast(conversations.schema["conv_id"].dataType)
    repaired = made.join(rows.select("conv", "segment", "at", "role", "text"), ["conv", "segment", "at"], "left").select(
        named.alias("conv_id"), place, F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's turns as lines ``role:text``, in order of ``place``.

    Turns stream through in order, so a long conversation is never in memory as a whole.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for name, line in zip(batch["conv"], batch["line"]):
                if name == conv:
                    digest.update(b"\n")
                else:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = name, hashlib.sha256()
                digest.update(line.encode("utf-8", "replace"))
            yield pd.DataFrame(done, columns=["conv", "sha256"])
        if digest:
            yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv", "sha256"])

    rows = turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), "place", F.concat_ws(":", "role", "text").alias("line"))
    found = rows.repartition("conv").sortWithinPartitions("conv", "place").drop("place").mapInPandas(run, "conv string, sha256 string")
    return found.select(F.when(F.col("conv") != "", F.col("conv")).cast(turns.schema["conv_id"].dataType).alias("conv_id"), "sha256")
