"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Every turn is kept, given another role or
deleted, and empty turns may be inserted anywhere.  Blank and repeated turns
must go; a turn that was cut off mid-sentence costs extra while it stays.

The cheapest repair is the lightest derivation of a goal, found with Knuth's
generalisation of Dijkstra's algorithm.  An item says that the first i steps
are repaired and which role was written last.  A rule joins an item with a
repair of the next step into a longer item; its weight, the pair (cost, edits
as letters), never falls below those of its parts and keeps their order.  Items
leave the agenda lightest first, so the first goal item to leave it is final.

Conversations of any length are spread over tasks:

1. Turns are range-partitioned in order and cut into pieces of bounded size.
   A piece that is a whole conversation is repaired at once.
2. A piece of a longer conversation gets its lightest repair from every role
   that may precede it to every role it may end with.  These are the steps of
   the same search over whole conversations.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardspark.llm.storage import stored

# Initials of the roles that may follow each role; "" is the beginning.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
GOALS = ("", "a")
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs; keeping a turn is free
ROLES = {"u": "user", "a": "assistant"}
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
PIECE_TURNS, PIECE_CHARS = 500, 4_000_000  # a piece ends with the turn that passes either

# A repair of one step: role before, role after, cost, letters of its edits.
Repair = tuple[str, str, int, str]


def turn_repairs(initial: str, fault: str | None) -> list[Repair]:
    """Every way to treat one turn after every role."""
    found = [(state, state, DELETE, "D") for state in FOLLOWERS]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for state, after in FOLLOWERS.items():
            found += [(state, initial, extra, "K")] if initial and initial in after else []
            found += [(state, role, REROLE + extra, "R") for role in after if role in ROLES]
    return found


def lightest(steps: list[list[Repair]], start: str, goals: Iterable[str], inserts: bool) -> Iterator[tuple[int, list[Repair]]]:
    """The lightest repair of all steps from role ``start`` to each role of
    ``goals`` that can be reached, lightest first: its cost and its parts.
    Of equal costs, the least letters win."""
    agenda = [(0, 0, "", start, None)]
    final: dict[tuple[int, str], tuple | None] = {}
    while agenda:
        cost, i, letters, state, origin = heapq.heappop(agenda)
        if (i, state) in final:
            continue
        final[i, state] = origin
        if i == len(steps) and state in goals:
            path, at = [], origin
            while at:
                item, repair = at
                path.append(repair)
                at = final[item]
            yield cost, path[::-1]
        rules = [(i + 1, r) for r in steps[i] if r[0] == state] if i < len(steps) else []
        if inserts:
            rules += [(i, (state, role, INSERT, "I")) for role in FOLLOWERS[state] if role in ROLES]
        for j, repair in rules:
            if (j, repair[1]) not in final:
                heapq.heappush(agenda, (cost + repair[2], j, letters + repair[3], repair[1], ((i, state), repair)))


def piece_repairs(turns: tuple[tuple[str, str | None], ...], whole: bool) -> list[Repair]:
    """The repairs of a run of turns, given as (role initial, fault): the
    lightest one of a whole conversation, else one per role before and after."""
    steps = [turn_repairs(*t) for t in turns]
    searches = [islice(lightest(steps, "", GOALS, True), 1)] if whole else [lightest(steps, s, FOLLOWERS, True) for s in FOLLOWERS]
    return [
        (start, path[-1][1] if path else start, cost, "".join(r[3] for r in path))
        for start, search in zip(FOLLOWERS, searches)
        for cost, path in search
    ]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_REPAIR = pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])
_TURN = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])
_PIECE = pa.schema(
    [("conv_id", pa.int64()), ("piece", pa.int64()), ("whole", pa.bool_()), ("turns", pa.list_(_TURN)), ("repairs", pa.list_(_REPAIR))]
)
_CHOSEN = pa.schema([("piece", pa.int64()), ("chosen", _REPAIR)])
_EDIT = pa.schema(
    [("conv_id", pa.int64()), ("piece", pa.int64()), ("place", pa.int32()), ("turn", pa.int64()), ("fault", pa.string()),
     ("edit", pa.string()), ("role_before", pa.string()), ("role", pa.string()), ("text", pa.string()), ("cost", pa.int64())]
)
_SUMMARY = pa.schema(
    [("conv_id", pa.int64())] + [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _as_repair(repair: Repair) -> dict:
    return dict(zip(("before", "after", "cost", "edits"), repair))


def _cut(rows: Iterable[tuple]) -> Iterator[tuple[int, int, list[dict]]]:
    """Cut ordered turns into pieces: conversation, first position, turns."""
    held, chars, last = [], 0, None
    for conv_id, at, turn, role, text, fault in rows:
        if held and (last[0] != conv_id or len(held) == PIECE_TURNS or chars > PIECE_CHARS):
            yield last[0], first, held
            held, chars = [], 0
        # Copies of a turn are neighbours, and always in one partition.
        if last == (conv_id, turn, role, text) and fault != "blank":
            fault = "duplicate"
        first = first if held else at
        held.append({"turn": turn, "role": role, "text": text, "fault": fault})
        chars += len(text)
        last = conv_id, turn, role, text
    if held:
        yield last[0], first, held


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the pieces of a partition.  Its first and last conversation may
    have more pieces in other partitions."""

    repairs_of = lru_cache(5_000)(piece_repairs)  # most conversations have one of a few patterns

    def repaired() -> Iterator[tuple]:
        previous = None
        for (conv_id, first, turns), following in pairwise(chain(_cut(_rows(batches)), [(None, None, None)])):
            whole = previous not in (None, conv_id) and following[0] not in (None, conv_id)
            found = repairs_of(tuple((t["role"][:1], t["fault"]) for t in turns), whole)
            yield conv_id, first, whole, turns, [_as_repair(r) for r in found]
            previous = conv_id

    yield from _batches(repaired(), _PIECE, 8)


def _choices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose one repair for each piece of the conversations that have several."""

    def chosen() -> Iterator[tuple]:
        for _, parts in groupby(_rows(batches), lambda row: row[0]):
            parts = [(piece, [tuple(r.values()) for r in repairs]) for _, piece, repairs in parts]
            _, path = next(lightest([repairs for _, repairs in parts], "", GOALS, False))
            yield from ((piece, _as_repair(repair)) for (piece, _), repair in zip(parts, path))

    yield from _batches(chosen(), _CHOSEN, 50)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the chosen repair of each piece, one row per edit."""

    def carried_out() -> Iterator[tuple]:
        for conv_id, piece, turns, repair in _rows(batches):
            state, turns = repair["before"], iter(turns)
            for place, letter in enumerate(repair["edits"]):
                t = {"turn": None, "role": None, "text": "", "fault": None} if letter == "I" else next(turns)
                role = t["role"]
                if letter == "D":
                    role, cost = None, DELETE
                else:
                    cost = {"K": 0, "R": REROLE, "I": INSERT}[letter] + (TRUNCATED if t["fault"] == "truncated" else 0)
                    state = role[:1] if letter == "K" else next(r for r in FOLLOWERS[state] if r in ROLES)
                    role = role if letter == "K" else ROLES[state]
                yield conv_id, piece, place, t["turn"], t["fault"], EDITS[letter], t["role"], role, t["text"], cost

    yield from _batches(carried_out(), _EDIT, 2000)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    Returns one row per edit, in the order of piece and place within a
    conversation: conv_id, piece, place, turn, fault (blank, duplicate,
    truncated or null), edit (keep, rerole, delete or insert), role_before,
    role (null for deleted turns), text and cost.

    Turns are taken by number, nulls first, then by role and text.  A turn's
    first fault counts: blank, the same role and text as an earlier turn, or no
    full stop, exclamation or question mark at its end.  A null role or text
    counts as empty.  Turns without a conv_id belong to no conversation and are
    left out.  Other columns are ignored.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    rows = rows.withColumn("text_key", F.md5("text"))
    # Texts said more than once by a role, with the turn that said it first.
    same = ["conv_id", "role", "text_key"]
    said = rows.groupBy(*same).agg(F.count("*").alias("times"), F.min(F.struct("turn")).alias("first")).where("times > 1").drop("times")
    known = rows.join(said, same, "left").select(
        "conv_id", "turn", "role", "text", "text_key",
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn")), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
        .alias("fault"),
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_key")]
    ordered = known.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.select("conv_id", F.monotonically_increasing_id().alias("at"), "turn", "role", "text", "fault")
    pieces = stored(ordered.mapInArrow(_pieces, from_arrow_schema(_PIECE)), "conversation-repair")

    parts = pieces.where("NOT whole").select("conv_id", "piece", "repairs")
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    chosen = parts.mapInArrow(_choices, from_arrow_schema(_CHOSEN))
    decided = pieces.join(chosen, "piece", "left").select("conv_id", "piece", "turns", F.coalesce("chosen", F.col("repairs")[0]))
    return decided.mapInArrow(_edits, from_arrow_schema(_EDIT))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summed() -> Iterator[tuple]:
        for conv_id, edits in groupby(_rows(batches), lambda row: row[0]):
            faults, numbers, illegal, cost, audit = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], 0, 0, []
            digest, separator, before, distinct = hashlib.sha256(), "", None, 0
            for _, turn, fault, edit, role_before, role, text, price in edits:
                cost += price
                audit.append(edit[0].upper())
                if fault:
                    faults[fault] += 1
                if edit != "insert":
                    if turn is not None and turn not in numbers[-1:]:
                        numbers, distinct = [*numbers[:1], turn], distinct + 1
                    illegal += before is not None and before + role_before[:1] not in ("su", "ua", "au")
                    before = role_before[:1]
                if edit != "delete":
                    digest.update(f"{separator}{role}:{text}".encode())
                    separator = "\n"
            gaps = numbers[-1] - numbers[0] + 1 - distinct if numbers else 0
            yield conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    yield from _batches(summed(), _SUMMARY, 500)


def repair_summaries(edits: DataFrame) -> DataFrame:
    """One row per repaired conversation: missing turn numbers (gaps), turns of
    each fault, neighbours whose roles may not follow each other (illegal), the
    cost and edits of the repair, and a digest of the repaired conversation.

    Edits are read in order, one at a time, so a conversation of any length
    takes little memory besides its list of edits."""
    text = F.when(F.col("edit") != "delete", F.col("text")).alias("text")
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place")
    return ordered.select("conv_id", "turn", "fault", "edit", "role_before", "role", text, "cost").mapInArrow(
        _summaries, from_arrow_schema(_SUMMARY)
    )
