"""Repairing the structure of conversations with the fewest and lightest edits.

A repaired conversation is empty or runs user, assistant, user, assistant and so on,
after one system turn at most. Which turns to keep, give another role, delete or
insert is a shortest path through a lattice of turns and roles with whole-numbered
costs. An auction finds it: every node has a price, the path grows towards the
neighbour that offers most and shrinks, raising a price, where no neighbour does.
The final prices show which edits lie on cheapest paths, and among those the one
whose letters come first is followed.

Spark numbers the turns of each conversation across tasks and finds repeated ones. A
conversation enters the search as one letter a turn, and its texts are read in a stream,
so memory stays small for very long conversations too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.operators.ordinals import with_ordinal
from textlens.session import materialize

KEEP, RENAME, DELETE, INSERT = "KRDI"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = "sua"
"""Initials of system, user and assistant; any other role can't be kept."""
FAULTS = ("", "truncated", "duplicate", "blank")
BLANKS = " \t\n\x0b\x0c\r"

BEGIN, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(BEGIN, "s"): SYSTEM} | {(state, "u"): USER for state in (BEGIN, SYSTEM, ASSISTANT)} | {(USER, "a"): ASSISTANT}
"""What the last kept turn is after each allowed initial."""
AT_END = ((0, ""), (2 * INSERT_COST, INSERT * 2), (INSERT_COST, INSERT), (0, ""))
"""Cost and edits that complete a conversation after its last turn, by state."""
PIECE = 8
"""Turns that one auction covers; equal pieces are solved once a worker."""
STRETCH = 10_000
HEAD = 100


def _letter(role: int, fault: int) -> str:
    return chr(ord("A") + 4 * fault + role)


def _turn(letter: str) -> tuple[str, int]:
    fault, role = divmod(ord(letter) - ord("A"), 4)
    return (ROLES + " ")[role], fault


def _arcs(turn: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """`(edit, cost, turns consumed, next state)` of each edit allowed before or on a turn."""
    role, fault = _turn(turn)
    other = NEXT.get((state, "u"), ASSISTANT)
    yield DELETE, DELETE_COST, 1, state
    yield INSERT, INSERT_COST, 0, other
    if FAULTS[fault] in ("", "truncated"):
        extra = TRUNCATED_COST if FAULTS[fault] else 0
        yield RENAME, RENAME_COST + extra, 1, other
        if (state, role) in NEXT:
            yield KEEP, extra, 1, NEXT[state, role]


@lru_cache(maxsize=200_000)
def cheapest_edits(turns: str, after: tuple[int, ...]) -> tuple[tuple[int, str, int], ...]:
    """`(cost, edits, last state)` of a piece for each state before it, given what each state after it costs."""
    size, goal = len(turns), 4 * len(turns) + 4
    arcs = [[(e, c, 4 * (i + n) + to) for e, c, n, to in _arcs(turns[i], state)] for i in range(size) for state in range(4)]
    arcs += [[("", cost, goal)] for cost in after]
    # No path is cheaper than the least edit of each turn that is left, so prices may start there.
    price = [0] * (goal + 1)
    for i in reversed(range(size)):
        least = min(c for state in range(4) for _, c, n, _ in _arcs(turns[i], state) if n)
        price[4 * i : 4 * i + 4] = [price[4 * i + 4] + least] * 4
    for origin in range(4):
        path = [origin]
        while path[-1] != goal:
            here = path[-1]
            offer, towards = min((cost + price[to], to) for _, cost, to in arcs[here])
            if price[here] == offer:
                path.append(towards)
            else:
                price[here] = offer
                if len(path) > 1:
                    path.pop()
    tight = [sorted((edit, to) for edit, cost, to in out if price[here] == cost + price[to]) for here, out in enumerate(arcs)]

    @lru_cache(maxsize=None)
    def leads_on(here: int) -> bool:
        return here == goal or any(leads_on(to) for _, to in tight[here])

    found = []
    for origin in range(4):
        here, edits = origin, []
        while here < 4 * size:
            edit, here = next((edit, to) for edit, to in tight[here] if leads_on(to))
            edits.append(edit)
        found.append((price[origin], "".join(edits), here - 4 * size))
    return tuple(found)


def repair_edits(turns: str) -> tuple[int, str]:
    """Least cost of a conversation given as one letter a turn, and its edits, least in ASCII order among the cheapest."""
    pieces = [turns[k : k + PIECE] for k in range(0, len(turns), PIECE)]
    after, total, solved = tuple(cost for cost, _ in AT_END), 0, []
    for piece in reversed(pieces):
        solved.append(cheapest_edits(piece, after))
        costs = [cost for cost, _, _ in solved[-1]]
        total += min(costs)
        after = tuple(cost - min(costs) for cost in costs)
    state, edits = BEGIN, []
    for found in reversed(solved):
        _, part, state = found[state]
        edits.append(part)
    return total + after[BEGIN], "".join(edits) + AT_END[state][1]


def _in_order(turns: DataFrame) -> tuple[DataFrame, list]:
    """The turns without nulls, and the order of a conversation: by turn, then role and text.

    A text is ordered by its beginning and a hash, so that whole texts needn't be moved to number them.
    """
    filled = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    keyed = filled.withColumn("_head", F.substring("text", 1, HEAD)).withColumn("_digest", F.md5("text"))
    return keyed, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("_head"), F.col("_digest")]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """`(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)` for each conversation of `turns(conv_id, turn, role, text)`.

    Turns are taken by number, nulls first, then by role and text. The first fault of
    a turn counts: blank (white space only), duplicate (role and text seen earlier in the
    conversation), truncated (doesn't end in a full stop, exclamation or question
    mark). `illegal` counts neighbours whose roles can't follow each other, `gaps` the
    turn numbers missing between the least and the greatest. `audit` has a letter an
    edit: keep, rename to user or assistant, delete, insert an empty turn. Null roles
    and texts are taken as one space. Rows with a null `conv_id` are left out, other
    columns ignored; an empty table gives an empty result.
    """
    keyed, order = _in_order(turns)
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(last == "", 3).when(~last.isin(".", "!", "?"), 1).otherwise(0)
    slim = keyed.withColumn("_fault", fault).drop("text")
    numbered = materialize(with_ordinal(slim, order, partition_by=["conv_id"], name="_place"))
    firsts = numbered.groupBy("conv_id", "role", "_digest").agg(F.min("_place").alias("_place"))
    firsts = firsts.select("conv_id", "_place", F.lit(True).alias("_first"))
    role = F.position(F.left("role", F.lit(1)), F.lit(ROLES)) - 1
    role = F.when((F.col("role") == "") | (role < 0), 3).otherwise(role)
    fault = F.when((F.col("_fault") < 3) & F.col("_first").isNull(), 2).otherwise(F.col("_fault"))
    letters = numbered.join(firsts, ["conv_id", "_place"], "left").select(
        "conv_id", "_place", F.char(F.lit(ord("A")) + 4 * fault + role).alias("letter")
    )
    stretch = F.floor(F.col("_place") / STRETCH).alias("stretch")
    for key, part in ((["conv_id", stretch], "_place"), (["conv_id"], "stretch")):
        listed = F.array_sort(F.collect_list(F.struct(part, "letter")))
        letters = letters.groupBy(*key).agg(listed.alias("_list")).withColumn("letter", F.array_join("_list.letter", ""))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation in batch.column("letter").to_pylist():
                known = [_turn(letter) for letter in conversation]
                roles, faults = [r for r, _ in known], [f for _, f in known]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
                rows.append((*(faults.count(k) for k in (3, 2, 1)), illegal, *repair_edits(conversation)))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5 + [pa.array([], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names)

    names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    solved = letters.select("conv_id", "letter").mapInArrow(solve, f"conv_id {kind}, " + ", ".join(f"{n} long" for n in names[1:6]) + ", audit string")
    missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    gaps = numbered.select("conv_id", "turn").distinct().groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).alias("gaps"))
    return solved.join(gaps, "conv_id").select("conv_id", "gaps", *names[1:])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """`(conv_id, place, role, text)`: the turns that the `audit` of :func:`plan_repairs` leaves, numbered from 0.

    Every conversation lies in one partition, in order. Its turns pass through in a stream.
    """
    keyed, order = _in_order(turns)
    plan = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = keyed.withColumn("_kind", F.lit(1)).unionByName(plan.withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "_kind", *order)

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, at, state, place = None, "", 0, BEGIN, 0
        out: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal state, place
            out.append((conversation, place, role, text))
            state, place = NEXT[state, role[0]], place + 1

        def insert() -> None:
            nonlocal at
            while edits[at : at + 1] == INSERT:
                add("assistant" if state == USER else "user", "")
                at += 1

        for batch in batches:
            id_type = batch.column("conv_id").type
            for key, kind, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "_kind", "role", "text"))):
                insert()  # before this turn, or at the end of the conversation before
                if kind == 0:
                    conversation, edits, at, state, place = key, text, 0, BEGIN, 0
                    continue
                edit, at = edits[at], at + 1
                if edit == RENAME:
                    role = "assistant" if state == USER else "user"
                if edit != DELETE:
                    add(role, text)
            if out:
                yield _batch(out, id_type)
                out.clear()
        insert()
        if out:
            yield _batch(out, id_type)

    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = both.select("conv_id", "_kind", "role", "text")
    return rows.mapInArrow(change, f"conv_id {kind}, place long, role string, text string")


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = (id_type, pa.int64(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["conv_id", "place", "role", "text"])


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """`(conv_id, sha256)` over the `role:text` of a conversation's turns, joined by newlines.

    `turns` must be as :func:`repaired_turns` returns them; conversations without turns have no row.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None
        for batch in batches:
            done = []
            for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if state is not None:
                        done.append((conversation, state.hexdigest()))
                    conversation, state = key, hashlib.sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            id_type = batch.column("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in done], id_type), pa.array([r[1] for r in done], pa.string())], names)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conversation], id_type), pa.array([state.hexdigest()])], names)

    names = ["conv_id", "sha256"]
    return turns.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of each conversation with `repaired_sha256`, the hash of its repaired turns."""
    plans = materialize(plan_repairs(turns))
    hashes = conversation_hashes(repaired_turns(turns, plans))
    return plans.join(hashes, "conv_id", "left").select(
        *plans.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
