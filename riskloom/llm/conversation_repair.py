"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn, then pairs of a user and an
assistant turn, or no turns at all. Each row is kept, given another role or
deleted, and empty turns may be inserted. The choices form a lattice: a node says
how many rows are done and which role comes next, and each edit is an arc with
an integer cost.

The cheapest path is found by auction. Every node has a price that never exceeds
its distance to the end. A path grows from the node in question: while the
price of its last node is less than the cheapest arc plus the price there, the
price rises and the path shrinks by a node; otherwise it extends along that arc.
Once the path meets a node whose price is known to be its distance, all
its prices are distances. Nodes near the end go first, so no path grows long.
In the end, arcs whose cost equals the difference of the prices are tight: every
cheapest path consists of them, and the one with the least letters is traced.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETAG, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# What may come next: anything that starts a conversation, a user turn after a system turn, an
# assistant turn, or a user turn or the end.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT_ROLE = {START: "user", AFTER_SYSTEM: "user", AFTER_USER: "assistant", AFTER_ASSISTANT: "user"}
AFTER_ROLE = {"user": AFTER_USER, "assistant": AFTER_ASSISTANT}
# Rows between nodes whose distances are settled one after the other.
STRIDE = 8
END = (-1, 0)

# Characters outside white space, and those that may close a text.
INK = r"[^\x20\x09-\x0D]"
CLOSING = r"[.!?]"

Node = tuple[int, int]


def arcs(rows: str, node: Node) -> list[tuple[str, int, Node]]:
    """(edit, cost, next node) for all edits at a node, in the order of their letters.

    ``rows`` has a letter per row: the initial of its role if that is s, u or a, else
    ``o``, in upper case if the text is truncated; ``x`` must be deleted.
    """
    done, state = node
    after = AFTER_ROLE[NEXT_ROLE[state]]
    found = [("I", INSERT, (done, after))]
    if done == len(rows):
        return [("", 0, END), *found] if state in (START, AFTER_ASSISTANT) else found
    row = rows[done]
    found.insert(0, ("D", DELETE, (done + 1, state)))
    if row != "x":
        extra = TRUNCATED if row.isupper() else 0
        if row.lower() == NEXT_ROLE[state][0]:
            found.append(("K", extra, (done + 1, after)))
        elif row.lower() == "s" and state == START:
            found.append(("K", extra, (done + 1, AFTER_SYSTEM)))
        found.append(("R", RETAG + extra, (done + 1, after)))
    return found


def settle(rows: str, origin: Node, prices: dict[Node, int], settled: set[Node]) -> None:
    """Raise prices until that of ``origin`` is its distance to the end."""
    path = [origin]
    while path[-1] not in settled:
        node = path[-1]
        best, target = min((cost + prices[to], to) for _, cost, to in arcs(rows, node))
        if prices[node] < best:
            prices[node] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(target)
    settled.update(path)


@lru_cache(maxsize=100_000)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: the least letters in ASCII order where costs tie."""
    prices, settled = {END: 0}, {END}
    start, base, stop = (0, START), 0, len(rows) + 1
    for first in range(len(rows) // STRIDE * STRIDE, -1, -STRIDE):
        # No node is nearer to the end than the nearest of those settled before.
        prices.update({(done, state): base for done in range(first, stop) for state in range(4)})
        origins = [(first, state) for state in range(4)]
        for origin in origins:
            settle(rows, origin, prices, settled)
        base, stop = min(prices[origin] for origin in origins), first

    # Tight arcs may also lead to nodes that no cheapest path reaches; those are left again.
    path, letters, closed = [start], [], set()
    while path[-1] != END:
        node = path[-1]
        for edit, cost, to in arcs(rows, node):
            if to not in closed and prices[node] == cost + prices[to]:
                path.append(to)
                letters.append(edit)
                break
        else:
            closed.add(path.pop())
            letters.pop()
    return prices[start], "".join(letters)


def edited_turns(rows: str, edits: str) -> list[dict]:
    """Turns after the edits: the row they come from (null if inserted), and their role (null if kept)."""
    turns, row, state = [], 0, START
    for edit in edits:
        if edit != "D":
            role = None if edit == "K" else NEXT_ROLE[state]
            turns.append({"row": None if edit == "I" else row, "role": role})
            state = AFTER_SYSTEM if edit == "K" and rows[row].lower() == "s" else AFTER_ROLE[NEXT_ROLE[state]]
        row += edit != "I"
    return turns


EDITED = pa.struct(
    [
        ("cost", pa.int64()),
        ("audit", pa.string()),
        ("turns", pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))),
    ]
)


def _edit(rows: pa.Array) -> pa.Array:
    found = []
    for letters in rows.to_pylist():
        cost, edits = cheapest_edits(letters)
        found.append({"cost": cost, "audit": edits, "turns": edited_turns(letters, edits)})
    return pa.array(found, EDITED)


def repair(rows: DataFrame) -> DataFrame:
    """Audit and repair each conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Rows are taken by ``turn``, nulls first, and by role and text within a turn. A
    row is blank (no visible character), else a duplicate (role and text seen
    earlier), else truncated (not closed by ``.``, ``!`` or ``?``), or without fault.

    Returns per conversation the turn numbers missing between the first and the last
    (``gaps``), how many rows have each fault, how many neighbouring roles are
    ``illegal``, the ``cost`` of the cheapest repair, its edits as letters (``audit``:
    Keep, Rerole, Delete, Insert), and the ``repaired`` turns. A null role or text
    counts as one space. Null ids form one conversation. A conversation is held
    as one row. An empty table gives an empty one. Other columns are dropped.
    """
    space = F.lit(" ")
    in_turn = ["turn", "role", "text"]
    turns = rows.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(*in_turn)
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(order), initial)
    turns = turns.withColumn("place", F.row_number().over(order)).withColumn("illegal", ~pair.isin("su", "ua", "au"))
    turns = turns.withColumn("again", F.row_number().over(alike) > 1)
    fault = (
        F.when(~F.col("text").rlike(INK), "blank")
        .when(F.col("again"), "duplicate")
        .when(~F.col("text").rlike(rf"{CLOSING}[\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("")
    )
    turns = turns.withColumn("fault", fault)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    )
    numbers = F.collect_set("turn")
    conversations = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"), "role", "text"))).alias("rows"),
    )
    edit_rows = F.arrow_udf(_edit, "cost bigint, audit string, turns array<struct<row: int, role: string>>")
    edited = conversations.withColumn("edited", edit_rows(F.array_join("rows.letter", "")))

    def turn(edit):
        # An inserted turn comes from no row; unlike a plain index, get allows for the null that gives.
        row = F.get("rows", edit["row"])
        return F.struct(F.coalesce(edit["role"], row["role"]).alias("role"), F.coalesce(row["text"], F.lit("")).alias("text"))

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    return edited.select("conv_id", *counts, "edited.cost", "edited.audit", F.transform("edited.turns", turn).alias("repaired"))
