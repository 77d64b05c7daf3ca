"""Repair the roles of conversations at least cost and render them for training.

A legal conversation is an optional system turn, then user and assistant turns in alternation,
beginning with the user. An automaton over the last role knows which turn may follow. Every
turn of the input is kept, given another role, or merged into the turn before it; an empty turn
may be put in front of it. Dynamic programming finds the cheapest sequence of such steps.

Long conversations are repaired in blocks. The costs from every state before a block to every
state after it form a small matrix; combining the matrices of a conversation fixes the states
between its blocks, after which each block is repaired on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.session import materialise

BLOCK_TURNS = 512
ROLES = ("system", "user", "assistant")
#: State 0 is the start; state r + 1 follows a turn of role r.
NEXT = {0: (0, 1), 1: (1,), 2: (2,), 3: (1,)}
STATES = len(ROLES) + 1
KEEP, MERGE, NAME, RELABEL, INSERT, MERGE_OTHER = 0, 1, 1, 2, 3, 4
_ENDLESS = 1 << 60

Step = tuple[int, str, tuple[int, ...]]


def _steps(role: int | None) -> dict[tuple[int, int], Step]:
    """Cheapest step for a turn of ``role`` between two states: cost, action and the roles of
    empty turns put in front. A turn of unknown role may take any."""
    best: dict[tuple[int, int], Step] = {}
    for begin in range(STATES):
        for state, inserted in [(begin, ()), *((new + 1, (new,)) for new in NEXT[begin])]:
            options = [(new + 1, KEEP if new == role else NAME if role is None else RELABEL, "keep" if new == role else "relabel")
                       for new in NEXT[state]]
            if state and not inserted:
                options.append((state, MERGE if role == state - 1 else MERGE_OTHER, "merge"))
            for end, cost, action in options:
                step = (cost + INSERT * len(inserted), action, inserted)
                if (begin, end) not in best or step < best[begin, end]:
                    best[begin, end] = step
    return best


_TABLES = {role: _steps(role) for role in (None, 0, 1, 2)}


def _forward(roles: list[int | None], begin: int) -> tuple[list[int], list[list[int]]]:
    """Cost of each end state when starting in ``begin``, and where each state came from."""
    costs, came = [0 if state == begin else _ENDLESS for state in range(STATES)], []
    for role in roles:
        new, back = [_ENDLESS] * STATES, [0] * STATES
        for (state, end), (cost, _, _) in _TABLES[role].items():
            if costs[state] + cost < new[end]:
                new[end], back[end] = costs[state] + cost, state
        costs = new
        came.append(back)
    return costs, came


def repair(roles: list[int | None], begin: int = 0, end: int | None = None) -> list[tuple[int, Step]]:
    """Role and step of each turn on the cheapest legal way from ``begin`` to ``end`` (to any
    state if None)."""
    costs, came = _forward(roles, begin)
    state = min(range(STATES), key=costs.__getitem__) if end is None else end
    found = []
    for role, back in zip(reversed(roles), reversed(came), strict=True):
        found.append((state - 1, _TABLES[role][back[state], state]))
        state = back[state]
    return found[::-1]


def render(role: int, text: str | None, action: str, inserted: tuple[int, ...]) -> str:
    """Text of a turn as it stands in the rendered conversation; a merged one has no header.
    Markers that the text itself holds are broken up."""
    headers = [f"<|{ROLES[r]}|>\n\n" for r in inserted] + ([] if action == "merge" else [f"<|{ROLES[role]}|>\n"])
    return "".join(headers) + (text or "").replace("<|", "< |") + "\n"


def _by_block(turns: DataFrame, schema: str, of_block: Callable[[list[dict]], Iterator[dict]]) -> DataFrame:
    """Apply a function to the turns of every block, ordered by turn, role and text."""
    columns = turns.columns
    kinds = pa.schema([(part.split()[0], {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}[part.split()[1]])
                       for part in schema.split(", ")])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for _, block in groupby(rows(batches), key=lambda row: (row["conv_id"], row["block"])):
            out.extend(of_block(list(block)))
            if len(out) >= 2000:
                yield pa.RecordBatch.from_pylist(out, schema=kinds)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=kinds)

    order = [name for name in ("conv_id", "block", "turn", "role", "text") if name in columns]
    return turns.repartition("conv_id", "block").sortWithinPartitions(*order).mapInArrow(of_batches, schema)


def _roles(block: list[dict]) -> list[int | None]:
    names = {name: i for i, name in enumerate(ROLES)}
    return [names.get((row["role"] or "").strip().lower()) for row in block]


def _block_costs(block: list[dict]) -> Iterator[dict]:
    roles = _roles(block)
    yield {"conv_id": block[0]["conv_id"], "block": block[0]["block"],
           "costs": [cost for begin in range(STATES) for cost in _forward(roles, begin)[0]]}


def _states_between(blocks: pa.Table) -> pa.Table:
    """States before and after each block of one conversation on its cheapest way."""
    rows = sorted(blocks.to_pylist(), key=lambda row: row["block"])
    costs, came = [0] + [_ENDLESS] * (STATES - 1), []
    for row in rows:
        ways = [[costs[a] + row["costs"][a * STATES + b] for a in range(STATES)] for b in range(STATES)]
        came.append([min(range(STATES), key=way.__getitem__) for way in ways])
        costs = [min(way) for way in ways]
    state, found = min(range(STATES), key=costs.__getitem__), []
    for row, back in zip(reversed(rows), reversed(came), strict=True):
        found.append({"conv_id": row["conv_id"], "block": row["block"], "begin": back[state], "end": state})
        state = back[state]
    return pa.Table.from_pylist(found, schema=pa.schema([(name, pa.int64()) for name in ("conv_id", "block", "begin", "end")]))


def _repair_block(block: list[dict]) -> Iterator[dict]:
    steps = repair(_roles(block), block[0]["begin"], block[0]["end"])
    for row, (role, (cost, action, inserted)) in zip(block, steps, strict=True):
        yield {"conv_id": row["conv_id"], "turn": row["turn"], "role": ROLES[role], "action": action, "inserted": len(inserted),
               "cost": cost, "rendered": render(role, row["text"], action, inserted)}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair and render conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per turn with a conv_id: ``conv_id``, ``turn``, its new ``role``, ``action``
    (keep, relabel or merge), ``inserted`` (empty turns put before it), ``cost`` and
    ``rendered``. The rendered pieces of a conversation in turn order are its training text.
    Unknown and null roles may take any role; null texts are empty; turns without a number come
    first, and turns that share one are ordered by role and text."""
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"),
        F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK_TURNS).cast("long").alias("block"))
    costs = _by_block(turns.drop("text"), "conv_id long, block long, costs array<long>", _block_costs)
    between = materialise(costs.groupBy("conv_id").applyInArrow(_states_between, "conv_id long, block long, begin long, end long"), "chat-states")
    return _by_block(turns.join(between, ["conv_id", "block"]),
                     "conv_id long, turn long, role string, action string, inserted long, cost long, rendered string", _repair_block)
