"""Repair of conversation structure: the cheapest edits after which the roles alternate.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. A Viterbi decoder walks through the turns and keeps, for each
state of that pattern, the cheapest edits so far (the survivor). Survivors are paths in a
tree of backpointers that count their references. Once all survivors share an ancestor,
the edits up to it are final and leave the tree. Memory holds only the edits still open,
however long the conversation is.

Spark sorts the turns and streams each conversation through one task: its edits, like the
digest of its repaired text, depend on all earlier turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
COMPLETE = (START, ASSISTANT)


@dataclass(frozen=True)
class Costs:
    """Cost of each edit; `truncated` is added for a truncated turn that stays. An insertion must cost something."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edit:
    """A node of the backpointer tree: an edit, done `times` times in a row, after those of its parent."""

    __slots__ = ("parent", "kind", "role", "text", "times", "references")

    def __init__(self, parent: Edit | None, kind: str, role: str | None = None, text: str | None = None) -> None:
        self.parent, self.kind, self.role, self.text, self.times, self.references = parent, kind, role, text, 1, 0
        if parent is not None:
            parent.references += 1


def _release(node: Edit | None) -> None:
    """Gives up one reference; a node without any gives up its parent."""
    while node is not None:
        node.references -= 1
        if node.references:
            return
        node = node.parent


def _open_suffix(node: Edit) -> str:
    """The kinds of all edits still in the tree, up to `node`."""
    kinds = []
    while node.parent is not None:
        kinds.append(node.kind * node.times)
        node = node.parent
    return "".join(reversed(kinds))


class Decoder:
    """Finds the cheapest edits of one conversation; of equally cheap ones, the least by their letters."""

    def __init__(self, costs: Costs = Costs()) -> None:
        self.costs = costs
        root = Edit(None, "")
        root.references = 1
        self.survivors: dict[int, tuple[int, Edit]] = {START: (0, root)}
        self.root, self.open, self.check_at = root, 0, 32

    def _offer(self, into: dict, state: int, cost: int, parent: Edit, kind: str, role: str | None, text: str | None) -> None:
        best = into.get(state)
        if best is None or cost < best[0]:
            into[state] = (cost, parent, kind, role, text)
        elif cost == best[0] and _open_suffix(parent) + kind < _open_suffix(best[1]) + best[2]:
            into[state] = (cost, parent, kind, role, text)

    def _replace(self, survivors: dict[int, tuple[int, Edit]]) -> None:
        for _, node in survivors.values():
            node.references += 1
        for _, node in self.survivors.values():
            _release(node)
        self.survivors = survivors

    def _insert(self) -> None:
        """Lets survivors reach further states by insertions."""
        for role in ("u", "a", "u"):
            offers: dict = {}
            for state, (cost, node) in self.survivors.items():
                if state in FOLLOWS[role]:
                    self._offer(offers, FOLLOWS[role][state], cost + self.costs.insert, node, INSERT, ROLES[role], "")
            grown = dict(self.survivors)
            for state, (cost, parent, *edit) in offers.items():
                old = grown.get(state)
                if old is None or cost < old[0] or (cost == old[0] and _open_suffix(parent) + INSERT < _open_suffix(old[1])):
                    grown[state] = (cost, Edit(parent, *edit))
            self._replace(grown)

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> Iterator[Edit]:
        """Takes the next turn; returns the edits that became final."""
        after: dict[int, tuple[int, Edit]] = {}
        if must_go:
            for state, (cost, node) in self.survivors.items():
                if node.kind == DELETE and node.references == 1:
                    node.times += 1  # no other path runs through it
                else:
                    node = Edit(node, DELETE)
                after[state] = (cost + self.costs.delete, node)
        else:
            self._insert()
            stays = self.costs.truncated if truncated else 0
            offers: dict = {}
            for state, (cost, node) in self.survivors.items():
                self._offer(offers, state, cost + self.costs.delete, node, DELETE, None, None)
                for initial, follows in FOLLOWS.items():
                    if state not in follows:
                        continue
                    if role[:1] == initial:
                        self._offer(offers, follows[state], cost + stays, node, KEEP, role, text)
                    elif initial != "s":
                        cost_of_role = cost + stays + self.costs.rerole
                        self._offer(offers, follows[state], cost_of_role, node, REROLE, ROLES[initial], text)
            # What can follow the start or a system turn can follow an assistant turn too, but for the system turn itself.
            cheap = offers[ASSISTANT][0] if ASSISTANT in offers else float("inf")
            for state, (cost, parent, *edit) in offers.items():
                if not (state == SYSTEM and cost > cheap) and not (state == START and cost > cheap + self.costs.delete):
                    after[state] = (cost, Edit(parent, *edit))
        self._replace(after)
        self.open += 1
        return self._final() if self.open >= self.check_at else iter(())

    def _final(self) -> Iterator[Edit]:
        """Takes the edits that all survivors share out of the tree."""
        path = []
        node = next(iter(self.survivors.values()))[1]
        while node is not self.root:
            path.append(node)
            node = node.parent
        done = []
        # A reference count of 1 means that all survivors run through the one child.
        while path and self.root.references == 1 and path[-1].references:
            child = path.pop()
            child.parent = None
            self.root = child
            done.append(child)
        if done:
            # The last of them stays as the root, so its own edit is handed out as a copy.
            last = done[-1]
            done[-1] = Edit(None, last.kind, last.role, last.text)
            done[-1].times, last.times = last.times, 0
        self.open = len(path)
        self.check_at = max(32, 2 * self.open)
        return iter(done)

    def finish(self) -> tuple[int, list[Edit]]:
        """(cost of the repair, the edits still open)."""
        self._insert()
        ends = [(cost, _open_suffix(node), state) for state, (cost, node) in self.survivors.items() if state in COMPLETE]
        cost, _, state = min(ends)
        edits, node = [], self.survivors[state][1]
        while node is not self.root:
            edits.append(node)
            node = node.parent
        return cost, edits[::-1]


def with_faults(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(conversation, turn, role, text, fault) of every row, sorted within tasks that hold whole conversations.

    The first fault counts: `blank`, `duplicate` (role and text seen earlier in the
    conversation) or `truncated` (the last character that is not white space is no
    full stop, exclamation or question mark).
    """
    named = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"),
    )
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(~F.rlike("text", F.lit(WORD)), "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z")), "truncated")
    )
    placed = named.repartition("conversation").withColumn("nth", F.row_number().over(same)).withColumn("fault", fault)
    order = ["conversation", F.asc_nulls_first("turn"), "role", "text", "nth"]
    return placed.sortWithinPartitions(*order).drop("nth")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, turn, role, text, fault) row by row."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _decoded(batches: Iterator[pa.RecordBatch], costs: Costs, row: Callable, edit: Callable, end: Callable) -> Iterator:
    """Runs the decoder over sorted turns, telling of every turn, every final edit and every conversation's end."""
    decoder, current = None, None
    for key, turn, role, text, fault in _conversations(batches):
        if decoder is None or key != current:
            if decoder is not None:
                yield from _ended(decoder, current, edit, end)
            decoder, current = Decoder(costs), key
        row(turn, role, fault)
        for final in decoder.add(role, text, fault in ("blank", "duplicate"), fault == "truncated"):
            yield from edit(current, final)
    if decoder is not None:
        yield from _ended(decoder, current, edit, end)


def _ended(decoder: Decoder, key: object, edit: Callable, end: Callable) -> Iterator:
    cost, edits = decoder.finish()
    for final in edits:
        yield from edit(key, final)
    yield from end(key, cost)


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _output(turns: DataFrame, conversation: str, columns: str):
    """(Spark schema, Arrow schema) of an output that starts with the conversation's key."""
    spark_schema = StructType([turns.schema[conversation], *StructType.fromDDL(columns).fields])
    return spark_schema, to_arrow_schema(spark_schema)


def repaired_turns(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    costs: Costs = Costs(),
) -> DataFrame:
    """The turns of every repaired conversation: (<conversation>, place, edit, role, text), in order from 0.

    `edit` is K for a turn that stays, R for one that got a new role and I for an
    inserted, empty one. Blank turns and duplicates go. Turns are ordered by `turn`, nulls
    first, then by role and text; a null role or text counts as one space. Rows without a
    conversation id form one conversation. Other columns are not used.
    """
    spark_schema, arrow_schema = _output(turns, conversation, "place long, edit string, role string, text string")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0

        def edit(key: object, final: Edit) -> Iterator[tuple]:
            nonlocal place
            if final.role is not None:
                yield key, place, final.kind, final.role, final.text
                place += 1

        def end(key: object, cost: int) -> Iterator[tuple]:
            nonlocal place
            place = 0
            return iter(())

        yield from _batched(_decoded(batches, costs, lambda *_: None, edit, end), arrow_schema)

    return with_faults(turns, conversation, turn, role, text).mapInArrow(repair, spark_schema)


@dataclass
class _Summary:
    """What a conversation's row needs, gathered as its turns pass by."""

    first: int | None = None
    last: int | None = None
    distinct: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    role: str | None = None
    kept: int = 0
    audit: list[str] = field(default_factory=list)
    digest: object = field(default_factory=hashlib.sha256)

    def add(self, turn: int | None, role: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role

    def edit(self, final: Edit) -> None:
        self.audit.append(final.kind * final.times)
        if final.role is not None:
            self.digest.update(("\n" * bool(self.kept) + f"{final.role}:{final.text}").encode("utf-8", "surrogatepass"))
            self.kept += 1

    def row(self, cost: int) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        counts = gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost
        return *counts, "".join(self.audit), self.digest.hexdigest()


def repair_summary(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    costs: Costs = Costs(),
) -> DataFrame:
    """One row per conversation: its faults, and what the repair does.

    `gaps` counts missing turn numbers, `illegal` neighbouring turns whose roles do not
    follow each other, `audit` lists the edits (K, R, D, I) in order and `repaired_sha256`
    is the digest of the repaired `role:text` lines. Rows are read as in `repaired_turns`.
    """
    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    spark_schema, arrow_schema = _output(turns, conversation, columns)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = _Summary()

        def edit(key: object, final: Edit) -> Iterator[tuple]:
            summary.edit(final)
            return iter(())

        def end(key: object, cost: int) -> Iterator[tuple]:
            nonlocal summary
            done, summary = summary, _Summary()
            yield key, *done.row(cost)

        def row(*values: object) -> None:
            summary.add(*values)

        yield from _batched(_decoded(batches, costs, row, edit, end), arrow_schema)

    return with_faults(turns, conversation, turn, role, text).mapInArrow(summarise, spark_schema)
