"""Repairing the turn structure of chat conversations with the cheapest edits.

A conversation is in order when an optional system turn is followed by pairs of a
user and an assistant turn.  Damaged ones are mended turn by turn: Keep a turn,
give it another role (Rerole), Delete it, or Insert an empty one.  Blank turns and
repeated ones must go; a truncated turn may stay at a price.

The cheapest edits come from a dynamic program over the turns' symbols (initial of the
role, and fault) with one cost per place in the order.  Cost vectors that differ by a
constant behave alike, so few are left, and the program is tabulated once: for every
vector and every block of ``BLOCK`` symbols, the vector before the block and what the
block adds.  A conversation is looked up block by block from its end; then the blocks are
expanded from the first to the last, which gives, among edits of equal cost, those
whose initials come first in ASCII order.

Each conversation is streamed by one task: first its turns without texts, which settle
the edits, then the texts.  A task holds one byte and a hash for each turn of a
conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
BLOCK = 3
_SPACE = " \t\n\v\f\r"
# Places in the order: nothing yet, after the system turn, after a user turn, after a pair.
_AFTER_USER, _AFTER_PAIR = 2, 3
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_EXPECTED = ("u", "u", "a", "u")
_ROLES = {"u": "user", "a": "assistant"}
# A turn's symbol: initial of its role (others count as "o") and whether it is truncated, or one that must go.
_SYMBOLS = [(initial, cut) for initial in "suao" for cut in (False, True)] + [("", False)]
_MUST_GO = len(_SYMBOLS) - 1
_Costs = tuple[int, ...]
# What it costs to end a conversation at each place.
_END: _Costs = (0, 2 * INSERT, INSERT, 0)


def _options(place: int, symbol: int, after: _Costs) -> Iterator[tuple[str, int, int]]:
    """(edit, cost to the end, next place) of what can be done with a turn, in the edits' ASCII order."""
    initial, cut = _SYMBOLS[symbol]
    yield "D", DELETE + after[place], place
    if symbol != _MUST_GO:
        price = TRUNCATED if cut else 0
        if (place, initial) in _NEXT:
            kept = _NEXT[place, initial]
            yield "K", KEEP + price + after[kept], kept
        other = _NEXT[place, _EXPECTED[place]]
        yield "R", REROLE + price + after[other], other


def _before(symbol: int, after: _Costs) -> _Costs:
    """The costs to the end before a turn, from those after it."""
    costs = [min(cost for _, cost, _ in _options(place, symbol, after)) for place in range(4)]
    for _ in range(2):  # more than two insertions before a turn never pay
        costs = [min(c, INSERT + costs[_NEXT[p, _EXPECTED[p]]]) for p, c in enumerate(costs)]
    return tuple(costs)


class BlockTable:
    """Every cost vector that can occur, less its smallest value, and what each block of symbols makes of it."""

    def __init__(self) -> None:
        self.vectors = [_END]
        number = {_END: 0}
        self.single: list[list[tuple[int, int]]] = []
        for vector in self.vectors:  # grows while new vectors turn up
            steps = []
            for symbol in range(len(_SYMBOLS)):
                costs = _before(symbol, vector)
                least = min(costs)
                reduced = tuple(c - least for c in costs)
                if reduced not in number:
                    number[reduced] = len(self.vectors)
                    self.vectors.append(reduced)
                steps.append((number[reduced], least))
            self.single.append(steps)
        self.blocks = {
            bytes(block): [self._through(block, v) for v in range(len(self.vectors))]
            for block in product(range(len(_SYMBOLS)), repeat=BLOCK)}

    def _through(self, block: tuple[int, ...], vector: int) -> tuple[int, int]:
        added = 0
        for symbol in reversed(block):
            vector, least = self.single[vector][symbol]
            added += least
        return vector, added

    def cheapest(self, symbols: bytes) -> tuple[int, str]:
        """The least cost of mending a conversation and the edits' initials, the first of equal cost in ASCII order."""
        tail = len(symbols) - len(symbols) % BLOCK
        vector, total = self._through(tuple(symbols[tail:]), 0)
        after = [0, vector]  # the vector after each block, from the last to the first
        for start in range(tail - BLOCK, -1, -BLOCK):
            vector, added = self.blocks[symbols[start:start + BLOCK]][vector]
            total += added
            after.append(vector)
        edits: list[str] = []
        place = 0
        for start in range(0, len(symbols), BLOCK):
            block = symbols[start:start + BLOCK]
            after.pop()
            costs = [self.vectors[after[-1]]]
            for symbol in reversed(block):
                costs.append(_before(symbol, costs[-1]))
            for k, symbol in enumerate(block):
                place = self._edit(place, symbol, costs[-1 - k], costs[-2 - k], edits)
        while _END[place]:
            edits.append("I")
            place = _NEXT[place, _EXPECTED[place]]
        return total + self.vectors[vector][0], "".join(edits)

    @staticmethod
    def _edit(place: int, symbol: int, before: _Costs, after: _Costs, edits: list[str]) -> int:
        while True:
            best = {edit: to for edit, cost, to in _options(place, symbol, after) if cost == before[place]}
            inserted = _NEXT[place, _EXPECTED[place]]
            if "D" not in best and INSERT + before[inserted] == before[place]:
                edits.append("I")
                place = inserted
                continue
            edit, to = next(iter(best.items()))
            edits.append(edit)
            return to


_table: BlockTable | None = None


def block_table() -> BlockTable:
    """This process's table; tasks that follow reuse it."""
    global _table
    if _table is None:
        _table = BlockTable()
    return _table


@dataclass
class _Conversation:
    """What is known of a conversation while its turns stream by."""

    conv_id: int | None
    symbols: bytearray = field(default_factory=bytearray)
    seen: set = field(default_factory=set)
    first_turn: int | None = None
    last_turn: int | None = None
    turns: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    initial: str = ""
    cost: int = 0
    audit: str | None = None
    done: int = 0
    place: int = 0
    repaired: int = 0

    def judge(self, turn: int | None, role: str, key: int, blank: bool, cut: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.turns == 0 else self.first_turn
            self.last_turn = turn
            self.turns += 1
        initial = role[:1]
        if self.symbols and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        again = key in self.seen
        self.seen.add(key)
        if blank or again:
            self.blank += blank
            self.duplicate += not blank
            self.symbols.append(_MUST_GO)
            return
        self.truncated += cut
        self.symbols.append(_SYMBOLS.index((initial if initial and initial in "sua" else "o", cut)))

    def settle(self) -> None:
        if self.audit is None:
            self.cost, self.audit = block_table().cheapest(bytes(self.symbols))
            self.seen.clear()

    def repair(self, role: str | None, text: str | None) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of the turns that stand for the next one; without a role, of those after the last."""
        while self.done < len(self.audit):
            edit = self.audit[self.done]
            if role is None and edit != "I":
                return
            self.done += 1
            if edit == "D":
                return
            if edit == "K":
                self.place = _NEXT[self.place, role[:1]]
                yield edit, role, text
                return
            expected = _EXPECTED[self.place]
            self.place = _NEXT[self.place, expected]
            yield edit, _ROLES[expected], "" if edit == "I" else text
            if edit == "R":
                return

    @property
    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0


def _streamed(batches: Iterator[pa.RecordBatch],
              take: Callable[[_Conversation, Iterator[tuple[str, str, str]]], None]) -> Iterator[_Conversation | None]:
    """Give ``take`` the repaired turns; yield each finished conversation, and None at a batch's end."""
    now: _Conversation | None = None
    for batch in batches:
        for conv_id, has_text, turn, role, key, blank, cut, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    take(now, now.repair(None, None))
                    yield now
                now = _Conversation(conv_id)
            if has_text:
                now.settle()
                take(now, now.repair(role, text))
            else:
                now.judge(turn, role, key, blank, cut)
        yield None
    if now is not None:
        take(now, now.repair(None, None))
        yield now


_SUMMARY = pa.schema([
    ("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string())])
_TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                    ("text", pa.string())])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, hashlib._Hash] = {}

    def take(conversation: _Conversation, turns: Iterator[tuple[str, str, str]]) -> None:
        total = sums.setdefault(id(conversation), hashlib.sha256())
        for _, role, text in turns:
            total.update(("\n" if conversation.repaired else "").encode() + f"{role}:{text}".encode())
            conversation.repaired += 1

    rows = []
    for c in _streamed(batches, take):
        if c is not None:
            rows.append((c.conv_id, c.gaps, c.blank, c.duplicate, c.truncated, c.illegal, c.cost, c.audit,
                         sums.pop(id(c)).hexdigest()))
        elif rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), _SUMMARY.types)], schema=_SUMMARY)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _SUMMARY.types)], schema=_SUMMARY)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []

    def take(conversation: _Conversation, turns: Iterator[tuple[str, str, str]]) -> None:
        for edit, role, text in turns:
            rows.append((conversation.conv_id, conversation.repaired, edit, role, text))
            conversation.repaired += 1

    def batch() -> pa.RecordBatch:
        columns = [pa.array(x, t) for x, t in zip(zip(*rows), _TURNS.types)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, schema=_TURNS)

    for c in _streamed(batches, take):
        if c is None and rows:
            yield batch()
    if rows:
        yield batch()


def _in_order(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns twice: without texts, then with them, both in the order of the turns."""
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    end = F.rtrim(F.col("text"), F.lit(_SPACE))
    none = F.lit(None)
    judged = F.struct(
        F.lit(False).alias("has_text"), F.xxhash64("role", "text").alias("key"), (end == "").alias("blank"),
        (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("cut"), none.cast("string").alias("text"))
    texts = F.struct(
        F.lit(True).alias("has_text"), F.xxhash64("role", "text").alias("key"), none.cast("boolean").alias("blank"),
        none.cast("boolean").alias("cut"), F.col("text"))
    return (rows.select("conv_id", "turn", "role", F.inline(F.array(judged, texts)))
            .repartition("conv_id").sortWithinPartitions("conv_id", "has_text", "turn", "role", "key")
            .select("conv_id", "has_text", "turn", "role", "key", "blank", "cut", "text"))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a checksum of the repaired turns.

    ``conversations`` has (conv_id, turn, role, text).  Turns are taken by number, null ones first,
    then by role and a hash of the text, so repeated numbers have a fixed order.  A null role
    or text counts as one space.  The rows without a conv_id are one conversation.

    ``gaps``: turn numbers missing between the first and the last.  ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault: only white space; role and text
    as in an earlier turn; an end other than ``. ! ?``.  ``illegal``: neighbours whose roles do not
    follow each other.  ``cost`` and ``audit``: the cheapest edits.  ``repaired_sha256``: of the repaired
    turns as ``role:text`` lines.
    """
    return _in_order(conversations).mapInArrow(
        _summaries, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                    "cost bigint, audit string, repaired_sha256 string")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation after the cheapest edits: (conv_id, position, edit, role, text).

    ``position`` counts from 0; ``edit`` is K, R or I.  Nulls and ties are treated as in
    :func:`audit_conversations`.  A conversation of which nothing is left has no rows.
    """
    return _in_order(conversations).mapInArrow(
        _repaired, "conv_id bigint, position bigint, edit string, role string, text string")
