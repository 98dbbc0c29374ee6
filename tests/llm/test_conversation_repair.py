"""Conversation repair against a search over all edits; the chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

from starmart.llm import conversation_repair
from starmart.llm.conversation_repair import audit_conversations, repair_conversations

# What may follow: nothing yet, a system, a user and an assistant turn.
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Search (initial, truncated, must go) turns for the cheapest edits, then the first in ASCII order."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        for role in set("ua") & set(FOLLOW[last]):
            heapq.heappush(heap, (cost + 5, edits + "I", i, role))
        if i < len(turns):
            initial, cut, must_go = turns[i]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last))
            if not must_go:
                for role in FOLLOW[last]:
                    if role == initial:
                        heapq.heappush(heap, (cost + 5 * cut, edits + "K", i + 1, role))
                    if role != "s":
                        heapq.heappush(heap, (cost + 5 * cut + 1, edits + "R", i + 1, role))


def test_block_table_finds_the_cheapest_edits():
    table = conversation_repair.block_table()
    known = [(s[0], s[1], not s[0]) for s in conversation_repair._SYMBOLS]
    rng = random.Random(2)
    cases = [c for n in range(4) for c in itertools.product(range(len(known)), repeat=n)]
    cases += [tuple(rng.choices(range(len(known)), k=rng.randint(4, 14))) for _ in range(1500)]
    for case in cases:
        assert table.cheapest(bytes(case)) == _cheapest([known[s] for s in case])


def test_faults_edits_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "user", "cut off"), (2, 4, "assistant", " \n"),
        (3, None, None, None), (3, None, "assistant", "Yes."),
        (None, 5, "tool", "One."), (None, 6, "user", "Two."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, key string")
    empty = hashlib.sha256(b"").hexdigest()

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    found = {r[0]: tuple(r)[1:] for r in audit_conversations(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi.", "assistant:Hello!")),
        2: (2, 1, 1, 1, 2, 8, "DDDD", empty),
        3: (0, 1, 0, 0, 1, 4, "DD", empty),
        None: (0, 0, 0, 0, 1, 2, "RR", digest("user:One.", "assistant:Two.")),
    }
    repaired = sorted(repair_conversations(turns).collect(), key=str)
    assert [tuple(r) for r in repaired] == [
        (1, 0, "K", "system", "Be kind."), (1, 1, "K", "user", "Hi."), (1, 2, "K", "assistant", "Hello!"),
        (None, 0, "R", "user", "One."), (None, 1, "R", "assistant", "Two.")]
    assert audit_conversations(turns.limit(0)).count() == 0


def test_missing_answer_is_inserted_when_deleting_costs_more(spark):
    # Three sound turns on either side are dearer to change than one insertion.
    texts = [("user", "A."), ("assistant", "B."), ("user", "C."), ("user", "D."), ("assistant", "E.")]
    turns = spark.createDataFrame([(7, i, r, t) for i, (r, t) in enumerate(texts)],
                                  "conv_id bigint, turn bigint, role string, text string")
    row = audit_conversations(turns).first()
    assert (row.cost, row.audit) == _cheapest([(r[0], False, False) for r, _ in texts])
