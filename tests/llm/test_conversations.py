"""Repair of conversations against an exhaustive search without bounds or pieces."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from cinelake.llm import conversations


def plain_edits(rows: str) -> tuple[int, str]:
    """The cheapest edits by (price, initials), over all states in order of both."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        price, path, i, last = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return price, path
        if (i, last) in seen:
            continue
        seen.add((i, last))
        heapq.heappush(heap, (price + 3, path + "I", i, after[last]))
        if i < len(rows):
            heapq.heappush(heap, (price + 4, path + "D", i + 1, last))
            if rows[i] != "x":
                cut, role = (3 if rows[i].isupper() else 0), rows[i].lower()
                heapq.heappush(heap, (price + 3 + cut, path + "R", i + 1, after[last]))
                if role == after[last] or role == "s" and not path.strip("D") and last == "":
                    heapq.heappush(heap, (price + cut, path + "K", i + 1, role))


@pytest.mark.parametrize("piece", [32, 3, 1])
def test_edits_equal_those_of_a_plain_search(monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    draw = random.Random(piece)
    for _ in range(1500):
        rows = "".join(draw.choices("uasUASxoO", [5, 5, 2, 2, 2, 1, 2, 1, 1], k=draw.randint(0, 12)))
        assert conversations.cheapest_edits(rows) == plain_edits(rows), rows


def test_long_conversations_take_time_in_proportion_to_their_length():
    rows = "s" + "uaxuuaUaoA" * 3000
    assert conversations.cheapest_edits(rows)[1].count("K") > 10_000
    assert conversations.cheapest_edits("u" * 999)[0] == 3 * 500


# The turns below are made up for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!\n"),
    (2, 0, "user", "What is"), (2, 0, "user", "What is"), (2, 3, "user", "Tell me."), (2, 4, "assistant", " \t"),
    (3, None, None, None), (3, None, "tool", "42."), (3, 7, "assistant", "Yes."),
    (None, 1, "user", "Hm."), (None, 2, "assistant", "Hm!"),
]


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_rows_of_each_conversation(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, stats string")
    known = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair(turns, known).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi?", "assistant:Hello!\n")),
        2: (2, 1, 1, 1, 2, 14, "KDRD", digest("user:What is", "assistant:Tell me.")),
        3: (0, 1, 0, 0, 2, 7, "DRK", digest("user:42.", "assistant:Yes.")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hm.", "assistant:Hm!")),
    }


def test_no_turns(spark):
    assert conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
