import heapq
import random

import pytest

from tickloom.llm.conversations import Grammar, repair_conversations

# All turns here are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string, cost string"
ANY_ORDER = Grammar(({"u": 1, "a": 2}, {"u": 1, "a": 2}, {"a": 0}), (True, False, True), ("user", "assistant"))


def cheapest(rows, moves, final):
    """Cost, audit and repaired turns by trying edits in order of cost, then of their letters."""
    heap, done, seen = [(0, "", 0, 0, ())], set(), set()
    faults = []
    for role, text in rows:
        faults.append("blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen
                      else "truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else "")
        seen.add((role, text))
    while heap:
        cost, audit, at, state, out = heapq.heappop(heap)
        if at == len(rows) and final[state]:
            return faults, cost, audit, [tuple(x) for x in out]
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in ("assistant", "user"):
            if role[0] in moves[state]:
                heapq.heappush(heap, (cost + 2, audit + "I", at, moves[state][role[0]], (*out, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, out))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + (faults[at] == "truncated")
                if role[:1] in moves[state]:
                    heapq.heappush(heap, (more, audit + "K", at + 1, moves[state][role[:1]], (*out, (role, text))))
                for new in ("assistant", "user"):
                    if new[0] in moves[state]:
                        heapq.heappush(heap, (more + 2, audit + "R", at + 1, moves[state][new[0]], (*out, (new, text))))


@pytest.fixture(scope="module")
def conversations(spark):
    rng = random.Random(9)
    rows = []
    for c in range(400):
        for turn in range(rng.choice([1, 2, 5, 8, 9, 70]) if c else 300):
            role = rng.choice(["user", "assistant", "system", "tool", "", None]) if rng.random() < 0.4 else ["user", "assistant"][turn % 2]
            text = rng.choice(["A b.", "Hello!", "cut off", "", " \n", None, "é?  "]) if rng.random() < 0.5 else f"Number {turn}."
            if rng.random() < 0.95:
                rows += [(c, turn if rng.random() < 0.97 else None, role, text, "x")] * rng.choice([1, 1, 1, 1, 2])
    rows += [(None, 1, "user", "Hi.", None), (None, 4, "assistant", "Yes.", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4), rows


def by_conversation(rows):
    found = {}
    for c, turn, role, text, _ in rows:
        found.setdefault(c, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    return {c: sorted(turns) for c, turns in found.items()}


def test_equals_trying_edits_by_cost(conversations):
    frame, rows = conversations
    expected, found = by_conversation(rows), repair_conversations(frame).collect()
    assert len(found) == len(expected)
    moves = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
    for r in found:
        turns = [t[2:] for t in expected[r.conv_id]]
        faults, cost, audit, repaired = cheapest(turns, moves, (True, False, False, True))
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert (r.cost, r.audit, [tuple(t) for t in r.turns]) == (cost, audit, repaired), turns
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        numbers = {t[1] for t in expected[r.conv_id] if t[0]}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_grammar_in_which_a_letter_leads_to_several_states(conversations):
    frame, rows = conversations
    expected = by_conversation(rows)
    for r in repair_conversations(frame, ANY_ORDER).collect():
        _, cost, audit, _ = cheapest([t[2:] for t in expected[r.conv_id]], ANY_ORDER.moves, ANY_ORDER.final)
        assert (r.cost, r.audit) == (cost, audit)


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
