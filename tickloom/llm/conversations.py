"""Repair of conversations whose turns don't alternate as a chat format asks.

Edits keep a turn, change its role, delete it or insert an empty one. A grammar of
roles and the turns of a conversation span a graph of edits. A cost programme finds
which edits lie on cheapest paths. Of these paths the one whose edit letters sort
first is taken: nodes are ranked by the first 1, 2, 4, ... letters that can follow
them, each ranking made from two of the one before through doubled pointers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickloom.session import ship_package

CHUNK_TURNS = 1 << 16
_NONE = np.int32(1 << 29)    # the cost of an edit that is not possible
_RESULT = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "turns array<struct<role: string, text: string>>")


class Grammar(NamedTuple):
    """An automaton over the first letters of roles; state 0 is the start.

    ``moves[state]`` gives the next state by letter. ``fillers`` are the roles that turns
    may be given and that may be inserted.
    """

    moves: tuple[dict[str, int], ...]
    final: tuple[bool, ...]
    fillers: tuple[str, ...]


# An optional system turn, then user and assistant in turn; or nothing at all.
CHAT = Grammar(({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}), (True, False, False, True), ("user", "assistant"))

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1


class _Edit(NamedTuple):
    letter: int           # its place among the letters in code point order, from 1
    role: str | None      # the role that it gives, if any
    advance: int          # turns that it takes
    cost: np.ndarray      # by conversation and place, where the edit is possible
    to: np.ndarray        # next state by conversation, place and state; -1 for none


LETTERS = " DIKR"


def _edits(initials: np.ndarray, required: np.ndarray, cut: np.ndarray, grammar: Grammar) -> list[_Edit]:
    """All edits over a block of conversations: arrays by conversation and turn."""
    shape, states = initials.shape, len(grammar.moves)
    stay = np.broadcast_to(np.arange(states), (*shape, states))
    keep = np.full((*shape, states), -1)
    for state, moves in enumerate(grammar.moves):
        for letter, target in moves.items():
            keep[initials == ord(letter), state] = target
    kept = np.where(required, _NONE, cut * TRUNCATED).astype(np.int32)
    edits = [_Edit(1, None, 1, np.full(shape, DELETE, np.int32), stay), _Edit(3, None, 1, kept + KEEP, keep)]
    for role in grammar.fillers:
        to = np.broadcast_to([moves.get(role[0], -1) for moves in grammar.moves], (*shape, states))
        edits.append(_Edit(4, role, 1, kept + REROLE, to))
        edits.append(_Edit(2, role, 0, np.full(shape, INSERT, np.int32), to))
    return edits


def _costs(edits: list[_Edit], grammar: Grammar) -> np.ndarray:
    """The least cost from each place and state to the end of its conversation."""
    n, width, states = edits[0].to.shape
    costs = np.full((n, width, states), _NONE, np.int32)
    rows = np.arange(n)[:, None]
    costs[:, -1] = np.where(grammar.final, 0, _NONE)
    for at in range(width - 1, -1, -1):
        best = costs[:, at]
        for e in edits:
            if e.advance and at < width - 1:
                reached = np.where(e.to[:, at] < 0, _NONE, costs[:, at + 1][rows, e.to[:, at]])
                np.minimum(best, reached + e.cost[:, at, None], out=best)
        for _ in range(states):
            for e in edits:
                if not e.advance:
                    np.minimum(best, np.where(e.to[:, at] < 0, _NONE, best[rows, e.to[:, at]]) + INSERT, out=best)
        np.minimum(best, _NONE, out=best)
    return costs


def _least_paths(edits: list[_Edit], costs: np.ndarray, grammar: Grammar) -> tuple[np.ndarray, np.ndarray]:
    """For every node the edit that a least cheapest path takes, or -1 at its end, and the next node."""
    n, width, states = costs.shape
    size, flat = costs.size, costs.reshape(-1)
    place = np.arange(size) // states
    last = (place + 1) % width == 0
    targets, letters = [], []
    for e in edits:
        to = e.to.reshape(-1)
        target = np.where((to < 0) | (last & (e.advance == 1)), 0, (place + e.advance) * states + to)
        fits = (to >= 0) & ~(last & (e.advance == 1)) & (flat < _NONE) \
            & (flat[target] + np.repeat(e.cost.reshape(-1), states) == flat)
        targets.append(target)
        letters.append(np.where(fits, e.letter, len(LETTERS)))
    ends = last & np.tile(grammar.final, n * width) & (flat == 0)

    # The least first letters of a node and the states in which they end, all at one place.
    rank = np.where(ends, 0, np.min(letters, axis=0))
    own = np.left_shift(1, np.arange(size) % states)
    front = np.where(ends, own, 0)
    front_place = place.copy()
    for target, letter in zip(targets, letters, strict=True):
        taken = ~ends & (letter == rank) & (letter < len(LETTERS))
        front = np.where(taken, front | own[target], front)
        front_place = np.where(taken, place[target], front_place)
    length = 1
    while length < 2 * width + states:
        nodes = [front_place * states + s for s in range(states)]
        follow = np.array([np.where(front >> s & 1, rank[node], size) for s, node in enumerate(nodes)])
        least = follow.min(axis=0)
        joined, place_after = np.zeros_like(front), front_place
        for s, node in enumerate(nodes):
            taken = (follow[s] == least) & (front >> s & 1 == 1)
            joined = np.where(taken, joined | front[node], joined)
            place_after = np.where(taken, front_place[node], place_after)
        front, front_place = joined, place_after
        rank = np.unique(rank * (size + 1) + least, return_inverse=True)[1]
        length *= 2

    keys = np.array([np.where(letter < len(LETTERS), letter * (size + 1) + rank[target], np.iinfo(np.int64).max)
                     for target, letter in zip(targets, letters, strict=True)])
    chosen = keys.argmin(axis=0)
    stops = ends | (keys.min(axis=0) == np.iinfo(np.int64).max)
    following = np.where(stops, np.arange(size), np.array(targets)[chosen, np.arange(size)])
    return np.where(stops, -1, chosen), following


def cheapest_edits(initials: np.ndarray, required: np.ndarray, cut: np.ndarray, lengths: np.ndarray,
                   grammar: Grammar = CHAT) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str | None]]:
    """Cheapest edits of a block of conversations, the least letters first among equals.

    The arrays have a row per conversation, its turns at the end: the code point of each
    role's first letter, whether it has to be deleted, and whether it is cut off. Returns the
    costs, the edits' letters (0 after the last) and roles as numbers, and the names of the roles.
    """
    width = initials.shape[1] + 1
    padded = [np.pad(a, ((0, 0), (0, 1))) for a in (initials, required, cut)]
    edits = _edits(*padded, grammar)
    costs = _costs(edits, grammar)
    edit, following = _least_paths(edits, costs, grammar)
    states = len(grammar.moves)
    start = (np.arange(len(lengths)) * width + width - 1 - lengths) * states
    path, jump = start[:, None], following
    while (edit[path[:, -1]] >= 0).any():
        path, jump = np.concatenate([path, jump[path]], axis=1), jump[jump]
    steps = edit[path]
    letter = np.where(steps < 0, 0, np.array([e.letter for e in edits])[steps])
    return costs.reshape(-1)[start], letter, np.where(steps < 0, 0, steps), [e.role for e in edits]


def _blocks(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Conversations of similar length, about ``CHUNK_TURNS`` turns at a time."""
    classes = np.frexp(lengths.astype(float))[1]
    for c in np.unique(classes):
        members = np.flatnonzero(classes == c)
        step = max(1, CHUNK_TURNS >> int(c))
        yield from (members[i:i + step] for i in range(0, len(members), step))


def _repeated(owner: np.ndarray, *columns: pa.Array) -> np.ndarray:
    """Whether equal values of the columns stand earlier in the same conversation."""
    keys = [c.dictionary_encode().indices.to_numpy() for c in columns]
    order = np.lexsort((np.arange(len(owner)), *keys, owner))
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    for key in (*keys, owner):
        same &= key[order[1:]] == key[order[:-1]]
    found = np.zeros(len(owner), dtype=bool)
    found[order[1:][same]] = True
    return found


def _repair(batches: Iterator[pa.RecordBatch], grammar: Grammar) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(1)
        lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
        turns = lists.flatten()
        roles, texts = turns.field("role"), turns.field("text")
        firsts = np.concatenate([[0], np.cumsum(lengths)])
        owner = np.repeat(np.arange(len(lengths)), lengths)

        blank = ~pc.match_substring_regex(texts, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
        again = _repeated(owner, roles, texts) & ~blank
        cut = ~(blank | again | pc.match_substring_regex(texts, r"[.!?][\x20\x09-\x0D]*\z").to_numpy(zero_copy_only=False))
        letters = pc.utf8_slice_codeunits(roles, 0, 1).to_pylist()
        initials = np.array([ord(c) if c else 0 for c in letters], dtype=np.int64)
        pairs = np.array([a + b in ("su", "ua", "au") for a, b in zip(letters, letters[1:], strict=False)], dtype=bool)
        illegal = np.bincount(owner[1:][~pairs & (owner[1:] == owner[:-1])], minlength=len(lengths))

        costs, audits = np.zeros(len(lengths), np.int64), np.full(len(lengths), "", dtype=object)
        made: list[tuple[np.ndarray, ...]] = []
        for members in _blocks(lengths):
            width = int(lengths[members].max(initial=0))
            at = np.arange(width) - width + lengths[members, None]
            source = np.where(at >= 0, firsts[members, None] + at, 0)
            held = [np.where(at >= 0, a[source], 0) if len(a) else np.zeros(at.shape, a.dtype)
                    for a in (initials, blank | again, cut)]
            costs[members], letter, step, names = cheapest_edits(*held, lengths[members], grammar)
            for m, codes in zip(members, letter, strict=True):
                audits[m] = "".join(LETTERS[c] for c in codes if c)
            takes = (letter == 1) | (letter == 3) | (letter == 4)
            turn = firsts[members, None] + np.cumsum(takes, axis=1) - 1
            row, column = np.nonzero(letter > 1)
            made.append((members[row], column, np.where(takes, turn, len(texts))[row, column], step[row, column]))

        conversation, column, turn, step = map(np.concatenate, zip(*made, strict=True)) if made else [np.zeros(0, np.int64)] * 4
        order = np.lexsort((column, conversation))
        turn, step = turn[order], step[order]
        given = pa.array([names[s] for s in step] if made else [], pa.string())
        kept = pa.concat_arrays([roles, pa.array([""], roles.type)]).take(pa.array(turn)).cast(pa.string())
        content = pa.concat_arrays([texts, pa.array([""], texts.type)]).take(pa.array(turn)).cast(pa.string())
        ends = np.concatenate([[0], np.cumsum(np.bincount(conversation, minlength=len(lengths)))]).astype(np.int32)
        repaired = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
            [pc.coalesce(given, kept), content], ["role", "text"]))
        counts = [pa.array(np.bincount(owner[f], minlength=len(lengths)).astype(np.int64)) for f in (blank, again, cut)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *counts, pa.array(illegal.astype(np.int64)), pa.array(costs), pa.array(audits, pa.string()),
             repaired, batch.column(2)],
            names=["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns", "gaps"])


def repair_conversations(turns: DataFrame, grammar: Grammar = CHAT) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``; ``blank``, ``duplicate`` and ``truncated``, the turns with that as
    their first fault; ``illegal``, the neighbours whose roles don't alternate; ``cost`` and
    ``audit``, a letter for each edit (Keep, Rerole, Delete, Insert); the repaired ``turns``
    with ``role`` and ``text``; and ``gaps``, the missing turn numbers. Blank and duplicate
    turns are always deleted. Turns are taken by number, null first, then by role and text.
    Null roles and texts count as one space, null ids are one conversation, and other columns are ignored.
    A conversation is one row of the result, so it has to fit in one.
    """
    ship_package(turns.sparkSession)
    content = F.struct(F.col("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(content)).alias("turns"))
    numbers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["turn"]), lambda t: t.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    schema = StructType([StructField("conv_id", turns.schema["conv_id"].dataType)])
    for field in StructType.fromDDL(_RESULT + ", gaps long"):
        schema.add(field)
    return grouped.select("conv_id", "turns", gaps.alias("gaps")).mapInArrow(partial(_repair, grammar=grammar), schema)
