"""The prefix tree against a plain dictionary of prefixes, on made-up chat turns."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np

from tidewater.llm.conversation_trie import conversation_paths, prefix_trie
from tidewater.llm.parentheses import Parentheses

TURNS = "extra string, conv_id long, turn int, role string, text string"


def expected_nodes(rows: list[tuple]) -> set[tuple]:
    found = defaultdict(list)
    for _, conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in found.items():
        turns = [t[2:] for t in sorted(turns)]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, len(turns) == depth))
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))

    def totals(prefix: tuple) -> tuple[int, int]:
        below = [totals(c) for c in children[prefix]]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    out = set()
    for prefix, convs in list(members.items()):
        ends = ",".join(str(c) for c, last in sorted(convs) if last)
        out.add((min(convs)[0], len(prefix), min(members[prefix[:-1]])[0] if prefix else None, len(convs),
                 len(children[prefix]), *totals(prefix), sha256(ends.encode()).hexdigest()))
    return out


def made_up_turns() -> list[tuple]:
    """Chats of few different turns, a third of them equal, one long, some odd; all made up for the test."""
    rng, rows = random.Random(3), []
    for conv in range(150):
        turns = 5 if conv % 3 == 0 else rng.randrange(1, 7)
        same = conv % 3 == 0
        rows += [("x", conv * 7, t, "user" if t % 2 == 0 else "assistant", "hello" if same else rng.choice(["hi", "où ?", "🙂🙂", ""]))
                 for t in range(turns)]
    rows += [("x", 5000, t, "user", "hi" if t < 3 else str(t)) for t in range(300)]
    rows += [("x", 5001, None, None, None), ("x", 5001, 1, "user", None), ("x", 5002, None, "user", "hi"), ("x", None, 1, "user", "hi")]
    return rows + rows[:5]  # repeated rows are turns of their own


def test_nodes_equal_those_of_a_dictionary(spark):
    rows = made_up_turns()
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batch)
    try:
        for size in ("7", "10000"):  # shards of seven conversations share many spines
            spark.conf.set(batch, size)
            nodes = prefix_trie(conversation_paths(spark.createDataFrame(rows, TURNS)))
            got = [tuple(r) for r in nodes.collect()]
            assert len(got) == len(set(got)) and set(got) == expected_nodes(rows)
    finally:
        spark.conf.set(batch, usual)


def test_no_turns_give_no_nodes(spark):
    assert prefix_trie(conversation_paths(spark.createDataFrame([], TURNS))).count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    paths = spark.createDataFrame([(4, bytearray()), (9, bytearray())], "conv_id long, path binary")
    assert [tuple(r) for r in prefix_trie(paths).collect()] == [
        (4, 0, None, 2, 0, 1, 0, sha256(b"4,9").hexdigest())]


def test_parentheses_find_where_each_node_closes():
    rng = np.random.default_rng(2)
    for size in (1, 2, 60, 2000):
        opens, depth = [True], 1
        left = size - 1
        while depth:
            step = left > 0 and (depth == 1 or rng.random() < 0.6)
            opens.append(bool(step))
            depth, left = depth + (1 if step else -1), left - step
        stack, close = [], {}
        for place, is_open in enumerate(opens):
            if is_open:
                stack.append(place)
            else:
                close[stack.pop()] = place
        tree = Parentheses(np.array(opens))
        assert dict(zip(tree.open_at.tolist(), tree.close_at.tolist())) == close
