"""Runs of repeated words against a search over all periods, on made-up texts."""

from __future__ import annotations

import random
import re

from tidewater.llm.jobs import repeat_report
from tidewater.llm.periodic_runs import find_repeats


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    period_of: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        same = 0
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                same += 1
                continue
            if same + q >= max(6, 4 * q):
                period_of.setdefault((i - same, same + q), q)
            same = 0
    return sorted(((a, n, q) for (a, n), q in period_of.items()), key=lambda r: (r[0], r[2]))


def made_up_texts() -> list[str | None]:
    """Texts of few different words with loops in them, and odd ones; all made up for the test."""
    rng, texts = random.Random(7), []
    for _ in range(150):
        words = [rng.choice(["la", "le", "été", "x\u00a0y", "🙂"][:rng.choice([1, 2, 5])]) for _ in range(rng.choice([1, 5, 6, 40, 300]))]
        start, period = rng.randrange(len(words)), rng.randint(1, 9)
        for i in range(start + period, min(len(words), start + period * rng.randint(3, 9))):
            words[i] = words[i - period]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += [None, "", " \n ", "a " * 5, "a " * 6, "ab " * 20_000]
    return texts + texts[:20]


def test_runs_and_collapsed_text_equal_the_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i % 160, t, [1]) for i, t in enumerate(texts)], "doc_id int, text string, runs array<int>")
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_repeats(docs).collect())
    expected = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 20_000, 1)] if len(words) == 20_000 else all_runs(words)
        gone = {k for a, n, q in runs for k in range(a + q, a + n)}
        expected.append((i % 160, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sum(len(e[1]) for e in expected) > 100
    assert got == sorted(expected)


def test_report_names_the_run_with_most_repeats(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c"), (2, None)], "doc_id long, text string")
    first, second = repeat_report(docs).orderBy("doc_id").collect()
    assert first[:6] == (1, 2, 8, 6, 1, 6000)
    assert second[:6] == (2, 0, None, None, None, None) and second[6] == second[7]


def test_no_documents(spark):
    assert find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
