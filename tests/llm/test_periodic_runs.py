"""The run finder against a search of every period, on invented words chosen to have many runs."""

import random

import pyarrow as pa

from meterline.llm.periodic_runs import collapse_runs, find_runs
from meterline.llm.words import words_of


def every_period(words: list[str], shortest: int = 2) -> set[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start >= period:
                found.setdefault((start, at + period), period)
            at += 1
    return {(s, e, p) for (s, e), p in found.items() if e - s >= max(shortest, 2 * p)}


def nested_loops(luck: random.Random, depth: int = 0) -> list[str]:
    choice = luck.random()
    if depth > 3 or choice < 0.4:
        return [luck.choice("ab") for _ in range(luck.randrange(1, 8))]
    if choice < 0.8:
        return nested_loops(luck, depth + 1) * luck.randrange(1, 9)
    return nested_loops(luck, depth + 1) + nested_loops(luck, depth + 1)


def runs_of(words: list[str]) -> set[tuple[int, int, int]]:
    code = words_of(pa.array([" ".join(words)])).code
    return set(zip(*(x.tolist() for x in find_runs(code, len(code))), strict=True))


def test_finds_every_run_of_nested_loops():
    luck = random.Random(3)
    for _ in range(400):
        words = (nested_loops(luck) + nested_loops(luck))[:500]
        assert runs_of(words) == every_period(words)


def test_finds_every_run_of_self_similar_sequences():
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(3000)]
    a, b = ["a"], ["a", "b"]
    while len(b) < 900:
        a, b = b, b + a
    for words in (thue_morse, b, ["a"] * 700, ["a", "b", "c"] * 5):
        assert runs_of(words) == every_period(words)


def test_collapses_odd_rows(spark):
    loop = " ".join(["one two  three\tfour five six"] * 3)
    rows = [(1, loop), (1, loop), (2, None), (3, ""), (None, "x " * 12), (4, "x " * 11), (5, "a b c"), (6, " ".join(map(str, range(300_000))) + " z" * 20)]
    docs = spark.createDataFrame([(*r, "kept out", 0) for r in rows], "doc_id long, text string, runs string, n_words int")
    found = collapse_runs(docs).collect()
    assert found[0] == found[1] and len(found) == len(rows)
    assert found[0].runs == [(0, 18, 6)] and found[0].collapsed == "one two three four five six"
    assert [(r.n_words, r.runs, r.collapsed) for r in found[2:4]] == [(0, [], "")] * 2
    assert found[4].runs == [(0, 12, 1)] and found[4].collapsed == "x"
    assert found[5].runs == [] and found[5].collapsed == " ".join("x" * 11)
    assert found[6].collapsed == "a b c"
    assert found[7].runs == [(300_000, 20, 1)] and found[7].collapsed.endswith("299999 z")
    assert collapse_runs(docs.limit(0)).collect() == []
