"""Periodic runs compared with a plain search over all periods."""

from __future__ import annotations

import random

from ridelens.llm.periodic import periodic_runs, run_report


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                part = words[start : at + period]
                smallest = next(q for q in range(1, period + 1) if part[q:] == part[:-q])
                if at > start and len(part) >= max(6, 4 * period) and smallest == period:
                    found.append((start, len(part), period))
                start = at + 1
    return sorted(found)


def made_up(draw: random.Random) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"[: draw.choice([1, 2, 3, 26])]
    words = [draw.choice(letters) for _ in range(draw.randint(0, 90))]
    for _ in range(draw.randint(0, 2) if words else 0):
        start, period = draw.randrange(len(words)), draw.randint(1, 9)
        for i in range(start, min(len(words), start + draw.randint(1, 60))):
            words[i] = words[start + (i - start) % period]
    return " ".join(words)


def test_runs_equal_a_search_over_all_periods(spark):
    draw = random.Random(3)
    texts = [made_up(draw) for _ in range(400)] + ["", None, " \t\n", "Ab ab " * 4, "ab " * 100_000, "é é " * 9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    rows = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in rows[i]["runs"]] == runs, text
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert rows[i]["collapsed"] == b" ".join(w for j, w in enumerate(words) if j not in dropped).decode()


def test_the_run_with_most_periods_is_reported_and_ties_go_to_the_first(spark):
    texts = ["a a a a a a a b c b c b c b c b c b c b c", "a b a b a b a b a b a b c c c c c c", "x"]
    got = run_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in got] == [(2, 0, 7, 1, 7000), (2, 0, 12, 2, 6000), (0, None, None, None, None)]
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
