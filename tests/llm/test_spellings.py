"""Spelling variants compared with a plain search over all pairs."""

from __future__ import annotations

import random
from collections import Counter

from ridelens.llm.spellings import count_words, group_spellings, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def grouped(words: dict[str, int], ratio: int = 10) -> dict:
    form, near = {}, {w: [v for v in words if one_edit(w, v)] for w in words}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= ratio * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def test_groups_equal_a_search_over_all_pairs(spark):
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))): 10 ** draw.randint(0, 4) for _ in range(300)}
    words |= {"a" * 5000 + x: n for x, n in (("b", 1), ("c", 10), ("cd", 100), ("", 5))}  # few forks, however long
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in group_spellings(frame).collect()}
    assert got == grouped(words)
    pairs = [(r["word"], r["near"]) for r in near_words(frame).collect()]
    assert len(pairs) == len(set(pairs)) == sum(n for _, _, _, n, _ in grouped(words).values())


def test_words_of_whole_texts_are_counted(spark):
    texts = ["Straße Überall überall ÜBERALL", None, "", "x1überall-wonderful, WONDERFUL", "wonderfull wonderfull " + "wonderful " * 50_000, "short"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    counts = {r["word"]: r["n"] for r in count_words(docs).collect()}
    assert counts == {"überall": 2, "Überall": 2, "wonderful": 50_002, "wonderfull": 2}  # only A to Z are lower-cased
    rows = {r["word"]: r for r in spelling_variants(docs).collect()}
    assert rows["wonderfull"]["root"] == "wonderful" and rows["überall"]["form"] is None
    assert spelling_variants(docs.limit(0)).count() == 0
