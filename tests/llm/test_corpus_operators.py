"""Corpus operators against plain versions of the same rules, over rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridelens.llm import hashing, licenses, mixing, pseudonyms, repeats
from ridelens.llm.decontamination import ItemIndex, find_items, similarity
from ridelens.llm.licenses import license_matches
from ridelens.llm.mixing import capped_targets, mix_sources
from ridelens.llm.ngram_join import similar_documents
from ridelens.llm.pseudonyms import permute, pseudonymise, with_pseudonyms
from ridelens.llm.quality import _quantiles, score_quality
from ridelens.llm.repeats import remove_repeats
from ridelens.llm.sharding import assign_shards, number_slots
from ridelens.llm.vector_join import similar_vectors

SCHEMA = "doc_id long, text string, lang string, source string, copies long"
RNG = random.Random(3)


def prose(n):
    return " ".join("".join(RNG.choices("aeioustrné", k=RNG.randint(2, 7))) for _ in range(n))


BASE = prose(120)
TEXTS = [BASE, BASE, BASE + " one more word", prose(60), None, "", " \n\t", "short", "short", prose(3000) + " " + BASE, BASE[:300]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 2}", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents(docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in enumerate(TEXTS)}
    for i, s in sets.items():
        linked = [j for j, o in sets.items() if s and o and 100 * len(s & o) >= 75 * len(s | o)]
        assert got[i] == (len(s), min(linked, default=i))


@pytest.mark.parametrize("frequent", [1, repeats.FREQUENT])
def test_repeats(docs, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    got = {r["doc_id"]: r for r in remove_repeats(docs).collect() if r["doc_id"] is not None}
    data = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    starts = [b[k : k + 400] for b in data.values() for k in range(len(b) - 399)]
    seen, twice = set(), set()
    for s in starts:
        (twice if s in seen else seen).add(s)
    for i, b in data.items():
        gone = {x for k in range(len(b) - 399) if b[k : k + 400] in twice for x in range(k, k + 400)}
        kept = bytes(c for x, c in enumerate(b) if x not in gone)
        assert (got[i]["n_removed"], got[i]["kept_sha256"]) == (len(gone), hashlib.sha256(kept).hexdigest())


def test_sorting_repeats_takes_bounded_memory():
    rng = np.random.default_rng(3)
    stretches = [rng.bytes(600) for _ in range(10_000)]
    stretches[1::2] = [s[:500] + bytes(255 - b for b in s[500:]) for s in stretches[::2]]
    columns = {"gram": np.arange(10_000) // 2, "row_key": np.arange(10_000), "first": 0, "anchor": 200, "bytes": stretches}
    tracemalloc.start()
    found = pd.concat(repeats._resolve(400)(iter([pd.DataFrame(columns)])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(found["row_key"]) == list(range(10_000)) and set(found["first"]) == {0} and set(found["last"]) == {100}
    assert peak < 100e6


def test_benchmark_items(spark, docs):
    items = spark.createDataFrame([(1, " ".join(BASE.split()[20:60]).replace("s", "S") + "!"), (2, prose(40)), (3, None), (4, "")], "item_id long, text string")
    item, expected = BASE.split()[20:60], set()
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        if any(similarity(words[k : k + 40], item) >= 0.75 for k in range(len(words))):
            expected.add((i, 1))
    assert {(r["doc_id"], r["item_id"]) for r in find_items(docs, items).collect()} == expected >= {(0, 1), (1, 1), (2, 1), (9, 1)}


def test_benchmark_items_trimmed_at_both_ends():
    rng = random.Random(5)
    words = lambda n: [f"w{int(3000 * rng.random() ** 3)}" for _ in range(n)]
    items = [words(60) for _ in range(400)]
    index = ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    for i, item in enumerate(items):
        text = [w.encode() for w in words(100 + i % 4) + item[4:-4] + words(100)]
        assert i in {found for _, found in index.candidates(hashing.hash_words(text, len(text)))}


def test_shards_and_slots(spark):
    rows = number_slots(assign_shards(spark.range(2000).withColumnRenamed("id", "doc_id"), [1.0, 1.0, 2.0])).collect()
    for shard, share in enumerate([0.25, 0.25, 0.5]):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 2000 - share) < 0.05
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {3}


def test_mix(spark):
    assert capped_targets([100, 100, 1], [1, 2, 3]) == pytest.approx([66, 132, 3])
    rows = [(i, prose(1 + i % 40), None, f"s{i % 3}", None) for i in range(600)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(got) == 600 and (got["taken"] >= 0).all() and (got["taken"] <= 3 * got["size"]).all()
    assert np.allclose(got.groupby("source")["taken"].sum(), got.groupby("source")["target"].first(), atol=2)


def test_small_and_odd_sources_meet_their_targets(spark):
    sizes = [1, 900, 3, 0, 5000, 2, 2, 40, 7]
    rows = [(i, "w " * n, None, [None, "a", "b"][i % 3], None) for i, n in enumerate(sizes)] + [(None, "w", None, "a", 1), (20, None, None, "c", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(frame.where("doc_id IS NOT NULL")).toPandas()
    assert (got["taken"] <= 3 * got["size"]).all()
    by_source = got.groupby("source", dropna=False)
    assert np.allclose(by_source["taken"].sum(), by_source["target"].first(), atol=2)
    kept = mixing.take_mix(frame)
    assert kept.columns == frame.columns and kept.where("doc_id IS NULL").count() == 1


def test_pivotal_rounding_keeps_sums():
    masses = np.full(1000, 0.3)
    out = mixing.pivotal_rounding(list(range(1000)), masses, 1)
    assert set(out.tolist()) == {0.0, 1.0} and out.sum() == 300


def test_pseudonyms(docs):
    assert sorted(permute(i, 500, b"k", "x") for i in range(500)) == list(range(500))
    # Made-up personal values.
    text, n = pseudonymise("call +1 (269) 555-3296 on 2024-02-29, card 4111 1111 1111 1111, v. 3.0", b"k")
    assert n == 3 and "555-3296" not in text and "2024-02-29" not in text and text.endswith("v. 3.0")
    card = "".join(c for c in text.split("card ")[1].split(",")[0] if c.isdigit())
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert {r["doc_id"]: r["text"] for r in with_pseudonyms(docs, "key").collect()}[0] == BASE


def test_only_personal_numbers_change_and_equal_ones_stay_linked():
    # Made-up numbers.
    text, n = pseudonymise("+1 (269) 555-3296 (269) 555-3296 1 000 000 000 people, 4111111111111112, account no. 123456789", b"k")
    with_code, without = text.split(" 1 000 000 000 people, 4111111111111112, ")[0].split(") ")[1:]
    assert n == 3 and with_code.split(" (")[0] == without and "123456789" not in text and " account no. " in text
    assert text[4:7] == text.split(" (")[2][:3]


def test_a_key_is_needed(spark):
    with pytest.raises(ValueError):
        pseudonyms.pseudonymous_documents(spark, "unread")


def test_month_first_dates():
    # Made-up dates.
    text, n = pseudonymise("12/25/1990 25/12/1990 1990-12-25 13/32/1990", b"k")
    (m, d, y), day_first, year_first, invalid = (re.split("[/-]", t) for t in text.split())
    assert n == 3 and (m, d, y) != ("12", "25", "1990") and int(d) > 12 >= int(m)
    assert day_first == [d, m, y] and year_first == [y, m, d] and invalid == ["13", "32", "1990"]


def test_licences(spark):
    rows = [(1, "x\nReleased under the MIT licence.\nReleased under the MIT License!", None, None, None), (2, None, None, None, None)]
    got = license_matches(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["doc_id"], r["line"], r["license"]) for r in got] == [(1, 3, "MIT")]


def test_licences_across_and_inside_lines(spark):
    mit = licenses.TEXTS["MIT"].replace(", ", ",\n")
    texts = ["This project is released under the MIT License. See LICENSE for details.", "a\nReleased under\nthe MIT License.\nb", f"Copyright\n\n{mit}\nend", licenses.TEXTS["BSD-3-Clause"]]
    got = license_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["line"], r["license"], r["dice"]) for r in got) == [(0, 1, "MIT", 1), (1, 2, "MIT", 1), (2, 3, "MIT", 1), (3, 1, "BSD-3-Clause", 1)]
    assert {r["doc_id"]: r["notice"] for r in got}[1] == "Released under\nthe MIT License."


def test_quality(spark):
    rows = [(i, " ".join(RNG.choices(["the", "cat", "sat", "on", "mats"], k=30)), "en", None, None) for i in range(60)]
    rows += [(100, "%% ## !! " * 10, "en", None, None), (101, None, None, None, None)]
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    frame = spark.createDataFrame(rows, SCHEMA)
    kept = {r["doc_id"] for r in score_quality(frame, labels).where("keep").collect()}
    assert len(kept) >= 58 and not kept & {100, 101}
    assert score_quality(frame, labels.limit(0)).where("keep").count() == len(rows)


def test_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [[*map(float, rng.normal(size=8))] for _ in range(40)]
    rows += [rows[0], [v * 3 for v in rows[1]], [v + 0.01 for v in rows[2]], None, [0.0] * 8, [float("nan")] * 8, [1.0, None]]
    got = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")).collect()}
    unit = np.array([np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) for v in rows[:43]])
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert [got[i]["n_links"] for i in range(47)] == [*links, 0, 0, 0, 0]
    assert got[40]["component_id"] == 0 and not got[40]["kept"] and got[46]["kept"]


def test_quality_thresholds_are_quantiles_and_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(5)
    rows = [("de" if i % 3 else "fr", float(v)) for i, v in enumerate(rng.lognormal(5, 1, 900))] + [(None, 9.0), ("xx", None)]
    frame = spark.createDataFrame(rows, "lang string, perplexity double")
    found = _quantiles(frame.repartition(7), 0.9)
    assert found == _quantiles(frame.coalesce(1), 0.9) and set(found) == {"de", "fr", None}
    for lang, limit in found.items():
        values = sorted(v for k, v in rows if v is not None and lang in (k, None))
        exact = values[int(np.ceil(0.9 * len(values))) - 1]
        assert exact <= limit <= exact * 1.0011


def test_quality_model_learns_from_whole_documents_up_to_its_bound(spark):
    docs = [(i, f"the cat number {i} sat on the mat and saw a dog", "en") for i in range(60)] + [(60, "qx zv kk " * 5, "en")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    one, most = (score_quality(frame, labels, training_chars=n).agg(F.avg("perplexity")).first()[0] for n in (1, 10_000))
    assert one > most
