"""The corpus pipeline: what its stages keep, odd rows, and a run that goes on after a stop."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw: random.Random, words: int = 60) -> str:
    return " ".join(f"word{int(400 * draw.random() ** 2)}" for _ in range(words))


@pytest.fixture
def corpus(spark, tmp_path):
    draw = random.Random(4)
    texts = [prose(draw) for _ in range(80)]
    item = prose(draw, 40)
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate([*texts, texts[0], f"{texts[1]} {item}"])]
    rows += [(None, prose(draw), "en", "s0", None), (200, None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_drop_copies_and_leaks_and_keep_rows_without_an_id(spark, corpus):
    docs = corpus_pipeline.read_table(spark, corpus, "documents")
    copies = corpus_pipeline.drop_near_copies(spark, docs, corpus)
    assert {r["doc_id"] for r in copies.collect()} == {*range(80), 81, 200, None} and copies.columns == docs.columns
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, corpus)
    assert {r["doc_id"] for r in clean.collect()} == {*range(81), 200, None} and clean.columns == docs.columns
    assert corpus_pipeline.mix(spark, docs, corpus).columns == docs.columns


def test_a_stopped_run_goes_on_where_it_stopped(spark, corpus, monkeypatch):
    stages, calls = corpus_pipeline.STAGES, []

    def counted(name, stage, fails):
        def run(*args):
            calls.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*args)
        return name, run

    out = f"{corpus}/out"
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s, n == "benchmark_leaks") for n, s in stages])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, corpus, out)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s, False) for n, s in stages])
    assert corpus_pipeline.run(spark, corpus, out).count() > 50
    assert calls == ["quality", "near_copies", "benchmark_leaks", "benchmark_leaks", "mix", "shard"]


def test_an_empty_corpus_stays_empty(spark, corpus):
    docs = corpus_pipeline.read_table(spark, corpus, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0
