"""Reject low-quality documents by their perplexity under a model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.hashing import pair, text_blocks
from ridelens.llm.tables import read_table
from ridelens.session import work_dir

EDGE = np.uint64(1)  # stands before the first and after the last word
SCORE_WORDS = 100_000  # scored at a time, which bounds a task's memory beside the model
STEPS = 1_000  # thresholds lie on a grid of this many steps for each factor of e, so they are exact to 0.1 %
STUTTER = np.uint64(2)  # stands for the third and any later word of a run of one word


def _transitions(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's predecessor and each word, with an edge at both ends of every text; ends of texts.

    From its third time in a row on, a word is no language: it becomes a token that the model never
    learns and so scores as an unknown word, however common the word is by itself.
    """
    ends = np.cumsum(counts + 1)
    following = np.full(ends[-1], EDGE)
    inner = np.ones(len(following), bool)
    inner[ends - 1] = False
    following[inner] = words
    before = np.roll(following, 1)
    before[0] = EDGE
    same = (before == following) & inner
    run = same & np.roll(same, 1)
    return np.where(np.roll(run, 1), STUTTER, before), np.where(run, STUTTER, following), ends


def _count_transitions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, words, counts in text_blocks(frame["text"], fold=False):
            before, word, _ = _transitions(words, counts)
            table = pd.DataFrame({"context": before.view(np.int64), "word": word.view(np.int64)})[word != STUTTER]
            yield table.groupby(["context", "word"], as_index=False).size().rename(columns={"size": "n"})


def _discounts(counts: DataFrame, column: str) -> list[float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and 3 or more."""
    found = {r[0]: r[1] for r in counts.where(F.col(column) <= 4).groupBy(column).count().collect()}
    n = [found.get(i, 0) + 1e-9 for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.05), i + 0.95) for i in range(3)]


def _discount(column: str, by: list[float]) -> Column:
    return F.when(F.col(column) == 1, by[0]).when(F.col(column) == 2, by[1]).otherwise(by[2])


def _discounted(column: str, by: list[float]) -> Column:
    """Sum of the discounts of a group, from whole counts, so that the order of rows cannot change it."""
    n = F.col(column)
    return F.count_if(n == 1) * by[0] + F.count_if(n == 2) * by[1] + F.count_if(n > 2) * by[2]


def train_model(trusted: DataFrame) -> dict[str, np.ndarray]:
    """Interpolated modified Kneser-Ney bigram model of the texts, as sorted lookup arrays.

    Counts are grouped and joined in shards of their n-grams. The result comes to the driver, so the
    caller bounds the number of texts and their length.
    """
    counts = trusted.select("text").mapInPandas(_count_transitions, "context long, word long, n long")
    counts = counts.groupBy("context", "word").agg(F.sum("n").alias("n")).checkpoint()
    by = _discounts(counts, "n")
    contexts = counts.groupBy("context").agg(
        F.sum("n").alias("total"), (_discounted("n", by) / F.sum("n")).alias("backoff")
    )
    seen = counts.join(contexts, "context").select("context", "word", ((F.col("n") - _discount("n", by)) / F.col("total")).alias("p"))
    words = counts.groupBy("word").agg(F.count("*").alias("continued"))
    by = _discounts(words, "continued")
    types, kinds, spare = words.agg(F.sum("continued"), F.count("*"), _discounted("continued", by)).first()
    if not types:
        raise ValueError("no trusted text to learn from")
    unknown = spare / types / (kinds + 1)
    words = words.select("word", ((F.col("continued") - _discount("continued", by)) / types + unknown).alias("p"))

    def lookup(table: DataFrame, keys: list[str], value: str) -> tuple[np.ndarray, np.ndarray]:
        arrow = table.toArrow()
        key = [arrow[k].to_numpy().view(np.uint64) for k in keys]
        key = pair(*key) if len(key) == 2 else key[0]
        order = np.argsort(key)
        return key[order], arrow[value].to_numpy()[order].astype(np.float32)

    return {
        "seen": lookup(seen, ["context", "word"], "p"),
        "contexts": lookup(contexts, ["context"], "backoff"),
        "words": lookup(words, ["word"], "p"),
        "unknown": unknown,
    }


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][at] == keys, table[1][at], missing)


def perplexity(spark: SparkSession, model: dict[str, np.ndarray], text: Column) -> Column:
    """Perplexity of each text per word, its end included; null for texts without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for texts in series:
            out = np.full(len(texts), np.nan)
            for first, words, counts in text_blocks(texts, fold=False, block=SCORE_WORDS):
                before, word, ends = _transitions(words, counts)
                kinds, where = np.unique(word, return_inverse=True)
                p = _find(known["words"], kinds, known["unknown"])[where]
                p = p * _find(known["contexts"], kinds, 1.0)[np.searchsorted(kinds, before)]
                keys, where = np.unique(pair(before, word), return_inverse=True)
                p = p + _find(known["seen"], keys, 0.0)[where]
                sums = np.add.reduceat(np.log(p), ends - counts - 1)
                out[first : first + len(counts)] = np.where(counts > 0, np.exp(-sums / (counts + 1)), np.nan)
            yield pd.Series(out).where(~np.isnan(out), None).astype("Float64")

    # Otherwise a filter on the scores would be moved below them and score every text a second time.
    return score.asNondeterministic()(text)


def _quantiles(scores: DataFrame, quantile: float) -> dict[str | None, float]:
    """The quantile of `perplexity` in each language, and of all scores under None.

    Scores are counted on a fine grid; counts add up alike however the rows are spread over tasks.
    """
    steps = scores.where("perplexity is not null").groupBy("lang", F.floor(F.log("perplexity") * STEPS).alias("step"))
    steps = steps.agg(F.count("*").alias("n"))
    overall = steps.groupBy(F.lit(None).cast("string").alias("lang"), "step").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("lang")
    reached = F.sum("n").over(group.orderBy("step")) >= quantile * F.sum("n").over(group)
    found = steps.where("lang is not null").unionByName(overall).withColumn("reached", reached).where("reached")
    return {r["lang"]: float(np.exp((r["step"] + 1) / STEPS)) for r in found.groupBy("lang").agg(F.min("step").alias("step")).collect()}


def score_quality(
    docs: DataFrame, labels: DataFrame, training_docs: int = 8_000, training_chars: int = 100_000_000,
    quantile: float = 0.998, slack: float = 1.0
) -> DataFrame:
    """Add `perplexity`, the language's `threshold`, and `keep` to the documents.

    labels: `doc_id`, `quality` (1: trusted). The model learns from a bounded sample of trusted
    documents, at most `training_docs` and half of them, by a hash of their ids; whole documents are taken
    while those before them hold fewer than `training_chars` characters. This bounds the model, which
    every task holds. All documents are scored. The threshold of a language is the given quantile of the perplexities of all its trusted
    documents outside the sample, times `slack`; languages without any, null included, use that of all
    languages. Documents without words have no perplexity and are not kept. Without any trusted text
    nothing can be judged: all documents are kept, without figures. Added columns replace existing
    ones of their names.
    """
    spark = docs.sparkSession
    work_dir(spark)
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    order = F.xxhash64("doc_id")
    sizes = docs.where("text is not null").groupBy("doc_id").agg(F.sum(F.length("text")).alias("size"))
    sample = trusted.join(sizes, "doc_id").where(F.pmod(order, F.lit(2)) == 0).orderBy(order, "doc_id").limit(training_docs)
    before = F.sum("size").over(Window.orderBy(order, "doc_id")) - F.col("size")  # over the bounded sample only
    sample = sample.withColumn("before", before).where(F.col("before") < training_chars).select("doc_id").checkpoint()
    if sample.isEmpty():
        unknown = F.lit(None).cast("double")
        return docs.withColumns({"perplexity": unknown, "threshold": unknown, "keep": F.lit(True)})
    model = train_model(docs.join(F.broadcast(sample), "doc_id", "left_semi"))
    score = perplexity(spark, model, F.col("text"))
    held_out = trusted.join(F.broadcast(sample), "doc_id", "left_anti")
    # Scored before the join, so that figures are shuffled and never texts; a semi join would sink below the scores.
    held_out = docs.select("doc_id", "lang", score.alias("perplexity")).join(held_out, "doc_id").select("lang", "perplexity").checkpoint()
    limits = {lang: value * slack for lang, value in _quantiles(held_out, quantile).items()}
    overall = limits.pop(None, None)
    chosen = F.lit(overall)
    for lang, value in limits.items():
        chosen = F.when(F.col("lang") == lang, value).otherwise(chosen)
    return docs.withColumn("perplexity", score).withColumn("threshold", chosen.cast("double")).withColumn(
        "keep", F.coalesce(F.col("perplexity") <= F.coalesce("threshold", F.lit(float("inf"))), F.lit(False))
    )


def keep_quality(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """The documents that pass the quality threshold of their language, in their own columns."""
    return score_quality(docs, labels, **options).where("keep").select(*docs.columns)


def quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents worth keeping, with their perplexity and their language's threshold."""
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.where("keep").select("doc_id", "lang", "source", "perplexity", "threshold")
