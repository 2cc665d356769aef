"""Mix the sources of a corpus to target weights by repeating or leaving out documents."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.tables import read_table
from ridelens.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3.0
BLOCK_ROWS = 20_000
FAN_IN = 1_000


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_COPIES) -> list[float]:
    """Share the sum of all sizes by weight, no source above `most` times its own size.

    What a capped source leaves is shared again among the others, until none is above its cap.
    """
    targets, sharing, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while sharing:
        total = sum(weights[i] for i in sharing)
        over = {i for i in sharing if left * weights[i] / total > most * sizes[i]}
        for i in over or sharing:
            targets[i] = most * sizes[i] if over else left * weights[i] / total
        left -= sum(targets[i] for i in over)
        sharing = sharing - over if over else set()
    return targets


def _draw(seed: int, *parts: object) -> float:
    digest = hashlib.blake2b(repr((seed, *parts)).encode(), digest_size=8).digest()
    return (int.from_bytes(digest, "big") >> 11) / float(1 << 53)


def pivotal_rounding(keys: Sequence[object], masses: np.ndarray, seed: int) -> np.ndarray:
    """Round masses between 0 and 1 pair by pair, until at most one stays fractional.

    Two fractional masses meet and one of them, drawn at random, takes what it can from the other, so
    that at least one becomes 0 or 1. The odds keep both expected values, and the sum never changes.
    The one still fractional meets the next in order.
    """
    out, held = masses.astype(float), -1
    for i in np.flatnonzero((out > 0) & (out < 1)):
        if held < 0:
            held = i
            continue
        a, b, draw = out[held], out[i], _draw(seed, keys[held], keys[i])
        both = a + b
        if both < 1:
            gains, loses = (held, i) if draw * both < a else (i, held)
            out[gains], out[loses], held = both, 0.0, gains
        else:
            fills, keeps = (held, i) if draw * (2 - both) < 1 - b else (i, held)
            out[fills], out[keeps], held = 1.0, both - 1, keeps
        if min(out[held], 1 - out[held]) < 1e-9:
            out[held], held = round(out[held]), -1
    return out


def close_gap(gap: int, sizes: np.ndarray, taken: np.ndarray, most: float = MOST_COPIES) -> np.ndarray:
    """Words that documents give more (or fewer) so that together they give `gap` more, largest documents first.

    None gives less than nothing or more than `most` times its size.
    """
    order = np.argsort(-sizes, kind="stable")
    room = (np.floor(most * sizes) - taken if gap > 0 else taken)[order].astype(np.int64)
    before = np.cumsum(room) - room
    more = np.zeros(len(sizes), np.int64)
    more[order] = np.sign(gap) * np.clip(abs(gap) - before, 0, room)
    return more


def _rounds(seed: int, last: bool = False) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def decide(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "doc_id"], kind="stable", ignore_index=True)
        sizes, due = part["size"].to_numpy(), part["mass"].to_numpy()
        masses = pivotal_rounding(part["doc_id"].tolist(), due, seed)
        settled = (masses == 0) | (masses == 1)
        more = np.zeros(len(part), np.int64)
        if last:
            more[~settled] = np.rint(masses * sizes)[~settled]
            masses[~settled] = 0.0
        gap = round(float(((due - masses) * sizes).sum())) - int(more.sum())
        taken = ((part["whole"].to_numpy() + masses) * sizes)[settled]
        more[settled] = close_gap(gap, sizes[settled], taken)
        return part.assign(mass=masses, more=more)

    return decide


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0), seed: int = 1) -> DataFrame:
    """Decide how often each document is taken so that sources come near their target sizes.

    docs: `doc_id`, `text`, `source`. A document's size is its number of words (null text: 0). The
    sources, by code point with null last, get the weights in turn and share the corpus size by
    them, none above three times its own size. Every document of a source is due the same number of
    copies, target / size: it gets the whole part, and the fraction is rounded by pivotal sampling.

    Rounding is a reduction tree. Blocks of one source, about 20,000 documents in order of size, are
    rounded in parallel and leave at most one open fraction each; these meet in ever fewer blocks
    until one is left, which gives that part of its words. Rounded copies differ in size from what was
    due, so in each block the largest documents give some words more or fewer. Only one row per source
    reaches the driver. Draws depend on ids and the seed, so reruns agree whatever the cluster.

    Returns doc_id, source, size, source_size, target, taken: the words to take, whole copies first.
    """
    spark = docs.sparkSession
    work_dir(spark)
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = sized.checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"]))
    targets = capped_targets([r["source_size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))])
    plan = [
        (i, r["source"], r["source_size"], t, round(t / r["source_size"], 9) if r["source_size"] else 0.0, -(-r["docs"] // BLOCK_ROWS))
        for i, (r, t) in enumerate(zip(totals, targets))
    ]
    schema = "rank int, name string, source_size long, target double, due double, blocks long"
    sources = spark.createDataFrame(plan, schema)
    due = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).select(
        "rank", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"), "doc_id", "size",
        F.floor("due").alias("whole"), (F.col("due") % 1).alias("mass"), F.lit(0).cast("long").alias("more")
    )
    shape = "rank int, block long, doc_id long, size long, whole long, mass double, more long"
    rounded = due.groupBy("rank", "block").applyInPandas(_rounds(seed), shape).checkpoint()

    is_open = (F.col("mass") > 0) & (F.col("mass") < 1)
    decided, left = rounded.where(~is_open), rounded.where(is_open)
    blocks = max((p[-1] for p in plan), default=1)
    while True:
        blocks = -(-blocks // FAN_IN)
        left = left.withColumn("block", F.pmod(F.xxhash64(F.lit(blocks), "block"), F.lit(blocks)))
        left = left.groupBy("rank", "block").applyInPandas(_rounds(seed, last=blocks == 1), shape).checkpoint()
        decided = decided.unionByName(left.where(~is_open))
        if blocks == 1:
            break
        left = left.where(is_open)
    return decided.join(F.broadcast(sources), "rank").select(
        "doc_id", F.col("name").alias("source"), "size", "source_size", "target",
        ((F.col("whole") + F.col("mass")) * F.col("size") + F.col("more")).cast("long").alias("taken"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted, beside its source's target."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def take_mix(docs: DataFrame, **options: object) -> DataFrame:
    """The documents of the mix, each as often as it is taken, in their own columns.

    Texts stay whole: a part of at least half a text counts as a copy. A document without words is
    kept once, and so is a row without an id, which the mix cannot tell from others. Rows that share
    an id, source and size are one document to the mix: each gets the copies of the one that is taken most.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    mixed = mix_sources(docs.where("doc_id IS NOT NULL"), **options).groupBy("doc_id").agg(F.max(copies).alias("copies"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    known = rows.join(mixed, "doc_id").withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return known.select("row.*").unionByName(docs.where("doc_id IS NULL"))
