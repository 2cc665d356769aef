"""Link documents whose sets of word n-grams are similar by Jaccard, exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ridelens.llm.components import connected_components
from ridelens.llm.hashing import mix, shingles, text_blocks
from ridelens.llm.tables import read_table, shuffle_width
from ridelens.session import work_dir

WIDTH = 5
PERCENT = 75
SEVERAL = np.iinfo(np.int64).min  # in place of a document: several documents of one task
TILE_SHINGLES = 4_000_000


def _sets(frame: pd.DataFrame, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted shingle hashes of each text with words."""
    for first, words, counts in text_blocks(frame["text"]):
        ends = np.cumsum(counts)
        for i in np.flatnonzero(counts):
            yield first + i, shingles(words[ends[i] - counts[i] : ends[i]], width)


def _needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least overlap of a set of this size with any set similar to it."""
    return -(-size * percent // 100)


def shingle_sets(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, n_shingles, and `set_id`, a hash of the whole set; without words, of the id alone."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes, ids = np.zeros(len(frame), np.int64), mix(frame["doc_id"].fillna(0).to_numpy(np.int64).view(np.uint64))
            for row, values in _sets(frame, width):
                sizes[row], ids[row] = len(values), xxh3_64_intdigest(values.tobytes())
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_shingles": sizes, "set_id": ids.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_shingles long, set_id long")


def _possible_partners(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Ids of all documents that may be similar to another one, and of few others.

    Similar sets agree on the first elements they share, in the order of their hashes, and these lie
    among the first elements of either set. So each document shows the first 3/8 of its elements (at
    75 %), and stays if about a quarter of those also occur elsewhere. Elements travel in packed
    arrays; what several documents of a task share travels once.
    """
    groups = shuffle_width(docs.sparkSession)
    buckets = 8 * groups

    def show(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["doc_id"].to_numpy(np.int64)
            held, rows, total = [], [], 0
            for row, values in _sets(frame, width):
                n = len(values)
                held.append(values[: n - _needed(n, percent) + max(1, n // 8)])
                rows.append(row)
                total += len(held[-1])
                if total > 2_000_000:
                    yield from pack(held, ids[rows])
                    held, rows, total = [], [], 0
            if held:
                yield from pack(held, ids[rows])

    def pack(held: list[np.ndarray], ids: np.ndarray) -> Iterator[pd.DataFrame]:
        keys, owners = np.concatenate(held), np.repeat(np.arange(len(held)), [len(h) for h in held])
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        counts = np.diff(np.r_[starts, len(keys)])
        local = np.bincount(owners[np.repeat(counts > 1, counts)], minlength=len(held))
        yield pd.DataFrame({"bucket": [int(keys[0]) % buckets], "counted": [True], "keys": [ids.tobytes()], "docs": [local.astype(np.int64).tobytes()]})
        keys, owners = keys[starts], np.where(counts > 1, SEVERAL, ids[owners[starts]])
        edges = np.searchsorted(keys, (np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets)))
        parts = zip(np.split(keys, edges), np.split(owners, edges))
        yield pd.DataFrame([(b, False, k.tobytes(), o.tobytes()) for b, (k, o) in enumerate(parts) if len(k)], columns=["bucket", "counted", "keys", "docs"])

    def meet(part: pd.DataFrame) -> pd.DataFrame:
        counted, part = part[part["counted"]], part[~part["counted"]]
        keys, owners = np.frombuffer(b"".join(part["keys"]), np.uint64), np.frombuffer(b"".join(part["docs"]), np.int64)
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        same = keys[1:] == keys[:-1]
        seen = owners[(np.r_[False, same] | np.r_[same, False])[: len(keys)] & (owners != SEVERAL)]
        ids = np.concatenate([seen, np.frombuffer(b"".join(counted["keys"]), np.int64)])
        shared = np.concatenate([np.ones(len(seen), np.int64), np.frombuffer(b"".join(counted["docs"]), np.int64)])
        ids, where = np.unique(ids, return_inverse=True)
        shared = np.bincount(where, shared, len(ids)).astype(np.int64)
        to = (mix(ids.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
        rows = [(t, ids[to == t].tobytes(), shared[to == t].tobytes()) for t in np.unique(to).tolist()]
        return pd.DataFrame(rows, columns=["to", "docs", "shared"])

    def total(part: pd.DataFrame) -> pd.DataFrame:
        sums = pd.DataFrame({"doc_id": np.frombuffer(b"".join(part["docs"]), np.int64), "shared": np.frombuffer(b"".join(part["shared"]), np.int64)})
        return sums.groupby("doc_id", as_index=False).sum()

    shown = docs.where("doc_id is not null").select("doc_id", "text")
    shown = shown.mapInPandas(show, "bucket int, counted boolean, keys binary, docs binary")
    met = shown.groupBy("bucket").applyInPandas(meet, "to long, docs binary, shared binary")
    counts = met.groupBy("to").applyInPandas(total, "doc_id long, shared long")
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n_shingles") * percent / 100) / 8))
    return counts.join(sets, "doc_id").where(F.col("shared") >= least)


def _join_tile(percent: int, tile: tuple, part: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the similar sets of one tile; none between sets that are connected already."""
    part = part.sort_values(["side", "n_shingles", "doc_id"])
    values = [np.frombuffer(v, np.uint64) for v in part["shingles"]]
    sizes, ids, lefts = part["n_shingles"].to_numpy(), part["doc_id"].to_numpy(), int((part["side"] == 0).sum())
    within = tile[0] != tile[2] and tile[3] == 0
    width = 1 << max(6, int(sizes.max() - 1).bit_length())
    bitmaps = np.zeros((len(values), width // 64), np.uint64)
    for row, v in enumerate(values):
        bits = np.zeros(width, bool)
        bits[v & np.uint64(width - 1)] = True
        bitmaps[row] = np.packbits(bits).view(np.uint64)
    group, found = np.arange(len(values)), []
    for x in range(lefts):
        others = np.arange(x + 1 if within else lefts, len(values))
        others = others[group[others] != group[x]]
        both = sizes[others] + sizes[x]
        smaller = np.minimum(sizes[others], sizes[x])
        others = others[smaller * (100 + percent) >= percent * both]
        both = sizes[others] + sizes[x]
        apart = np.bitwise_count(bitmaps[others] ^ bitmaps[x]).sum(axis=1, dtype=np.int64)
        others = others[(both - apart) // 2 * (100 + percent) >= percent * both]
        for some in np.array_split(others, len(others) // 512 + 1):
            some = some[group[some] != group[x]]
            if not len(some):
                continue
            flat = np.concatenate([values[y] for y in some])
            at = np.minimum(np.searchsorted(values[x], flat), sizes[x] - 1)
            shared = np.add.reduceat(values[x][at] == flat, np.r_[0, np.cumsum(sizes[some])[:-1]], dtype=np.int64)
            for y in some[shared * (100 + percent) >= percent * (sizes[some] + sizes[x])]:
                if group[y] != group[x]:
                    found.append((ids[x], ids[y]))
                    group[group == group[y]] = group[x]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of distinct word n-grams have a Jaccard similarity of `percent`.

    docs: `doc_id`, `text`. Words lie between ASCII white space, A to Z in lower case. A text of fewer
    words than `width` is one n-gram; null, empty and blank texts have none and stay alone. Equal sets
    are compared once. Rows that share an id count as linked; rows without an id stay alone.

    Sets that may have a partner meet in tiles of similar size. There, bitmaps of the hashed elements
    bound every overlap from above, and what may still reach the threshold is intersected exactly.

    Returns one row per document: doc_id, n_shingles, component_id (smallest id that links reach).
    """
    work_dir(docs.sparkSession)
    sets = shingle_sets(docs, width).checkpoint()
    same = sets.groupBy("n_shingles", "set_id").agg(F.min("doc_id").alias("first_id"))
    partners = _possible_partners(docs, sets, width, percent)
    band = F.floor(F.log("n_shingles") / math.log(100 / percent)).cast("int")
    chosen = partners.groupBy("n_shingles", "set_id").agg(F.min("doc_id").alias("doc_id")).withColumn("band", band).checkpoint()
    split = F.ceil(F.greatest(F.sum("n_shingles") / TILE_SHINGLES, F.count("*") / 8192))
    parts = {r["band"]: r["parts"] for r in chosen.groupBy("band").agg(split.alias("parts")).collect()}

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row, values in _sets(frame, width):
                i, doc_id = int(frame["band"][row]), frame["doc_id"][row]
                own = int(mix(np.array([doc_id], np.int64).view(np.uint64))[0]) % parts[i]
                tiles = [(i, own, i + 1, b, 0) for b in range(parts.get(i + 1, 1))]
                tiles += [(i, min(own, b), i, max(own, b), int(own > b)) for b in range(parts[i]) if b != own]
                tiles += [(i - 1, b, i, own, 1) for b in range(parts.get(i - 1, 0))]
                rows += [(*t, doc_id, len(values), values.tobytes()) for t in tiles]
                if len(rows) >= 2000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)

    names = ["band", "part", "with_band", "with_part", "side", "doc_id", "n_shingles", "shingles"]
    texts = docs.select("doc_id", "text").join(chosen.select("doc_id", "band"), "doc_id")
    dealt = texts.mapInPandas(deal, "band int, part int, with_band int, with_part int, side int, doc_id long, n_shingles long, shingles binary")
    links = dealt.groupBy(*names[:4]).applyInPandas(lambda tile, part: _join_tile(percent, tile, part), "a long, b long")
    reached = connected_components(links)
    return (
        sets.join(same, ["n_shingles", "set_id"])
        .join(reached, F.col("first_id") == F.col("id"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id"))
    )


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similar_documents(read_table(spark, folder, "documents"))


def keep_one_of_each_group(docs: DataFrame, **options: int) -> DataFrame:
    """The documents without near-duplicates of smaller id, in their own columns; rows without an id stay."""
    groups = similar_documents(docs, **options).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))
