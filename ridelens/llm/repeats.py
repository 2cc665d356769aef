"""Remove passages that occur more than once in a corpus, by sorting suffixes to a limited depth."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from ridelens.llm.hashing import MULTIPLIER, pair
from ridelens.llm.tables import read_table
from ridelens.session import work_dir

LENGTH = 400
GRAM = 32
DIGIT = 80  # bytes per pass of the sort within a group
PIECE = 1 << 20
BLOCK = 1_000  # stretches to sort at once, up to the end of their last anchor
FREQUENT = 2_000  # differing stretches from which on an anchor's windows are counted one by one
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


def anchored_windows(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(gram hash, first start, last start, anchor) for runs of windows that share an anchor.

    The anchor of a window is its 32-byte gram of smallest hash, the first one if it repeats. It
    depends on the window's bytes alone, so equal windows have equal anchors at the same place.
    """
    for base in range(0, len(data) - length + 1, PIECE):
        piece = data[base : base + PIECE + length - 1]
        n, reach = len(piece) - GRAM + 1, length - GRAM + 1
        grams = np.zeros(n, np.uint64)
        for at in range(0, GRAM, 8):
            grams = (grams ^ np.ndarray((n,), "<u8", piece, at, (1,))) * MULTIPLIER
            grams ^= grams >> np.uint64(31)
        low = np.uint64((1 << 24) - 1)
        least, span = (grams & ~low) | np.arange(n, dtype=np.uint64), 1
        while 2 * span <= reach:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if reach > span:
            least = np.minimum(least[: span - reach], least[reach - span :])
        anchors = (least & low).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        lasts = np.r_[starts[1:] - 1, len(anchors) - 1]
        for first, last, anchor in zip(starts.tolist(), lasts.tolist(), anchors[starts].tolist()):
            yield int(grams[anchor]), base + first, base + last, base + anchor


def _find_stretches(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, text in zip(frame["row_key"], frame["text"]):
                data = (text or "").encode("utf-8", "replace")
                for gram, first, last, anchor in anchored_windows(data, length):
                    whole = xxh3_64_intdigest(data[first : last + length], anchor - first)
                    rows.append((gram - (1 << 63), whole - (1 << 63), key, first, last, anchor))
                if len(rows) > 20_000:
                    yield pd.DataFrame(rows, columns=STRETCH)
                    rows = []
            yield pd.DataFrame(rows, columns=STRETCH)

    return run


STRETCH = ["gram", "whole", "row_key", "first", "last", "anchor"]
STRETCH_TYPES = "gram long, whole long, row_key long, first long, last long, anchor long"


@F.pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Texts as compressed UTF-8 bytes, to halve what the joins shuffle."""
    pack = ZstdCompressor(level=3).compress
    return texts.map(lambda t: pack((t or "").encode("utf-8", "replace")))


def _cut(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = ZstdDecompressor().decompress
        for frame in frames:
            rows = []
            for key, data, found in zip(frame["row_key"], map(unpack, frame["data"]), frame["stretches"]):
                for s in found:
                    rows.append((s["gram"], key, s["first"], s["anchor"], data[s["first"] : s["last"] + length]))
                    if len(rows) == 5_000:
                        yield pd.DataFrame(rows, columns=CUT)
                        rows = []
            yield pd.DataFrame(rows, columns=CUT)

    return run


CUT = ["gram", "row_key", "first", "anchor", "bytes"]
CUT_TYPES = "gram long, row_key long, first long, anchor long, bytes binary"


def _digest_windows(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _cut(length)(frames):
            counts = np.array([len(b) - length + 1 for b in part["bytes"]], np.int64)
            digests = (xxh3_64_intdigest(b[k : k + length]) for b, n in zip(part["bytes"], counts) for k in range(n))
            begins = part["first"].to_numpy(np.int64) - np.cumsum(counts) + counts
            yield pd.DataFrame({
                "gram": np.repeat(part["gram"].to_numpy(np.int64), counts),
                "digest": np.fromiter(digests, np.uint64, counts.sum()).view(np.int64),
                "row_key": np.repeat(part["row_key"].to_numpy(np.int64), counts),
                "first": np.repeat(begins, counts) + np.arange(counts.sum()),
            })

    return run


def sort_windows(grams: np.ndarray, anchors: np.ndarray, stretches: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(stretch, start in it) of every window that equals one of another stretch, anchor on anchor.

    Radix passes from the most significant digit: windows start out grouped by gram and anchor place,
    each pass splits the groups by their next 80 bytes, and a window alone in its group is done. What
    is left after `length` bytes occurs twice.
    """
    sizes = np.array([len(s) for s in stretches])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(stretches), np.uint8)
    powers = np.full(len(data), MULTIPLIER)
    powers[0] = 1
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * np.cumprod(powers))]
    powers[1:] = INVERSE
    back = np.cumprod(powers)
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    group = pair(grams[owner], (anchors[owner] - start).astype(np.uint64))
    for depth in range(0, length + DIGIT, DIGIT):
        _, inverse, members = np.unique(group, return_inverse=True, return_counts=True)
        alive = members[inverse] > 1
        owner, start, group = owner[alive], start[alive], group[alive]
        if depth >= length or not len(group):
            break
        at = begins[owner] + start + depth
        digit = (sums[at + min(DIGIT, length - depth)] - sums[at]) * back[at]
        group = pair(group, digit)
    return owner, start


def _resolve(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            held, done = frame if held is None else pd.concat([held, frame], ignore_index=True), 0
            for edge in np.flatnonzero(np.diff(held["gram"])) + 1:
                if edge - done >= BLOCK:
                    yield settle(held[done:edge])
                    done = edge
            held = held[done:]
        if held is not None and len(held):
            yield settle(held)

    def settle(part: pd.DataFrame) -> pd.DataFrame:
        grams, first = part["gram"].to_numpy().view(np.uint64), part["first"].to_numpy()
        owner, start = sort_windows(grams, part["anchor"].to_numpy() - first, list(part["bytes"]), length)
        order = np.lexsort((start, owner))
        owner, start = owner[order], start[order]
        new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)][: len(owner)])
        ends = np.r_[new[1:] - 1, len(owner) - 1][: len(new)]
        return pd.DataFrame({
            "row_key": part["row_key"].to_numpy()[owner[new]],
            "first": first[owner[new]] + start[new], "last": first[owner[new]] + start[ends],
        })

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove from every text the bytes of all `length`-byte strings that start more than once.

    docs: `doc_id`, `text`, read as UTF-8 bytes, null as empty. A string counts as repeated wherever
    else it starts, in the same text too; overlaps count, and texts are judged as they came.

    Equal windows share their anchor, so the first radix pass groups windows by it. Runs of windows
    with one anchor that are equal as a whole settle each other by a count. Only one copy of each
    differing run, where passages begin, end or were edited, travels on and is sorted byte by byte.
    Around an anchor with very many of these, such as a common notice, windows are not sorted in one
    task but take all passes at once, as a digest of their bytes that Spark counts.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), kept_sha256, kept (remaining bytes).
    """
    work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    stretches = docs.select("row_key", "text").where(F.octet_length("text") >= length).mapInPandas(_find_stretches(length), STRETCH_TYPES)
    classes = stretches.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "first", "last", "anchor")).alias("one"))
    kinds = classes.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("copies").alias("all")).where("all > 1")
    classes = classes.join(kinds, "gram").checkpoint()

    copied = stretches.join(classes.where("copies > 1").select("gram", "whole"), ["gram", "whole"]).select("row_key", "first", "last")
    data = docs.select("doc_id", "row_key", packed("text").alias("data"))

    def with_texts(kinds: str) -> DataFrame:
        one_each = classes.where(kinds).groupBy("one.row_key").agg(
            F.collect_list(F.struct("gram", "one.first", "one.last", "one.anchor")).alias("stretches")
        )
        return data.join(one_each, "row_key")

    cut = with_texts(f"kinds between 2 and {FREQUENT}").mapInPandas(_cut(length), CUT_TYPES)
    sorted_ = cut.repartition("gram").sortWithinPartitions("gram").mapInPandas(_resolve(length), "row_key long, first long, last long")
    if not classes.where(f"kinds > {FREQUENT}").isEmpty():
        windows = with_texts(f"kinds > {FREQUENT}").mapInPandas(_digest_windows(length), "gram long, digest long, row_key long, first long")
        twice = windows.groupBy("gram", "digest").agg(F.count("*").alias("n")).where("n > 1").select("gram", "digest").checkpoint()
        counted = windows.join(twice, ["gram", "digest"]).select("row_key", "first", F.col("first").alias("last"))
        sorted_ = sorted_.unionByName(counted)
    removed = copied.unionByName(sorted_).groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("repeats"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    def keep(datas: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows, unpack = [], ZstdDecompressor().decompress
        for data, found in zip(datas, repeats):
            data, spans = unpack(data), []
            for first, last in sorted((r["first"], r["last"] + length) for r in (found if found is not None else [])):
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], last)
                else:
                    spans.append([first, last])
            edges = [0, *(x for span in spans for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return data.join(removed, "row_key", "left").select("doc_id", keep("data", "repeats").alias("r")).select("doc_id", "r.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document, as sizes and checksums."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
