"""Find benchmark items inside documents by SimHash fingerprints of windows of their size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.hashing import hash_words
from ridelens.llm.tables import read_table

WIDTH = 5
SIMILAR = 0.75
RADIUS = 7
STEP = 4
LONGEST = 252  # words of a window; their votes fit into a byte
BLOCK_ITEMS = 5_000
PIECE_WORDS = 50_000
LETTERS = bytes(range(256)).lower()
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def plain_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, without ASCII punctuation."""
    return (text or "").encode("utf-8", "replace").translate(LETTERS, MARKS).split()


def _near(values: np.ndarray) -> np.ndarray:
    """Every 16-bit value within one bit of each given one, one row per value."""
    return values[:, None] ^ np.r_[0, 1 << np.arange(16)][None, :]


def _votes(words: np.ndarray) -> np.ndarray:
    """Running sums of the words' hash bits after every fourth word, eight one-byte sums to a number."""
    words = words[: len(words) // STEP * STEP]
    bits = np.unpackbits(words.view(np.uint8)).view(np.uint64).reshape(-1, STEP, 8)
    sums = bits[:, 0] + bits[:, 1] + bits[:, 2] + bits[:, 3]
    return np.concatenate([np.zeros((1, 8), np.uint64), np.cumsum(sums, axis=0, dtype=np.uint64)])


def _fingerprints(votes: np.ndarray, size: int) -> np.ndarray:
    """64-bit SimHash of the windows of `size` words at every fourth word: per bit, the majority."""
    sums = votes[size // STEP :] - votes[: -(size // STEP)]
    return np.packbits(sums.view(np.uint8).reshape(-1, 64) > size // 2, axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Multi-index over the fingerprints of benchmark items.

    Windows of a text start at every fourth word. An item is represented by windows a few words
    shorter than itself, from four neighbouring starts at either end, so a copy has windows that are
    the same word for word wherever it begins. Shorter windows from its middle find copies that lack
    words at both ends. Two fingerprints within 7 bits agree up to one bit in
    one of their four 16-bit blocks; tables of all values that near to an item's blocks miss none.
    """

    def __init__(self, items: list[tuple[int, str | None]]) -> None:
        self.items = [(item, w) for item, text in items if (w := plain_words(text))]
        fits = {i: min(LONGEST, (len(w) - STEP + 1) // STEP * STEP) for i, (_, w) in enumerate(self.items)}
        self.short = {tuple(self.items[i][1]): i for i, size in fits.items() if size < STEP}
        self.sizes: list[int] = []
        inner = {i: size for i, fit in fits.items() if (size := fit * 3 // 5 // STEP * STEP) >= 3 * STEP}
        for size in sorted({size for size in (*fits.values(), *inner.values()) if size >= STEP}):
            if not self.sizes or size >= 1.25 * self.sizes[-1]:
                self.sizes.append(size)
        self.prints, self.owners, self.tables = {}, {}, {}
        for size in self.sizes:
            mine = [i for i, fit in fits.items() if fit >= STEP and max(s for s in self.sizes if s <= fit) == size]
            starts = [(i, at) for i in mine for n in [len(self.items[i][1]) - size] for at in sorted({*range(STEP), *range(n - STEP + 1, n + 1)})]
            middle = [i for i, fit in inner.items() if max((s for s in self.sizes if s <= fit), default=0) == size]
            starts += [(i, (len(self.items[i][1]) - size) // 2 + k) for i in middle for k in range(STEP)]
            prints = [_fingerprints(_votes(hash_words(self.items[i][1][at : at + size], size)), size) for i, at in starts]
            self.prints[size], self.owners[size], self.tables[size] = np.concatenate(prints), starts, []
            for block in range(4):
                values = _near(((self.prints[size] >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64))
                who = np.repeat(np.arange(len(starts)), values.shape[1])
                order = np.argsort(values, axis=None, kind="stable")
                edges = np.searchsorted(values.ravel()[order], np.arange(65537))
                self.tables[size].append((edges.astype(np.int32), who[order].astype(np.int32)))

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """(start, item) wherever a window's fingerprint lies within the radius of an item's."""
        votes = _votes(words)
        for size in self.sizes:
            if len(words) < size:
                break
            prints = _fingerprints(votes, size)
            for block, (starts, who) in enumerate(self.tables[size]):
                value = (prints >> np.uint64(16 * block)).astype(np.uint16).astype(np.int32)
                counts = starts[value + 1] - starts[value]
                window = np.repeat(np.arange(len(prints), dtype=np.int32), counts)
                within = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
                found = who[starts[value][window] + within]
                near = np.bitwise_count(prints[window] ^ self.prints[size][found]) <= RADIUS
                for at, owner in zip(window[near].tolist(), found[near].tolist()):
                    item, offset = self.owners[size][owner]
                    yield STEP * at - offset, item


def _weights(words: list[bytes]) -> Counter:
    width = min(WIDTH, len(words))
    return Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def similarity(a: list[bytes], b: list[bytes]) -> float:
    """Jaccard similarity of word shingles weighted by how often they occur."""
    x, y = _weights(a), _weights(b)
    return (x & y).total() / max((x | y).total(), 1)


def find_items(docs: DataFrame, benchmark: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Every benchmark item that a document contains, whole or nearly so.

    docs: `doc_id`, `text`; benchmark: `item_id`, `text`. Windows as long as an item slide over the
    whole text; those whose fingerprint is near to the item's are compared with it by their weighted
    five-word shingles. A text shorter than an item is compared as far as it goes; items of fewer than
    seven words only match word for word; items and texts without words match nothing. Items are handled in blocks of 5,000, one pass over the documents
    each, so any number of them fits into memory. Repeated items and documents give a row each.

    Returns doc_id, item_id, similarity, first_word (place in the text, from 0).
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, similarity double, first_word long"
    blocks = -(-benchmark.count() // BLOCK_ITEMS)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in own.select("item_id", "text").collect()]))
        found = found.unionByName(docs.select("doc_id", "text").mapInPandas(_search(index, similar), schema))
    return found


def _search(shared, similar: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index: ItemIndex = shared.value
        for frame in frames:
            rows, held, owner, starts, total = [], [], [], [], 0
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                words = plain_words(text)
                starts.append(total)
                owner.append(doc_id)
                held += words
                total += len(words)
                if total >= PIECE_WORDS:
                    rows += match(index, held, starts, owner)
                    held, owner, starts, total = [], [], [], 0
            rows += match(index, held, starts, owner)
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word"])

    def match(index: ItemIndex, words: list[bytes], starts: list[int], owner: list[int]) -> list[tuple]:
        best: dict[tuple[int, int], tuple[float, int]] = {}
        edges = np.array([*starts, len(words)])
        found = set(index.candidates(hash_words(words, len(words))))
        for size in {len(w) for w in index.short}:
            runs = zip(*(words[k:] for k in range(size)))
            found |= {(at, index.short[run]) for at, run in enumerate(runs) if run in index.short}
        for at, item in found:
            size = len(index.items[item][1])
            # A window may hang over the edge of its text; it belongs to the text of its middle word.
            doc = int(np.searchsorted(edges, min(max(at + size // 2, 0), len(words) - 1), "right")) - 1
            first, last = max(at, edges[doc]), min(at + size, edges[doc + 1])
            score = similarity(words[first:last], index.items[item][1])
            if score >= similar and (score, -first) > best.get((doc, item), (0.0, 0)):
                best[doc, item] = (score, -first)
        return [(owner[d], index.items[i][0], s, -f - starts[d]) for (d, i), (s, f) in best.items()]

    return run


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, in their own columns."""
    found = find_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
