"""Find stretches of words that repeat with a period, and collapse them to their first period."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.hashing import MULTIPLIER, mix, text_blocks

PERIODS = 4  # whole periods that a run holds at least
SHORTEST = 6  # words of a run at least
GRAM = 5


class LastOccurrences:
    """For each prefix of a sequence, where its suffixes occurred last before.

    The suffix automaton of the whole sequence is built first. The suffixes of a prefix are the states
    between its own state and the root along suffix links. Appending a word accesses that path, as in a
    link-cut tree: it reads the segments of equal last end and gives the whole path the new end. The
    links no longer change by then, so fixed heavy paths with a stack of segments each do for splay trees.
    """

    def __init__(self, words: Sequence[bytes]):
        self.length, self.link, following, last = [0], [-1], [{}], 0
        self.prefix = []
        for word in words:
            new = self._add(self.length[last] + 1, 0, following, {})
            at = last
            while at >= 0 and word not in following[at]:
                following[at][word] = new
                at = self.link[at]
            if at >= 0:
                met = following[at][word]
                if self.length[met] != self.length[at] + 1:
                    twin = self._add(self.length[at] + 1, self.link[met], following, following[met].copy())
                    while at >= 0 and following[at].get(word) == met:
                        following[at][word] = twin
                        at = self.link[at]
                    self.link[met] = met = twin
                self.link[new] = met
            last = new
            self.prefix.append(new)
        self._lay_paths()

    def _add(self, length: int, link: int, following: list[dict], edges: dict) -> int:
        self.length.append(length)
        self.link.append(link)
        following.append(edges)
        return len(following) - 1

    def _lay_paths(self) -> None:
        """Split the tree of links into paths that each follow the child with most states below it."""
        count = len(self.length)
        by_length = np.argsort(self.length, kind="stable").tolist()
        below, heavy = [1] * count, [0] * count
        for state in reversed(by_length[1:]):
            above = self.link[state]
            below[above] += below[state]
            if not heavy[above] or below[state] > below[heavy[above]]:
                heavy[above] = state
        self.path, self.above, self.segments = [0] * count, [-1], [[]]
        for state in by_length[1:]:
            above = self.link[state]
            if heavy[above] == state:
                self.path[state] = self.path[above]
            else:
                self.path[state] = len(self.above)
                self.above.append(above)
                self.segments.append([])

    def append(self, end: int) -> Iterator[tuple[int, int]]:
        """(previous end, longest suffix of the prefix up to `end` that ended there last), longest first."""
        state, seen = self.prefix[end], -1
        while state > 0:
            path, size = self.path[state], self.length[state]
            stack = self.segments[path]
            # A stack holds (deepest length, last end) with the segment next to the root on top.
            found = []
            while stack and stack[-1][0] <= size:
                found.append(stack.pop())
            if stack and not (found and found[-1][0] == size):
                found.append((size, stack[-1][1]))
            stack.append((size, end))
            for length, before in reversed(found):
                if before != seen:
                    yield before, length
                    seen = before
            state = self.above[path]


def runs_of(words: Sequence[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all maximal runs of at least four periods and six words.

    A suffix that ended d words earlier and is at least d long is a square; with the d words before it,
    it is a repetition that no word on its left extends. The last one of each start and period is the run.
    """
    ends = {}
    occurrences = LastOccurrences(words)
    for end in range(len(words)):
        for before, length in occurrences.append(end):
            period = end - before
            whole = length + period
            if whole >= PERIODS * period and whole >= SHORTEST:
                ends[end + 1 - whole, period] = end + 1
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def repetitive_parts(hashes: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text, first word, end) of the parts that can hold runs; each run lies in one of them as a whole.

    In a run of period q, every five words but those near its end come again within q words. With at
    least four periods, that makes a stretch of 3q - 4 such places or more. Longer ways between equal
    words are dropped until no stretch shrinks or a few passes are over.
    """
    count = len(hashes) - GRAM + 1
    if count < 2:
        return
    text = np.repeat(np.arange(len(sizes)), sizes)
    grams = text[:count].astype(np.uint64)
    for k in range(GRAM):
        grams = grams * MULTIPLIER + hashes[k : k + count]
    grams = mix(grams)
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    ahead = np.zeros(count, np.int64)
    ahead[order[:-1][same]] = (order[1:] - order[:-1])[same]
    ahead[text[:count] != text[GRAM - 1 :]] = 0
    for _ in range(6):
        live = np.flatnonzero(ahead)
        if not len(live):
            return
        first = np.flatnonzero(np.r_[True, (np.diff(live) > 1) | (np.diff(text[live]) > 0)])
        lengths = np.diff(np.r_[first, len(live)])
        longest = (lengths + 4) // 3
        far = ahead[live] > np.repeat(longest, lengths)
        if not far.any():
            break
        ahead[live[far]] = 0
    else:
        live = np.flatnonzero(ahead)
        if not len(live):
            return
        first = np.flatnonzero(np.r_[True, (np.diff(live) > 1) | (np.diff(text[live]) > 0)])
        lengths = np.diff(np.r_[first, len(live)])
        longest = (lengths + 4) // 3
    starts, begins = live[first], np.cumsum(sizes) - sizes
    owner = text[starts]
    ends = np.minimum(starts + lengths - 1 + longest + GRAM, begins[owner] + sizes[owner])
    held = None
    for one, start, end in zip(owner.tolist(), (starts - begins[owner]).tolist(), (ends - begins[owner]).tolist()):
        if held and held[0] == one and start < held[2]:
            held = (one, held[1], max(held[2], end))
            continue
        if held:
            yield held
        held = (one, start, end)
    yield held


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words outside runs and in the first period of every run that they belong to."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words).decode("utf-8", "replace")


def _find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = frame["text"].tolist()
        words = [(text or "").encode("utf-8", "replace").split() for text in texts]
        runs = [[] for _ in texts]
        for first, hashes, sizes in text_blocks(texts, fold=False):
            for text, start, end in repetitive_parts(hashes, sizes):
                runs[first + text] += [(start + s, n, p) for s, n, p in runs_of(words[first + text][start:end])]
        yield pd.DataFrame({
            "doc_id": frame["doc_id"],
            "runs": [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs],
            "collapsed": [collapse(*pair) for pair in zip(words, runs)],
        })


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every whole text, and the text without their repetitions.

    docs: `doc_id`, `text`; other columns are ignored, null texts have no words. A run is a stretch of
    at least four periods and six words that no neighbouring word extends. Every text is settled within
    its task, and only its repetitive parts enter the automaton.

    Returns doc_id, runs (start, length, period in words, in order) and collapsed (the words left,
    joined by single spaces).
    """
    kind = f"{docs.schema['doc_id'].dataType.simpleString()}"
    return docs.select("doc_id", "text").mapInPandas(
        _find, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _more_periods(a: Column, b: Column) -> Column:
    """Order of runs: most periods first, then by start and period. Products keep the ratio exact."""
    left, right = a["length"] * b["period"], b["length"] * a["period"]
    by_place = F.when((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"])), -1).otherwise(1)
    return F.when(left > right, -1).when(left < right, 1).otherwise(by_place)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and checksums of runs and remaining text."""
    best = F.get(F.array_sort("runs", _more_periods), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
