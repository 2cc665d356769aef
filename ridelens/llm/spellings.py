"""Group spelling variants of words by walking a trie that is held as a distributed edge table."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.session import work_dir

LETTERS = r"A-Za-zÀ-ÿ"
HELD_WORDS = 300_000
ROWS = 100_000
END = "\n"
ROOT, PRIME, MASK = 0xCBF29CE484222325, 0x100000001B3, (1 << 64) - 1


def _count_runs(min_length: int):
    run = re.compile(rf"[{LETTERS}]{{{min_length},}}")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()
        for frame in frames:
            for text in frame["text"]:
                if text:
                    # Bytes lower-case A to Z and nothing else.
                    held.update(run.findall(text.encode("utf-8", "replace").lower().decode()))
                    if len(held) > HELD_WORDS:
                        yield pd.DataFrame(held.items(), columns=["word", "n"])
                        held = Counter()
        yield pd.DataFrame(held.items(), columns=["word", "n"])

    return count


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Runs of Latin letters in whole texts, A to Z lower-cased, with their number n.

    Counts are summed on each task before the shuffle, so a very frequent word is no hot key.
    """
    counts = docs.select("text").mapInPandas(_count_runs(min_length), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def spelled(word: str) -> tuple[str, str]:
    """A word as two paths from a root: forwards and backwards, each with its own first letter and an end."""
    return f"f{word}{END}", f"b{word[::-1]}{END}"


def entry_depths(length: int) -> tuple[int, int]:
    """Where words of a length enter the two tries: the halves before that point add up to the word."""
    return 1 + length // 2, 1 + length - length // 2


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) >= ROWS:
            yield pd.DataFrame(held, columns=columns)
            held = []
    yield pd.DataFrame(held, columns=columns)


def bit(letter: str) -> int:
    """The letter's place in a set of letters; letters 64 apart share one."""
    return 1 << ord(letter) % 64


def deeper(node: int, letters: str) -> int:
    """The node below `node` that the letters lead to."""
    for letter in letters:
        node = ((node ^ ord(letter)) * PRIME) & MASK
        node ^= node >> 29
    return node


def _edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A word's steps on its two paths, from the first node at which words of similar length enter."""
    def rows():
        for frame in frames:
            for word, n in zip(frame["word"], frame["n"]):
                shallow = [min(d) for d in zip(*map(entry_depths, range(len(word) - 1, len(word) + 2)))]
                for path, first, entry in zip(spelled(word), shallow, entry_depths(len(word))):
                    node = deeper(ROOT, path[:first])
                    for depth in range(first, len(path)):
                        after = bit(path[depth + 1]) if depth + 1 < len(path) else 0
                        yield node - (1 << 63), path[depth], path, n, after - (after >> 63 << 64), depth == entry
                        node = deeper(node, path[depth])

    return _frames(rows(), ["node", "letter", "path", "n", "after", "entry"])


def trie_nodes(words: DataFrame) -> DataFrame:
    """The tries over words (`word`, `n`) as one row per node with its edges, at most one a letter.

    An edge holds the first and last path that take it: what both have in common is the way to the next
    fork, and if they are the same, that word is all that follows. So only nodes at which paths part or
    words enter are kept, and a walk takes as many steps as there are forks, however long the words.
    `after` is the set of letters that follow the edge's own.
    """
    steps = words.mapInPandas(_edges, "node long, letter string, path string, n long, after long, entry boolean")
    edges = steps.groupBy("node", "letter").agg(
        F.min("path").alias("low"), F.max("path").alias("high"), F.max("n").alias("end_n"),
        F.bit_or("after").alias("after"), F.max("entry").alias("entry"))
    nodes = edges.groupBy("node").agg(
        F.collect_list(F.struct("letter", "low", "high", "end_n", "after")).alias("edges"), F.max("entry").alias("entry"))
    return nodes.where("entry OR size(edges) > 1").select("node", "edges")


def _enter(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        for frame in frames:
            for word, n in zip(frame["word"], frame["n"]):
                for path, depth in zip(spelled(word), entry_depths(len(word))):
                    yield path, n, depth, depth, deeper(ROOT, path[:depth]) - (1 << 63), 0, None, 0

    return _frames(rows(), STATE)


def _advance(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Move states along the edges they were joined with, spending at most one edit.

    The edit adds a letter or replaces one by a later one: the pairs that takes are found from their other word.
    """
    def rows():
        for frame in frames:
            for path, n, at, depth, node, edits, low, high, end_n, following in zip(*(frame[c].tolist() for c in (
                    "path", "n", "position", "depth", "node", "edits", "low", "high", "end_n", "after"))):
                fork = len(low)
                if low != high:
                    fork = depth + 1
                    while low[fork] == high[fork]:
                        fork += 1
                label, size = low[depth:fork], fork - depth
                if path.startswith(label, at):
                    moved = ((at + size, edits),)
                elif edits:
                    continue
                else:
                    same = 0
                    while label[same] == path[at + same]:
                        same += 1
                    here, after = at + same, label[same + 1:]
                    moved = []
                    if label[same] > path[here] and path.startswith(after, here + 1):  # a later letter
                        moved.append((at + size, 1))
                    if path.startswith(after, here):  # one letter more on the edge
                        moved.append((at + size - 1, 1))
                for position, spent in moved:
                    if low == high:
                        if spent and position == len(path):
                            yield path, n, position, fork, 0, spent, low, end_n
                    elif position < len(path) and not (spent and size == 1 and not following >> ord(path[position]) % 64 & 1):
                        yield path, n, position, fork, deeper(node + (1 << 63), label) - (1 << 63), spent, None, 0

    return _frames(rows(), STATE)


STATE = ["path", "n", "position", "depth", "node", "edits", "end", "end_n"]
STATE_TYPES = "path string, n long, position int, depth int, node long, edits int, end string, end_n long"


def _possible() -> Column:
    """Edges that a state can take, judged by the edge's letter and those behind it."""
    def letter(ahead: int) -> Column:
        return F.substring("path", F.col("position") + 1 + ahead, F.lit(1))

    def follows(ahead: int) -> Column:
        return F.col("after").bitwiseAND(F.expr("shiftleft(1L, ascii(substring(path, position + %d, 1)) %% 64)" % (1 + ahead))) != 0

    same, last = F.col("letter") == letter(0), F.col("letter") == END
    other = ((F.col("letter") > letter(0)) & follows(1)) | follows(0)
    return F.when(F.col("edits") == 1, same & (last | follows(1))).otherwise(same | other)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced code point.

    words: `word` (distinct, not null, without line feeds) and `n`. States (word, position, node,
    edits) are joined with the trie's edges level by level; one that reaches the end of another word
    with one edit is a pair. The edit lies in one half of the word, so the other half is walked for
    free: words enter the forward trie behind their first half and the backward one behind their last.
    A node has at most one edge per letter, so states never multiply by the words below a node.

    Returns word, near, near_n, each pair in both directions.
    """
    spark = words.sparkSession
    out = f"{work_dir(spark)}/spellings-{uuid.uuid4().hex}"
    trie_nodes(words).write.parquet(f"{out}/nodes")
    nodes = spark.read.parquet(f"{out}/nodes")
    states, level = words.mapInPandas(_enter, STATE_TYPES), 0
    while level == 0 or not states.isEmpty():
        taken = states.join(nodes, "node").select(*STATE[:6], F.inline("edges")).where(_possible())
        level += 1
        taken.mapInPandas(_advance, STATE_TYPES).write.parquet(f"{out}/states/level={level}")
        states = spark.read.schema(STATE_TYPES).parquet(f"{out}/states/level={level}").where("end IS NULL")
    pairs = spark.read.schema(STATE_TYPES).parquet(*[f"{out}/states/level={i + 1}" for i in range(level)]).where("end IS NOT NULL")

    def word(path: str) -> Column:
        inner = F.substring(path, F.lit(2), F.length(path) - 2)
        return F.when(F.col(path).startswith("f"), inner).otherwise(F.reverse(inner))

    half = F.floor(F.length("word") / 2).cast("int")
    once = (pairs.select(word("path").alias("word"), "n", word("end").alias("near"), "end_n", F.col("path").startswith("b").alias("back"))
            .where(~F.col("back") | (F.left("near", half) != F.left("word", half)))  # the others were found forwards
            .where(F.levenshtein("word", "near", 1) == 1))  # nodes are hashes, which could coincide
    return once.select(F.inline(F.array(
        F.struct("word", "near", F.col("end_n").alias("near_n")),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The form that each word is probably a variant of.

    words: `word`, `n`. A word's form is its near word of largest n (the first in code-point order
    among equals), if that is at least `ratio` times as frequent. Forms of forms lead to the root.
    Returns word, form, root, n, n_near, form_n; a word without a form is its own root.
    """
    words = words.checkpoint() if work_dir(words.sparkSession) else words
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    often = -F.col("best.n") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.n")).alias("form_n")).checkpoint()
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles the forms followed; n grows with every form, so chains are short
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return formed.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the spelling variants among the words of seven or more letters that occur at least twice.

    docs: `text`; null and empty texts have no words, other columns are ignored. An empty table gives
    an empty result.
    """
    return group_spellings(count_words(docs))
