"""Link embedding vectors of high cosine similarity by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ridelens.llm.components import connected_components
from ridelens.llm.tables import read_table
from ridelens.session import work_dir

COSINE = 0.9
LEADING = 4
INTERVAL_ROWS = 8_192
LEAF_ROWS = 512


def _vectors(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unit vectors as bytes, with their length; null for vectors without a direction."""
    for frame in frames:
        units = []
        for v in frame["embedding"]:
            v = np.array([] if v is None else v, np.float64)
            norm = np.sqrt(v @ v) if len(v) and np.isfinite(v).all() else 0.0
            if norm and not np.isfinite(norm):
                v = v / np.abs(v).max()
                norm = np.sqrt(v @ v)
            units.append((v / norm).tobytes() if norm else None)
        keys = [None if u is None else xxh3_64_intdigest(u) - (1 << 63) for u in units]
        yield pd.DataFrame({"vec_id": frame["vec_id"], "same": pd.Series(keys, dtype="Int64"), "unit": units})


def _moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = None
    for frame in frames:
        if len(frame):
            x = _vectors(frame["unit"])
            total = x.T @ x if total is None else total + x.T @ x
    if total is not None:
        yield pd.DataFrame({"part": [int(abs(total[0, 0]) * 1e6) % 32], "moments": [total.tobytes()]})


def _add_moments(part: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"moments": [_vectors(part["moments"]).sum(axis=0).tobytes()]})


def _links(cosine: float):
    reach = math.sqrt(2 - 2 * cosine) * (1 + 1e-9)

    def join(tile: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["side", *(f"c{k}" for k in range(LEADING)), "vec_id"], ignore_index=True)
        x, places = _vectors(part["unit"]), part[[f"p{k}" for k in range(LEADING)]].to_numpy()
        ids, copies = part["vec_id"].to_numpy(), part["copies"].to_numpy()
        half = int((part["side"] == 0).sum())
        counts, group = np.zeros(len(x), np.int64), np.arange(len(x))

        def visit(a: int, b: int, c: int, d: int) -> None:
            """Join the intervals a:b and c:d of the grid order; halve them while they are long."""
            gap = np.maximum(places[c:d].min(0) - places[a:b].max(0), places[a:b].min(0) - places[c:d].max(0))
            if np.sqrt((np.maximum(gap, 0) ** 2).sum()) > reach:
                return
            if max(b - a, d - c) > LEAF_ROWS:
                m, n = (a + b) // 2 if b - a > LEAF_ROWS else b, (c + d) // 2 if d - c > LEAF_ROWS else d
                for e, f in ((a, m), (m, b)):
                    for g, h in ((c, n), (n, d)):
                        if e < f and g < h and (a != c or e <= g):
                            visit(e, f, g, h)
                return
            near = x[a:b] @ x[c:d].T >= cosine
            if a == c:
                near = np.triu(near, 1)
            left, right = np.nonzero(near)
            np.add.at(counts, left + a, copies[right + c])
            np.add.at(counts, right + c, copies[left + a])
            for row in np.unique(left):
                joined = np.unique(group[np.r_[row + a, np.flatnonzero(near[row]) + c]])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]

        if tile[0] == tile[1]:
            visit(0, len(x), 0, len(x))
        elif 0 < half < len(x):
            visit(0, half, half, len(x))
        some = counts > 0
        return pd.DataFrame({"vec_id": ids[some], "links": counts[some], "other": ids[group[some]]})

    return join


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Group vectors that chains of pairs with at least this cosine connect.

    vectors: `vec_id`, `embedding`. Cosines are computed in double precision. Null and zero vectors and
    those with null or non-finite components link with nothing, nor do vectors of different length.
    Equal directions are joined once and counted as often as they occur.

    Vectors are sorted by the cells of a grid, as wide as the largest linked distance, on their leading
    principal dimensions. Pairs of intervals of that order are joined recursively; an interval pair whose
    bounds lie further apart cannot hold a link and is skipped. With many dimensions of equal spread few
    can be skipped, and the work then grows with the square of the distinct vectors.

    Returns vec_id, n_links, component_id, kept (whether the vector has the smallest id of its group).
    """
    spark = vectors.sparkSession
    work_dir(spark)
    read = vectors.select("vec_id", "embedding").mapInPandas(_read, "vec_id long, same long, unit binary").checkpoint()
    distinct = read.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("unit").alias("unit")
    ).checkpoint()
    found = None
    for size, rows in distinct.groupBy(F.octet_length("unit").alias("size")).count().collect():
        some = _join_equal_length(distinct.where(F.octet_length("unit") == size), rows, cosine).select("vec_id", "links", "other")
        found = some if found is None else found.unionByName(some)
    ids = distinct.select("same", F.col("vec_id").alias("first_id"), "copies")
    result = read.select("vec_id", "same").join(ids, "same", "left")
    if found is None:
        result = result.withColumns({"links": F.lit(0), "component_id": F.lit(None).cast("long")})
    else:
        found = found.checkpoint()
        counts = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
        groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
        result = result.join(counts, "first_id", "left").join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
    component = F.coalesce("component_id", "first_id", "vec_id")
    return result.select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"),
    )


def _join_equal_length(distinct: DataFrame, rows: int, cosine: float) -> DataFrame:
    parts = distinct.select("unit").mapInPandas(_moments, "part int, moments binary").groupBy("part").applyInPandas(_add_moments, "moments binary")
    moments = sum(np.frombuffer(r[0], np.float64) for r in parts.collect())
    size = math.isqrt(len(moments))
    axes = np.linalg.eigh(moments.reshape(size, size))[1][:, ::-1][:, :LEADING]
    axes = np.pad(axes, ((0, 0), (0, LEADING - axes.shape[1])))
    width = math.sqrt(2 - 2 * cosine)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spots = _vectors(frame["unit"]) @ axes if len(frame) else np.zeros((0, LEADING))
            for k in range(LEADING):
                frame[f"p{k}"], frame[f"c{k}"] = spots[:, k], np.floor(spots[:, k] / width).astype(np.int32)
            yield frame

    spots = ", ".join(f"p{k} double, c{k} int" for k in range(LEADING))
    cells = [f"c{k}" for k in range(LEADING)]
    placed = distinct.select("vec_id", "copies", "unit").mapInPandas(place, f"vec_id long, copies long, unit binary, {spots}")
    intervals = -(-rows // INTERVAL_ROWS)
    # Range partitions follow the grid order; neighbouring ones are taken together as one interval.
    placed = placed.repartitionByRange(4 * intervals, *cells, "vec_id").withColumn("at", F.spark_partition_id()).checkpoint()
    last = placed.agg(F.max("at")).first()[0]
    placed = placed.withColumn("at", F.floor(F.col("at") * intervals / (last + 1)).cast("int"))

    bounds = placed.groupBy("at").agg(*(f(f"p{k}").alias(f"{n}{k}") for k in range(LEADING) for n, f in (("low", F.min), ("high", F.max))))
    reached = F.explode(F.sequence(F.floor(F.col("low0") / width), F.floor(F.col("high0") / width) + 1))
    one, two = bounds.withColumn("cell", reached).alias("one"), bounds.withColumn("cell", reached).alias("two")
    gaps = [F.greatest(F.col(f"two.low{k}") - F.col(f"one.high{k}"), F.col(f"one.low{k}") - F.col(f"two.high{k}"), F.lit(0.0)) for k in range(LEADING)]
    near = sum(g * g for g in gaps) <= (width * (1 + 1e-9)) ** 2
    pairs = one.join(two, "cell").where((F.col("one.at") <= F.col("two.at")) & near).select(F.col("one.at").alias("a"), F.col("two.at").alias("b")).distinct()
    sides = pairs.select("a", "b", F.col("a").alias("at"), F.lit(0).alias("side")).unionByName(
        pairs.where("a < b").select("a", "b", F.col("b").alias("at"), F.lit(1).alias("side"))
    )
    return placed.join(sides, "at").groupBy("a", "b").applyInPandas(_links(cosine), "vec_id long, links long, other long")


def join_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embedding vectors."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
