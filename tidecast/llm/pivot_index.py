"""Near-duplicate vectors by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order of closeness.  Vectors that point almost
the same way see almost the same pivots first.  Closeness to pivots is measured from the centre of the vectors: embeddings
often share a common direction, and seen from the origin all of them would be close to each other.  The inverted lists hold, for each pair of pivots, the vectors that have
both among their nearest; vectors that meet in a list and share enough pivots are compared exactly.

A list is cut into blocks of bounded size, and each pair of blocks is compared as a matrix product.  A task returns one
row for each vector and list, with the number of links found and a link to its component, never a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import slices, store
from tidecast.llm.components import connected_components, local_roots


@dataclass(frozen=True)
class PivotParams:
    """Least cosine of a link, number of pivots, how many describe a vector, and the shared ones a candidate needs.

    The pivots are up to ``pivots`` vectors out of the first ``sample`` by hash, with a cosine below ``apart`` to each
    other as seen from the centre of that sample; every vector is indexed.
    """

    cosine: float = 0.95
    pivots: int = 128
    sample: int = 8192
    apart: float = 0.8
    nearest: int = 6
    shared: int = 2
    block: int = 1024


def usable(column: str) -> F.Column:
    """True for vectors with at least one component, all finite, and not all zero."""
    value = F.col(column)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def choose_pivots(vectors: DataFrame, params: PivotParams) -> tuple[np.ndarray, np.ndarray]:
    """The centre of a sample of distinct vectors, chosen by hash, and the directions of the pivots from there.

    The vectors count by their direction only; shorter ones are filled up with zeros.

    A vector close to a chosen one is passed over.  Otherwise a large group of near copies would hold many pivots, all
    about equally close to its vectors, and which of them are the nearest would be left to chance.
    """
    rows = vectors.select("vector").orderBy(F.xxhash64("vector"), "vec_id").limit(params.sample).toArrow()["vector"].to_pylist()
    units = np.zeros((len(rows), max(map(len, rows), default=1)))
    for i, row in enumerate(rows):
        units[i, : len(row)] = row
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    centre = units.sum(0) / max(len(units), 1)
    units -= centre
    units /= np.maximum(np.linalg.norm(units, axis=1, keepdims=True), np.finfo(float).tiny)
    chosen, free = [], np.ones(len(units), bool)
    while free.any() and len(chosen) < params.pivots:
        chosen.append(int(free.argmax()))
        free &= units @ units[chosen[-1]] < params.apart
        free[chosen[-1]] = False
    return centre, units[chosen]


def inverted_lists(vectors: DataFrame, centre: np.ndarray, pivots: np.ndarray, params: PivotParams) -> DataFrame:
    """``list`` and ``vec_id`` for each pair of pivots among a vector's nearest, with the vector and its nearest pivots."""
    shared = vectors.sparkSession.sparkContext.broadcast((centre, pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, pivots = shared.value
        for batch in slices(batches, 2048):
            rows = []
            for vec_id, copies, vector in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                x = np.array(vector, np.float64)
                width = min(len(x), len(centre))
                seen = x[:width] / np.linalg.norm(x) - centre[:width]
                near = np.argsort(-(pivots[:, :width] @ seen), kind="stable")[: params.nearest]
                # Vectors of another length are never compared, so the length is part of the list's name.
                rows.append((vec_id, copies, x.tobytes(), near.tolist(), len(x)))
            names = ["vec_id", "copies", "vector", "near", "size"]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    described = vectors.select("vec_id", "copies", "vector").mapInArrow(
        run, "vec_id bigint, copies bigint, vector binary, near array<int>, size int"
    )
    width = max(1, min(params.nearest, len(pivots)))
    ordered = F.sort_array("near")
    pairs = [(i, j) for i, j in combinations(range(width), 2)] or [(0, 0)]
    names = F.array(*[F.struct("size", ordered[i].alias("p"), ordered[j].alias("q")) for i, j in pairs])
    return described.withColumn("list", F.explode(names))


def linked_vectors(lists: DataFrame, params: PivotParams) -> DataFrame:
    """For each vector and list: ``n``, the copies of vectors linked with it there, and ``root``, a vector it is tied to.

    A pair that meets in several lists counts in the first of them only.
    """
    sizes = lists.groupBy("list").agg(F.ceil(F.count("*") / params.block).alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), "blocks")
    lists = lists.join(sizes, "list").withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    dealt = lists.withColumn("other", other).select(
        F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")).alias("pair"),
        F.col("list.p").alias("p"), F.col("list.q").alias("q"), (F.col("own") > F.col("other")).cast("int").alias("second"),
        (F.col("own") == F.col("other")).alias("alone"), "vec_id", "copies", "vector", "near",
    )
    dealt = dealt.repartition("pair").sortWithinPartitions("pair", "vec_id")

    def links(rows: list[tuple]) -> Iterator[tuple[int, int, int]]:
        _, p, q, *_ = rows[0]
        ids, copies = (np.array([r[i] for r in rows]) for i in (5, 6))
        x = np.array([np.frombuffer(r[7]) for r in rows])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked = x @ x.T >= params.cosine
        near = np.zeros((len(rows), params.pivots), np.float32)
        near[np.arange(len(rows))[:, None], np.array([r[8] for r in rows])] = 1
        linked &= near @ near.T >= min(params.shared, len(rows[0][8]))
        # Here is the first list of a pair if it shares no other pivot up to q.
        linked &= near[:, : q + 1] @ near[:, : q + 1].T == (2 if p != q else 1)
        alone, second = (np.array([r[i] for r in rows]) for i in (4, 3))
        if not alone.all():
            linked &= second[:, None] != second
        np.fill_diagonal(linked, False)
        some = np.flatnonzero(linked.any(0))
        roots = local_roots(linked[np.ix_(some, some)])
        return zip(ids[some].tolist(), (linked[some] @ copies).tolist(), ids[some[roots]].tolist(), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple] = {}

        def made(found: list) -> pa.RecordBatch:
            columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
            return pa.RecordBatch.from_arrays(columns, names=["vec_id", "n", "root"])

        pair = None
        for batch in slices(batches, 4096):
            out: list[tuple[int, int, int]] = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != pair:
                    if len(held) > 1:
                        out += links(list(held.values()))
                    held, pair = {}, row[0]
                held[row[5]] = row
            yield made(out)
        if len(held) > 1:
            yield made(list(links(list(held.values()))))

    return dealt.mapInArrow(run, "vec_id bigint, n bigint, root bigint")


def group_near_vectors(embeddings: DataFrame, params: PivotParams = PivotParams()) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``embeddings`` (``vec_id``, ``embedding``).

    Vectors are linked from a cosine of ``params.cosine``, in double precision.  ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id that links reach.  Equal vectors form a class and only one of
    them is compared.  Null, empty and zero vectors and those with a null or non-finite component are linked with
    nothing, nor are vectors of different length.  ``vec_id`` must be an integer that is neither null nor repeated.
    """
    # Adding zero makes equal vectors of those that differ in the sign of a zero only.
    vector = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    rows = embeddings.select("vec_id", F.when(usable("embedding"), vector).alias("vector"))
    classes = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = store(classes, "vector-classes")
    lists = inverted_lists(classes, *choose_pivots(classes, params), params)
    found = store(linked_vectors(lists, params), "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    named = classes.join(counts, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    named = named.select(
        "vector",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    out = rows.join(named, "vector", "left")
    group = F.coalesce("component", "vec_id")
    n_links = F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")
    return out.select("vec_id", n_links, group.alias("component_id"), (group == F.col("vec_id")).alias("kept"))
