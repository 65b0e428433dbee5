"""Groups of near-duplicate documents by MinHash with tensored banding.

Two collections of small hashes are computed for the word shingles of each document, each hash made of a few minima.
A table key is a pair of one small hash from either collection, so ``n`` hashes in each give ``n * n`` tables: the minima
to compute are about the square root of what as many independent tables would need.

Documents that share a key are candidates.  They are compared on their full shingle sets, in blocks: each block of
documents is turned into an incidence matrix, so that a large group of copies costs matrix products and never a row for
each pair.  Only the links that hold the blocks' components together leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import id_bucket, id_map, join_by_shuffle, marked, slices, store
from tidecast.llm.components import connected_components, local_roots


@dataclass(frozen=True)
class NearDuplicateParams:
    """Shingle length, the least similarity ``percent`` (Jaccard), and the tables.

    With the defaults a pair at similarity 0.8 shares a key with probability 0.998, and one at 0.85 practically always.
    """

    words: int = 5
    percent: int = 80
    hashes: int = 10
    minima: int = 3
    block_documents: int = 512
    block_shingles: int = 300_000
    seed: int = 11


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a text; of the whole sequence if it has fewer words.

    Words are what ASCII white space separates, with the letters A-Z in lower case.
    """
    parts = text.encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    words = min(words, len(parts))
    total = hashes[: len(parts) - words + 1].copy()
    for i in range(1, words):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(parts) - words + 1 + i]
        total ^= total >> np.uint64(32)
    return np.unique(total * np.uint64(0xD6E8FEB86659FD93))


def small_hashes(found: np.ndarray, params: NearDuplicateParams) -> np.ndarray:
    """The small hashes of a non-empty shingle set: first one collection, then the other."""
    rng = np.random.default_rng(params.seed)
    odd = rng.integers(1, 2**63, 2 * params.hashes * params.minima, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(len(odd), np.iinfo(np.uint64).max)
    for start in range(0, len(found), 4096):
        np.minimum(least, (found[start : start + 4096, None] * odd).min(0), out=least)
    out = np.zeros(2 * params.hashes, np.uint64)
    for column in least.reshape(-1, params.minima).T:
        out = (out ^ column) * np.uint64(0xFF51AFD7ED558CCD)
        out ^= out >> np.uint64(33)
    return out


def signatures(docs: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` (null without words) and ``hashes`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(t or "", params.words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([small_hashes(s, params).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_hash", "hashes"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_hash binary, hashes array<bigint>"
    )


def table_keys(hashes: str, count: int):
    """One key for each pair of a small hash of the first collection with one of the second."""
    first = F.posexplode(F.slice(hashes, 1, count)).alias("i", "left")
    return first, F.posexplode(F.slice(hashes, count + 1, count)).alias("j", "right")


def shared_keys(classes: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """``key``, ``doc_id`` and the smallest id of the key (``hub``), for keys that several documents share."""
    first, second = table_keys("hashes", params.hashes)
    keys = classes.select("doc_id", "hashes", first).select("doc_id", "i", "left", second)
    keys = keys.select(F.xxhash64("i", "left", "j", "right").alias("key"), "doc_id")
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    return join_by_shuffle(keys, hubs.drop("last"), "key")


def blocks_to_compare(shared: DataFrame, sizes: DataFrame, params: NearDuplicateParams) -> tuple[DataFrame, DataFrame]:
    """Blocks of documents (``doc_id``, ``home``, ``part``), and the pairs of blocks that share a key.

    A document's home is the smallest document that it shares a key with.  Homes with many documents or shingles are
    split into parts of bounded size by a hash of the id.
    """
    homes = join_by_shuffle(shared.groupBy("doc_id").agg(F.min("hub").alias("home")), sizes, "doc_id")
    totals = homes.groupBy("home").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    parts = F.ceil(F.greatest(F.col("n") / params.block_documents, F.col("total") / params.block_shingles))
    blocks = join_by_shuffle(homes, totals.select("home", parts.alias("parts")), "home")
    blocks = store(blocks.select("doc_id", "home", F.pmod(F.xxhash64("doc_id"), "parts").alias("part")), "blocks")
    met = join_by_shuffle(shared.select("key", "doc_id"), blocks, "doc_id").select("key", F.struct("home", "part").alias("block")).distinct()
    pairs = join_by_shuffle(met, met.withColumnRenamed("block", "other"), "key").where("block <= other")
    pairs = pairs.select("block", "other").distinct()
    return blocks, pairs


def compare_sets(sets: list[np.ndarray], percent: int, parts: np.ndarray) -> np.ndarray:
    """Matrix of the links between documents of part 0 and part 1, or among all if they are of one part.

    Shingles of many documents are counted by matrix products, those of a few by listing their pairs.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, row = column[order], np.repeat(np.arange(n), sizes)[order]
    frequency = np.bincount(column, minlength=len(values))
    common = np.zeros(n * n)
    few = frequency[column] <= 8
    c, r = column[few], row[few]
    for shift in range(1, 8):
        same = c[shift:] == c[:-shift]
        if not same.any():
            break
        common += np.bincount(r[:-shift][same] * n + r[shift:][same], minlength=n * n)
    common = common.reshape(n, n)
    common += common.T
    c, r = np.unique(column[~few], return_inverse=True)[1], row[~few]
    for start in range(0, int(c.max()) + 1 if len(c) else 0, 4096):
        inside = slice(*np.searchsorted(c, [start, start + 4096]))
        incidence = np.zeros((n, 4096), np.float32)
        incidence[r[inside], c[inside] - start] = 1
        common += incidence @ incidence.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    if parts.any() and not parts.all():
        linked &= parts[:, None] != parts
    return linked


def verified_links(docs: DataFrame, blocks: DataFrame, pairs: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """Links (``a``, ``b``) that span the components of the confirmed similarities within each pair of blocks."""
    candidates = id_map(blocks, "doc_id")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(marked(candidates.value, batch.column("bucket").to_numpy())))
            found = [shingles(t or "", params.words).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "found"])

    texts = docs.select("doc_id", "text", id_bucket("doc_id").alias("bucket"))
    sets = join_by_shuffle(texts.mapInArrow(sets_of, "doc_id bigint, found binary"), blocks, "doc_id")
    sides = pairs.withColumn("side", F.explode(F.when(F.col("block") == F.col("other"), F.array("block")).otherwise(F.array("block", "other"))))
    sides = sides.select(
        F.xxhash64("block", "other").alias("pair"), F.col("side.home").alias("home"), F.col("side.part").alias("part"),
        (F.col("side") != F.col("block")).cast("int").alias("second"),
    )
    dealt = join_by_shuffle(sets, sides, ["home", "part"]).select("pair", "second", "doc_id", "found")
    dealt = dealt.repartition("pair").sortWithinPartitions("pair", "second", "doc_id")

    def links(rows: list[tuple]) -> list[tuple[int, int]]:
        ids = np.array([r[2] for r in rows])
        linked = compare_sets([np.frombuffer(r[3], np.uint64) for r in rows], params.percent, np.array([r[1] for r in rows]))
        roots = local_roots(linked)
        away = np.flatnonzero(roots != np.arange(len(roots)))
        return list(zip(ids[away].tolist(), ids[roots[away]].tolist(), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in slices(batches):
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[0][0] != row[0]:
                    out += links(held)
                    held = []
                held.append(row)
            yield _edges(out)
        if held:
            yield _edges(links(held))

    return dealt.mapInArrow(run, "a bigint, b bigint")


def _edges(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)], names=["a", "b"])


def group_near_duplicates(docs: DataFrame, params: NearDuplicateParams = NearDuplicateParams()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``component_id`` is the smallest id that links reach; ``kept`` marks the one document of each group that has it.
    Documents with equal shingle sets form a class and only its first document is compared.  Null, empty and blank
    texts have no shingles and are linked with nothing.  ``doc_id`` must be an integer that is neither null nor repeated.
    """
    signed = store(signatures(docs, params), "signatures")
    classes = signed.where("set_hash IS NOT NULL").groupBy("set_hash").agg(F.min("doc_id").alias("first"))
    classes = store(classes, "classes")
    # The first document of a class stands for it.
    firsts = join_by_shuffle(signed, classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    shared = store(shared_keys(firsts, params), "shared-keys")
    blocks, pairs = blocks_to_compare(shared, signed.select("doc_id", "n_shingles"), params)
    groups = connected_components(verified_links(docs, blocks, pairs, params))
    named = join_by_shuffle(classes, groups.withColumnRenamed("id", "first"), "first", "left")
    named = named.select("set_hash", F.coalesce("component", "first").alias("component"))
    out = join_by_shuffle(signed.select("doc_id", "n_shingles", "set_hash"), named, "set_hash", "left")
    group = F.coalesce("component", "doc_id")
    kept = F.coalesce(group == F.col("doc_id"), group.isNull()).alias("kept")
    return out.select("doc_id", "n_shingles", group.alias("component_id"), kept)
