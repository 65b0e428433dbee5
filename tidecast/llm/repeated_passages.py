"""Removal of passages that occurred before, byte by byte and over the whole corpus.

A string of ``length`` bytes is removed if the same string starts earlier: in a document with a smaller id, or earlier
in the same one.  Sorting every suffix of the corpus would find all repeats, but most suffixes are unique.  So each
string is represented by an anchor, the short piece in it with the smallest hash.  Equal strings have equal anchors at
the same place.  Only around anchors that occur more than once are suffixes sorted: the text that follows the anchor,
and, read backwards, the text before it.  Two strings are equal if they agree in both orders far enough.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.common import MAP_BITS, bit_map, marked, slices, store
from tidecast.llm.suffix_order import sort_suffixes

# Bytes of an anchor: a power of two, so that its hash builds up by doubling.
ANCHOR = 32
# Bytes of text that are searched for anchors at a time; longer documents are read in overlapping segments.
SEGMENT = 1 << 19
PLACE_BITS = 21
# An anchor with more than one in COMMON of all repeated places is dealt over SALTS tasks.  No more than COMMON are so frequent.
COMMON = 10_000
SALTS = 64
# A hash's bucket in the map of repeated anchors is its highest bits.
MAP_SHIFT = 65 - MAP_BITS.bit_length()


@dataclass(frozen=True)
class PassageParams:
    """Length of a repeat in bytes (from 33 to 255), and how many occurrences of an anchor are sorted together."""

    length: int = 100
    sorted_together: int = 20_000


def find_anchors(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes in segments that lie one after the other and end at ``ends``.

    Returns the anchors' places, their hashes, and the first and last start of the strings that each represents.
    """
    grams = text.astype(np.uint64) + np.uint64(1)
    step = 1
    while step < ANCHOR:
        grams[:-step] = grams[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + grams[step:]
        grams ^= grams >> np.uint64(31)
        step *= 2
    grams *= np.uint64(0xD6E8FEB86659FD93)
    # The place in the low bits makes the first of equal hashes the smallest.
    mask = np.uint64((1 << PLACE_BITS) - 1)
    least = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64)
    width, covered = length - ANCHOR + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        np.minimum(least[:-step], least[step:], out=least[:-step])
        covered += step
    begins = np.r_[0, ends[:-1]]
    counts = np.maximum(ends - begins - length + 1, 0)
    starts = np.arange(counts.sum()) + np.repeat(begins - np.r_[0, np.cumsum(counts)[:-1]], counts)
    places = (least[starts] & mask).astype(np.int64)
    first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]]) if len(places) else np.empty(0, np.int64)
    last = np.r_[first[1:], len(places)] - 1 if len(places) else first
    return places[first], grams[places[first]].view(np.int64), starts[first], starts[last]


def anchors_of(docs: DataFrame, params: PassageParams, wanted: Broadcast | None = None) -> DataFrame:
    """``gram`` (hash), ``doc_id`` and ``place`` of every anchor of the corpus, or of those in the map ``wanted``.

    ``place`` holds the anchor's byte position times 65536, plus 256 times the number of bytes between the first string
    it represents and the anchor, plus that number for the last string.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(parts: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            ends = np.cumsum([len(p[2]) for p in parts])
            text = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
            places, grams, first, last = find_anchors(text, ends, params.length)
            part = np.searchsorted(ends, places, side="right")
            shift = np.array([p[1] for p in parts]) - np.r_[0, ends[:-1]]
            packed = (places + shift[part]) * 65536 + (places - first) * 256 + (places - last)
            ids = np.array([p[0] for p in parts], np.int64)[part]
            columns = [grams, ids, packed]
            if wanted is not None:
                keep = marked(wanted.value, (grams.view(np.uint64) >> np.uint64(MAP_SHIFT)).astype(np.int64))
                columns = [c[keep] for c in columns]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "doc_id", "place"])

        parts, size = [], 0
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                data = (text or "").encode()
                for at in range(0, max(0, len(data) - params.length + 1), SEGMENT):
                    parts.append((doc_id, at, data[at : at + SEGMENT + params.length - 1]))
                    size += len(parts[-1][2])
                    if size >= SEGMENT:
                        yield found(parts)
                        parts, size = [], 0
        if parts:
            yield found(parts)

    return docs.select("doc_id", "text").mapInArrow(run, "gram bigint, doc_id bigint, place bigint")


def contexts_of(docs: DataFrame, repeated: DataFrame, params: PassageParams) -> DataFrame:
    """The repeated anchors with the bytes of all strings that they represent (``context``)."""
    anchors = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "block", "place")).alias("anchors"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            out: list[tuple] = []
            for doc_id, text, anchors in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                data = text.encode()
                for anchor in anchors:
                    place = anchor["place"]
                    at = place >> 16
                    context = data[at - (place >> 8 & 255) : at - (place & 255) + params.length]
                    out.append((anchor["gram"], anchor["block"], doc_id, place, context))
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    names = ["gram", "block", "doc_id", "place", "context"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select("doc_id", "text").join(anchors, "doc_id").select("doc_id", "text", "anchors").mapInArrow(
        run, "gram bigint, block bigint, doc_id bigint, place bigint, context binary"
    )


def earlier_strings(rows: list[tuple], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which strings around anchors have an equal one further up in ``rows``.

    ``rows`` are (group, place, context), sorted by group and then by position in the corpus.  Both results have a row
    for each of them and a column for each number of bytes before the anchor: does the string exist, is it a repeat.
    """
    n, widest = len(rows), length - ANCHOR + 1
    before = np.array([r[1] >> 8 & 255 for r in rows])
    nearest = np.array([r[1] & 255 for r in rows])
    exists = (np.arange(widest) <= before[:, None]) & (np.arange(widest) >= nearest[:, None])
    repeat = np.zeros((n, widest), bool)
    # Contexts that are equal as a whole need no sorting: the first of them stands for all.
    seen: dict[tuple, int] = {}
    firsts = [i for i, r in enumerate(rows) if seen.setdefault((r[0], r[1] & 65535, r[2]), i) == i]
    copies = np.ones(n, bool)
    copies[firsts] = False
    repeat[copies] = exists[copies]
    if len(firsts) < 2:
        return exists, repeat
    chosen = [rows[i] for i in firsts]
    sizes = np.array([len(r[2]) for r in chosen])
    ends = np.cumsum(sizes)
    data = b"".join(r[2] for r in chosen)
    groups = np.array([r[0] for r in chosen])
    at = ends - sizes + before[firsts]
    after = sort_suffixes(data, at, np.minimum(ends, at + length), groups)
    # Backwards, the text before an anchor is a suffix of the reversed data.
    ahead = sort_suffixes(data[::-1], len(data) - at, len(data) - (ends - sizes), groups)
    number = [np.empty(len(chosen), np.int64) for _ in range(2)]
    for x in range(widest):
        own = np.flatnonzero(exists[firsts, x])
        if len(own) < 2:
            continue
        for into, (order, shared), least in ((number[0], after, length - x), (number[1], ahead, x)):
            into[order] = np.cumsum(shared < least)
        names = number[0][own] * (len(chosen) + 1) + number[1][own]
        _, first = np.unique(names, return_index=True)
        later = np.ones(len(own), bool)
        later[first] = False
        repeat[np.array(firsts)[own[later]], x] = True
    return exists, repeat


def repeated_starts(contexts: DataFrame, params: PassageParams) -> DataFrame:
    """``doc_id``, ``first`` and ``last``: runs of starts of strings that also start earlier.

    Anchors with very many occurrences are sorted in blocks.  What is the first of its kind in a block is compared with
    the firsts of the other blocks by its hash, of which no more than one comes from each block.
    """
    length = params.length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list[tuple]) -> pa.RecordBatch:
            number, groups = -1, []
            for i, row in enumerate(rows):
                number += not i or row[:2] != rows[i - 1][:2]
                groups.append((number, row[3], row[4]))
            exists, repeat = earlier_strings(groups, length)
            at, ids = np.array([r[3] >> 16 for r in rows]), np.array([r[2] for r in rows])
            # Runs of neighbouring columns; more bytes before the anchor mean an earlier start.
            edges = np.diff(np.pad(repeat, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, low = np.nonzero(edges == 1)
            high = np.nonzero(edges == -1)[1] - 1
            columns = [ids[row], at[row] - high, at[row] - low]
            marks: list[bytes | None] = [None] * len(row)
            split = np.array([r[1] >= 0 for r in rows])
            row, x = np.nonzero(exists & ~repeat & split[:, None])
            for i, j in zip(row.tolist(), x.tolist(), strict=True):
                start = (rows[i][3] >> 8 & 255) - j
                marks.append(xxhash.xxh3_128_digest(rows[i][4][start : start + length]))
            columns = [np.r_[c, new] for c, new in zip(columns, (ids[row], at[row] - x, at[row] - x), strict=True)]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c.astype(np.int64)) for c in columns), pa.array(marks, pa.binary())],
                names=["doc_id", "first", "last", "mark"],
            )

        held: list[tuple] = []
        for batch in slices(batches, 4096):
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and row[:4] == held[-1][:4]:
                    continue  # a repeated row of the table is no repeat in the text
                if len(held) >= 8192 and row[:2] != held[-1][:2]:
                    yield found(held)
                    held = []
                held.append(row)
        if held:
            yield found(held)

    dealt = contexts.repartition("gram", "block").sortWithinPartitions("gram", "block", "doc_id", "place")
    runs = store(dealt.mapInArrow(run, "doc_id bigint, first bigint, last bigint, mark binary"), "repeats")
    earliest = F.min(F.struct("doc_id", "first")).over(Window.partitionBy("mark"))
    marked = runs.where("mark IS NOT NULL").withColumn("earliest", earliest).where(F.struct("doc_id", "first") > F.col("earliest"))
    return runs.where("mark IS NULL").select("doc_id", "first", "last").unionByName(marked.select("doc_id", "first", "last"))


def repeated_anchors(docs: DataFrame, params: PassageParams) -> DataFrame:
    """Every place of the anchors that occur more than once, with their number of places ``n``.

    Anchors are counted first, which adds up within each task before the shuffle.  Then the places of the repeated ones
    are found again and joined with the counts, so that those of a very common passage never meet in one task.
    """
    counts = store(anchors_of(docs, params).groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "anchor-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = F.broadcast(counts.where(F.col("n") * COMMON > total).select("gram", F.lit(SALTS).cast("bigint").alias("salts")))
    salts = F.coalesce("salts", F.lit(1).cast("bigint"))
    salted = counts.join(common, "gram", "left").select("gram", "n", F.explode(F.sequence(F.lit(0).cast("bigint"), salts - 1)).alias("salt"))
    wanted = bit_map(counts.select(F.shiftrightunsigned("gram", MAP_SHIFT).alias("b")))
    places = anchors_of(docs, params, wanted).join(common, "gram", "left").withColumn("salt", F.pmod(F.xxhash64("doc_id", "place"), salts))
    return places.join(salted, ["gram", "salt"]).select("gram", "doc_id", "place", "n")


def find_repeats(docs: DataFrame, params: PassageParams = PassageParams()) -> DataFrame:
    """``doc_id`` and ``runs`` (``first``, ``last`` start in bytes) of documents that hold repeated strings."""
    anchors = repeated_anchors(docs, params)
    blocks = F.ceil(F.col("n") / params.sorted_together)
    block = F.when(blocks > 1, F.pmod(F.xxhash64("doc_id", "place"), blocks)).otherwise(-1)
    repeated = store(anchors.select("gram", "doc_id", "place", block.cast("bigint").alias("block")), "repeated-anchors")
    runs = repeated_starts(contexts_of(docs, repeated, params), params)
    return runs.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def covered(runs: Sequence[dict] | None, length: int) -> list[tuple[int, int]]:
    """Ranges of bytes that the strings starting in sorted ``runs`` cover, joined where they touch."""
    out: list[tuple[int, int]] = []
    for run in runs if runs is not None else ():
        begin, end = run["first"], run["last"] + length
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def measure_repeats(docs: DataFrame, params: PassageParams = PassageParams()) -> DataFrame:
    """What removing repeated passages takes from each document.

    One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed ranges) and
    ``kept_sha256`` (of the remaining bytes).  A null text counts as empty.  ``doc_id`` must be an integer that is
    neither null nor repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for doc_id, text, runs in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                data, last, digest = (text or "").encode(), 0, sha256()
                spans = covered(runs, params.length)
                for begin, end in spans:
                    digest.update(data[last:begin])
                    last = end
                digest.update(data[last:])
                out.append((doc_id, len(data), sum(e - b for b, e in spans), len(spans), digest.hexdigest()))
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    kinds = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    found = docs.select("doc_id", "text").join(find_repeats(docs, params), "doc_id", "left")
    return found.select("doc_id", "text", "runs").mapInArrow(run, kinds)


def remove_repeats(docs: DataFrame, params: PassageParams = PassageParams()) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all other columns and rows stay as they are.

    Only whole characters are removed: one that a passage covers in part stays.  A null text stays null.  The same ids
    as in ``measure_repeats`` are expected.
    """
    length = params.length

    @F.pandas_udf("string")
    def cut(texts: pd.Series, all_runs: pd.Series) -> pd.Series:
        out = []
        for text, runs in zip(texts, all_runs, strict=True):
            if runs is not None and text:
                data, last, parts = text.encode(), 0, []
                for begin, end in covered(runs, length):
                    while begin < end and data[begin] & 0xC0 == 0x80:
                        begin += 1
                    while end > begin and end < len(data) and data[end] & 0xC0 == 0x80:
                        end -= 1
                    parts.append(data[last:begin])
                    last = end
                text = b"".join([*parts, data[last:]]).decode()
            out.append(text)
        return pd.Series(out, dtype="object")

    repeats = find_repeats(docs, params).select("doc_id", F.col("runs").alias("_runs"))
    return docs.join(repeats, "doc_id", "left").withColumn("text", cut("text", "_runs")).select(docs.columns)
