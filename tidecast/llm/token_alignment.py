"""Aligning the tokens of two vocabularies over the same text, and counting which of their ids go together.

Both token sequences cut the same bytes.  Every token points to the token that reaches farthest to the right among those
that it shares bytes with; following the pointers ends at the last token before a place where both vocabularies cut.
Pointer jumping replaces each pointer by its target's until none changes, so all tokens of many texts find the end of
their group in a number of vectorised steps that grows with the logarithm of the longest group.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidecast.llm.common import slices, store
from tidecast.llm.token_counts import PRE_TOKENS

# Text that a chunk gathers before it is written.
CHUNK_BYTES = 2**22


class ByteVocabulary:
    """A byte-level BPE vocabulary, from its file of ranks; special strings are plain text."""

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=table, special_tokens={})
        self.bytes = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.bytes[rank] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceVocabulary:
    """A SentencePiece vocabulary, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.model.get_piece_size())
        self.bytes = [
            bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace("▁", " ").encode()
            for i in pieces
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def vocabularies(ranks: str, model: bytes) -> tuple[ByteVocabulary, PieceVocabulary, list[str]]:
    """Both vocabularies, and every id as text before each separator; one for each worker process."""
    first, second = ByteVocabulary(ranks), PieceVocabulary(model)
    return first, second, [f"{i}{mark}" for i in range(max(len(first.bytes), len(second.bytes))) for mark in ",|;"]


def group_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sequences, the token of the second one that ends its group, by pointer jumping.

    ``first`` and ``second`` hold the byte offsets at which the tokens end; both end at the same last offset.
    """
    # The farthest token that shares bytes with a token is the one of the other sequence that covers its last byte.
    to_second = np.searchsorted(second, first)
    to_first = np.searchsorted(first, second)
    own = np.arange(len(second)) + len(first)
    pointer = np.r_[to_second + len(first), np.where(first[to_first] > second, to_first, own)]
    while not np.array_equal(pointer, jumped := pointer[pointer]):
        pointer = jumped
    return pointer[: len(first)] - len(first), pointer[len(first) :] - len(first)


def overlaps(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places whose tokens share bytes, in the order of the first sequence."""
    start = np.r_[0, first[:-1]]
    low = np.searchsorted(second, start, "right")
    counts = np.searchsorted(second, first) - low + 1
    place = np.repeat(np.arange(len(first)), counts)
    within = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts)
    return place, low[place] + within


class AlignedTexts:
    """Some texts that both vocabularies reproduce, one after the other."""

    def __init__(self, texts: list[str], ranks: str, model: bytes):
        first, second, names = vocabularies(ranks, model)
        sides = [v.encode(texts) if texts else [] for v in (first, second)]
        same = [
            bool(text) and all(b"".join(map(v.bytes.__getitem__, ids)) == b" " + text.encode() for v, ids in ((first, a), (second, b)))
            for text, a, b in zip(texts, *sides, strict=True)
        ]
        kept = [[ids if ok else [] for ids, ok in zip(side, same, strict=True)] for side in sides]
        self.sizes = np.array([[len(ids) for ids in side] for side in kept], np.int64).reshape(2, -1)
        a, b = (np.array([i for ids in side for i in ids], np.int64) for side in kept)
        ends = [np.cumsum(np.array(list(map(len, v.bytes)))[ids]) for v, ids in ((first, a), (second, b))]
        group_a, group_b = group_ends(*ends) if len(a) else (a, b)
        last = np.zeros(len(b), bool)
        last[group_b] = True
        text_a, text_b = (np.repeat(np.arange(len(texts)), size) for size in self.sizes)
        self.groups = np.bincount(text_b[last], minlength=len(texts))
        place_a, place_b = overlaps(*ends) if len(a) else (a, b)
        self.links = np.bincount(text_a[place_a], minlength=len(texts))
        self.pairs = a[place_a] << 32 | b[place_b]
        self.digests = self._digests(a, b, group_a, group_b, last, names)

    def _digests(self, a, b, group_a, group_b, last, names) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        last_a = np.r_[group_a[1:] != group_a[:-1], True][: len(a)]
        # In the written order, a token comes after all tokens of earlier groups, and those of the first side before the second.
        written = np.empty(len(a) + len(b), np.int64)
        starts = np.flatnonzero(np.r_[True, last[:-1]][: len(b)])
        group = np.cumsum(np.r_[False, last[:-1]][: len(b)])
        ends_a = np.flatnonzero(last_a) + 1
        written[np.arange(len(a)) + starts[np.cumsum(np.r_[False, last_a[:-1]][: len(a)])]] = 3 * a + last_a
        written[np.arange(len(b)) + ends_a[group]] = 3 * b + 2 * last
        ends = np.cumsum(self.sizes.sum(0))
        parts = list(map(names.__getitem__, written.tolist()))
        return ["" if start == end else sha256("".join(parts[start:end])[:-1].encode()).hexdigest() for start, end in zip(np.r_[0, ends[:-1]], ends)]


DOC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


def align_tokens(docs: DataFrame, ranks_path: str, piece_path: str) -> DataFrame:
    """Groups and links of the tokens of every whole text under two vocabularies, one row per input row.

    ``n_a``, ``n_b`` count the tokens, ``n_groups`` the stretches between places where both cut, ``n_links`` the pairs of
    tokens that share bytes.  ``count_sum`` adds up how often the two ids of each link are linked in all texts, and
    ``n_best`` counts the links with the most frequent partner of their second id, ties included.  ``groups_sha256``
    sums up the ids of all groups.

    Texts that are null, empty or not reproduced by both vocabularies have zeros and an empty digest.  The files are read
    on the driver: the ranks of a byte-level vocabulary and a SentencePiece model.
    """
    with open(ranks_path, encoding="ascii") as f, open(piece_path, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    id_type, kind = to_arrow_type(docs.schema["doc_id"].dataType), docs.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{c} array<bigint>" for c in DOC_COLUMNS)
    schema = f"chunk bigint, doc_id array<{kind}>, {numbers}, groups_sha256 array<string>, pairs array<bigint>, times array<bigint>, places binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def chunk() -> pa.RecordBatch:
            ids = [i for i, _ in held]
            found = [part for _, part in held]
            pairs, places, times = np.unique(np.concatenate([f.pairs for f in found]), return_inverse=True, return_counts=True)
            places = places.astype(np.min_scalar_type(max(len(pairs) - 1, 0)))
            columns = [
                pa.concat_arrays(ids).cast(id_type), *[pa.array(np.concatenate(c)) for c in zip(*[(*f.sizes, f.groups, f.links) for f in found])],
                pa.array([d for f in found for d in f.digests]), pa.array(pairs), pa.array(times.astype(np.int64)),
            ]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), *lists, pa.array([places.tobytes()], pa.binary())],
                names=["chunk", "doc_id", *DOC_COLUMNS, "groups_sha256", "pairs", "times", "places"],
            )

        for batch in slices(batches, 256):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            held.append((batch.column("doc_id"), AlignedTexts(texts, *files.value)))
            size += sum(map(len, texts))
            if size >= CHUNK_BYTES:
                yield chunk()
                number, held, size = number + 1, [], 0
        if held:
            yield chunk()

    chunks = store(docs.select("doc_id", "text").mapInArrow(read, schema), "aligned-chunks")
    asked = chunks.select(F.col("chunk").alias("asker"), F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "p"))
    asked = asked.select("asker", "place", "p.pairs", "p.times")
    # A second id has at most as many partners as the first vocabulary has ids.
    totals = asked.groupBy("pairs").agg(F.sum("times").alias("count"))
    of_second = Window.partitionBy(F.col("pairs").bitwiseAND(2**32 - 1))
    totals = totals.withColumn("best", F.col("count") == F.max("count").over(of_second))
    answers = asked.join(totals, "pairs").select("asker", "place", "count", "best")

    def add_up(own: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("place")
        count, best = answers["count"].to_numpy(), answers["best"].to_numpy()
        links = own["n_links"][0].values.to_numpy()
        data = own["places"][0].as_py()
        places = np.frombuffer(data, f"u{len(data) // max(links.sum(), 1) or 1}")
        before = np.cumsum(links) - links
        sums = [np.diff(np.r_[0, np.cumsum(v[places])][np.r_[before, links.sum()]]) for v in (best.astype(np.int64), count)] if len(places) else [links, links]
        names = ["doc_id", *DOC_COLUMNS, "groups_sha256"]
        return pa.table([*[own[c][0].values for c in names], *map(pa.array, sums)], names=[*names, "n_best", "count_sum"])

    result = f"doc_id {kind}, " + ", ".join(f"{c} bigint" for c in DOC_COLUMNS) + ", groups_sha256 string, n_best bigint, count_sum bigint"
    rows = chunks.drop("pairs", "times").groupBy("chunk").cogroup(answers.groupBy("asker"))
    return rows.applyInArrow(add_up, result)
