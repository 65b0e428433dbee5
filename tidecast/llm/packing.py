"""Packing token sequences for training, with the cost of attention in balance.

Documents are cut into pieces of at most one sequence's length.  The work of a piece grows with its length and, for
attention, with the square of it.  Pieces are taken in descending order, and each goes to the sequence that has the
lowest cost so far among those with room for it.  Sequences therefore fill up evenly in cost and almost fully in tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import slices, store


@dataclass(frozen=True)
class PackingParams:
    """Sequence length, the token that ends a document, the two cost terms and the sizes that bound a task.

    ``spare`` is the share of sequences opened beyond the least number that could hold all tokens.
    """

    length: int = 4096
    end_token: int = 2
    token_cost: float = 1.0
    attention_cost: float = 1.0 / 4096
    spare: float = 0.002
    pieces_per_task: int = 50_000


# Tokens of so many distinct words are remembered by a worker before it starts afresh.
REMEMBERED = 600_000

# Stands between words that are encoded in one call; a token of its own in these vocabularies.
MARK = "|"


class WordTokens:
    """Token ids of texts, for vocabularies that drop white space and case: words are encoded once and then remembered."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """As ``encode``, for many words without white space: a mark stands between them, so that one call does many."""
        mark = np.frombuffer(self.encode([MARK])[0], "<u4")
        if len(mark) != 1 or any(MARK in w for w in words):
            return self.encode(words)
        out: list[bytes] = []
        for start in range(0, len(words), 2048):
            data, last = self.encode([f" {MARK} ".join(words[start : start + 2048])])[0], 0
            for at in (4 * np.flatnonzero(np.frombuffer(data, "<u4") == mark)).tolist():
                out.append(data[last:at])
                last = at + 4
            out.append(data[last:])
        return out

    def learn(self, words: set[str]) -> None:
        """Remember the tokens of new words.  A full stop or comma after a small letter is a token of its own."""
        ended = {w: w[:-1] for w in words if w[-1] in ".," and w[-2:-1].isalpha() and w[-2].islower()}
        stems = {*ended.values(), ".", ","}.union(words.difference(ended)).difference(self.known)
        marked = [w for w in stems if MARK in w]
        plain = list(stems.difference(marked))
        self.known.update(zip(marked, self.encode(marked), strict=True))
        self.known.update(zip(plain, self.encode_words(plain), strict=True))
        self.known.update((w, self.known[stem] + self.known[w[-1]]) for w, stem in ended.items())

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        # str.split takes the separators \\x1c to \\x1f for white space; the vocabulary's own pattern doesn't.
        plain = [not any(c in t for c in "\x1c\x1d\x1e\x1f") for t in texts]
        # The vocabulary is blind to case; capitals of ASCII texts are folded here, so that more words are known ones.
        words = [(t.lower() if t.isascii() else t).split() if p else [] for t, p in zip(texts, plain, strict=True)]
        if len(self.known) > REMEMBERED:
            self.known = {}
        if new := set().union(*words).difference(self.known):
            self.learn(new)
        known = self.known
        return [
            b"".join(map(known.__getitem__, own)) if p else self.encode([t])[0]
            for t, own, p in zip(texts, words, plain, strict=True)
        ]


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One for each worker process, so that its tasks share what they have learned."""
    return WordTokens(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_path: str, params: PackingParams) -> DataFrame:
    """Pieces of every whole text: ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end, step = np.array([params.end_token], "<u4").tobytes(), 4 * params.length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(vocabulary.value)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            out = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens(texts), strict=True):
                ids += end
                for at in range(0, len(ids), step):
                    piece = ids[at : at + step]
                    out.append((doc_id, at // 4, len(piece) // 4, crc32(piece), len(ids) // 4))
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


class Sequences:
    """Open sequences by room; finds the one of lowest cost that has room for a piece.

    A binary tree over the possible amounts of room holds, for each range of them, the lowest (cost, sequence).
    """

    NONE = (float("inf"), -1)

    def __init__(self, length: int, count: int):
        self.size = 1 << length.bit_length()
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(self.size)]
        self.best = [self.NONE] * (2 * self.size)
        self.length, self.count, self.used = length, count, 0
        self.heaps[length] = [(0.0, i) for i in range(count)]
        self._refresh(length)

    def _refresh(self, room: int) -> None:
        at = room + self.size
        self.best[at] = self.heaps[room][0] if self.heaps[room] else self.NONE
        while at > 1:
            at //= 2
            self.best[at] = min(self.best[2 * at], self.best[2 * at + 1])

    def put(self, tokens: int, cost: float) -> tuple[int, int]:
        """Place a piece; returns its sequence and its offset there.  Opens a sequence if none has room."""
        low, high, found, where = tokens + self.size, 2 * self.size, self.NONE, 0
        while low < high:
            if low & 1:
                if self.best[low] < found:
                    found, where = self.best[low], low
                low += 1
            if high & 1:
                high -= 1
                if self.best[high] < found:
                    found, where = self.best[high], high
            low, high = low // 2, high // 2
        if found is self.NONE:
            found, room = (0.0, self.count), self.length
            self.count += 1
        else:
            while where < self.size:
                where = 2 * where if self.best[2 * where] == found else 2 * where + 1
            room = where - self.size
            heappop(self.heaps[room])
            self._refresh(room)
        heappush(self.heaps[room - tokens], (found[0] + cost, found[1]))
        self._refresh(room - tokens)
        return found[1], self.length - room


def pack_lengths(lengths: list[int], params: PackingParams) -> list[tuple[int, int]]:
    """Sequence and offset of each piece, in the order given; pieces must not be longer than a sequence."""
    short = sum(n for n in lengths if n < params.length)
    opened = -(-short // params.length)
    sequences = Sequences(params.length, opened + int(params.spare * opened))
    placed = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        if n == params.length:
            placed[i] = (sequences.count, 0)
            sequences.count += 1
        else:
            placed[i] = sequences.put(n, params.token_cost * n + params.attention_cost * n * n)
    return placed


def pack_documents(docs: DataFrame, tokenizer_path: str, params: PackingParams = PackingParams()) -> DataFrame:
    """Pack every document; one row per piece.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``doc_tokens`` (with the end token), ``sequence_id`` and ``offset`` (place in the
    sequence, without gaps).  Null and empty texts are one piece, the end token alone.  Equal rows are packed each on
    their own.  Tasks pack shares of the pieces, drawn by a hash and of bounded size, with sequences of their own.
    """
    made = token_pieces(docs, tokenizer_path, params)
    # A number for each piece, since rows may lack an id or share it.
    pieces = store(made.withColumn("number", F.monotonically_increasing_id()), "pieces")
    tasks = max(1, -(-pieces.count() // params.pieces_per_task))
    share = F.pmod(F.xxhash64("number"), F.lit(tasks)).alias("share")

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        placed = pack_lengths(rows["length"].to_pylist(), params)
        first = key[0].as_py() << 32
        rows = rows.drop_columns("share").append_column("sequence_id", pa.array([first + s for s, _ in placed], pa.int64()))
        return rows.append_column("offset", pa.array([o for _, o in placed], pa.int64()))

    kinds = ", ".join(f"{c} bigint" for c in [*made.columns, "sequence_id", "offset"])
    return pieces.select(*made.columns, share).groupBy("share").applyInArrow(run, kinds)
