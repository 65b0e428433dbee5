"""Token counts under a byte-level BPE vocabulary, without building the tokens of each text one by one.

A text is split into pre-tokens; the distinct ones of a batch are held as one ragged array of symbols.  In every round
each pre-token merges all places of its lowest-ranked pair at once, so one vectorised pass advances all of them
together.  Merging stops when no pair is in the merge table, and the surviving symbols are counted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidecast.llm.common import slices

# The split pattern of this family of byte-level vocabularies.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Counts of so many distinct pre-tokens are remembered by a worker before it starts afresh.
REMEMBERED = 400_000

NO_RANK = np.int64(2**40)


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each of the 256 bytes."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class MergeTable:
    """Ranks and results of the pair merges of one vocabulary, as sorted arrays."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self.first = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.width = np.int64(max(vocab.values()) + 1)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * int(self.width) + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of symbols that each non-empty byte string keeps once no pair can merge."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), counts)
        while len(symbols) > 1:
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = np.where(owner[:-1] == owner[1:], self.pair_ranks(symbols[:-1], symbols[1:]), NO_RANK)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(owner)]))
            merge = (rank == lowest) & (rank < NO_RANK)
            # In a run such as "aaaa" neighbouring places overlap: every second one merges, from the left.
            place = np.flatnonzero(merge)
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(place) > 1], np.arange(len(place)), 0))
            place = place[(np.arange(len(place)) - run) % 2 == 0]
            symbols[place] = self.merged[rank[place]]
            np.subtract.at(counts, owner[place], 1)
            keep = lowest < NO_RANK  # finished pre-tokens leave the arrays
            keep[place + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts


class TokenCounter:
    """Counts the tokens of whole texts and remembers frequent pre-tokens."""

    def __init__(self, tokenizer_json: str):
        self.table = MergeTable(tokenizer_json)
        self.split = regex.compile(PRE_TOKENS).findall
        marks = "|".join(regex.escape(s) for s in sorted(self.table.specials, key=len, reverse=True))
        self.specials = regex.compile(marks) if marks else None
        self.known: dict[str, int] = {}

    def pre_tokens(self, text: str) -> tuple[list[str], int]:
        """Pre-tokens of a text, and the number of special strings in it, each of which is one token."""
        if self.specials is None or not self.specials.search(text):
            return self.split(text), 0
        parts = self.specials.split(text)
        return [p for part in parts for p in self.split(part)], len(parts) - 1

    def __call__(self, texts: list[str]) -> list[int]:
        split = [self.pre_tokens(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list({p for parts, _ in split for p in parts if p not in self.known})
        if new:
            self.known.update(zip(new, self.table.count([p.encode() for p in new]).tolist(), strict=True))
        return [sum(map(self.known.__getitem__, parts)) + special for parts, special in split]


@lru_cache(maxsize=1)
def token_counter(tokenizer_json: str) -> TokenCounter:
    """One for each worker process, so that its tasks share the counts that they remember."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, one row per input row.

    ``tokenizer_path`` names a byte-level BPE file that the driver can read; its content goes to the executors.  A
    null text counts as empty and has no tokens.  Rows with equal or null ids are counted on their own; other columns
    are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary.value)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counter(texts), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
