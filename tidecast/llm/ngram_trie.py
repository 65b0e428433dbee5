"""Language-model scores of texts from an n-gram trie in Elias-Fano code.

Texts are read in chunks, and each chunk counts its own n-grams first.  The counts of all chunks meet in parts, dealt by
the hash of the n-gram, where one level of the trie is built for each order: the contexts as an Elias-Fano sequence,
monotone pointers to where the successors of each context start, the successors as short fingerprints that only have to
differ within their context, and one byte for the joint probability of each n-gram.  A level is one flat buffer without
anything to parse, so it can be memory-mapped as it is.

To score, a chunk asks every part for its distinct n-grams and puts the answers together.  The texts that a model was
fitted with have sent theirs already, and are answered as soon as the level is built.  The probability of a word is
interpolated from order to order: ``p(w | context) = (P(context, w) + m p(w | shorter context)) / (P(context) + m)``.
The lowest order adds one to every count and keeps as much for unknown words, so probabilities sum to one at most.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidecast.llm.common import LARGE_ROWS, slices, store

# Tokens that a chunk gathers before it is written, and n-grams that a part holds on average.
CHUNK_TOKENS = 2**20
PART_TOKENS = 2**21
# Text is hashed in blocks of about this many bytes.
BLOCK_BYTES = 2**20

SPACES = re.compile(rb"[\x20\x09-\x0D]")
START, END, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03), np.uint64(0x2545F4914F6CDD1D)


def codebook() -> np.ndarray:
    """Counts that one byte can stand for: 0, the small ones exactly, larger ones in steps of an eighth."""
    values = [0, 1]
    while len(values) < 256:
        values.append(max(values[-1] + 1, values[-1] * 9 // 8))
    return np.array(values, np.float64)


CODES = codebook()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_keys() -> np.ndarray:
    """A random number for every byte; capitals A-Z share those of their small letters, white space has none."""
    keys = mixed(np.arange(1, 257, dtype=np.uint64) * STEP)
    keys[ord("A") : ord("Z") + 1] = keys[ord("a") : ord("z") + 1]
    keys[[0x20, *range(0x09, 0x0E)]] = 0
    return keys


BYTE_KEYS = byte_keys()


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of some bytes, and where it starts."""
    keys = BYTE_KEYS[np.frombuffer(data, np.uint8)]
    inside = keys != 0
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    keys = keys[starts[0] :]
    gaps = np.diff(np.r_[starts, len(data)])
    powers = np.cumprod(np.full(gaps.max(), STEP))
    place = np.arange(len(keys)) - np.repeat(starts - starts[0], gaps)
    return mixed(np.add.reduceat(keys * powers[place], starts - starts[0])), starts


def text_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of some texts one after the other, each text closed by ``END``, and their number for each text."""
    found, owners, block, held = [], [], [], 0

    def flush() -> None:
        hashes, starts = word_hashes(b" ".join(piece for _, piece in block))
        offsets = np.cumsum([0] + [len(piece) + 1 for _, piece in block[:-1]])
        found.append(hashes)
        owners.append(np.array([i for i, _ in block])[np.searchsorted(offsets, starts, "right") - 1])
        block.clear()

    for i, text in enumerate(texts):
        at = 0
        while at < len(text):
            cut = SPACES.search(text, at + BLOCK_BYTES)  # long texts are cut between words
            end = cut.start() if cut else len(text)
            block.append((i, text[at:end]))
            held, at = held + end - at, end
            if held >= BLOCK_BYTES:
                flush()
                held = 0
    if block:
        flush()
    sizes = np.bincount(np.concatenate(owners), minlength=len(texts)) + 1 if found else np.ones(len(texts), np.int64)
    tokens = np.full(sizes.sum(), END)
    ends = np.zeros(len(tokens), bool)
    ends[np.cumsum(sizes) - 1] = True
    tokens[~ends] = np.concatenate(found) if found else []
    return tokens, sizes


class EliasFano:
    """A sorted sequence of 64-bit numbers: low bits side by side, high bits in unary."""

    def __init__(self, low_bits: int, count: int, low: np.ndarray, high: np.ndarray):
        self.low_bits, self.count, self.low = low_bits, count, low
        bits = np.unpackbits(high)
        self.ones = np.flatnonzero(bits)[:count]
        # Bucket b holds the numbers whose high bits are b; a zero closes each of them.
        self.bucket_ends = np.flatnonzero(bits == 0) - np.arange(len(bits) - np.count_nonzero(bits))

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        """Header, low bits and high bits of a sorted sequence."""
        top = int(values[-1]) if len(values) else 0
        low_bits = min(56, max(0, (top // max(len(values), 1)).bit_length() - 1, top.bit_length() - 26))
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        high = np.zeros(len(values) + (top >> low_bits) + 1, np.uint8)
        high[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))] = 1
        return [np.array([low_bits, len(values)], np.int64), np.r_[low, np.zeros(8, np.uint8)], np.packbits(np.r_[high, np.zeros(-len(high) % 8, np.uint8)])]

    def low_part(self, index: np.ndarray) -> np.ndarray:
        bit = index * self.low_bits
        window = self.low[(bit >> 3)[:, None] + np.arange(8)].view("<u8").ravel()
        return window >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        high = (self.ones[index] - index).astype(np.uint64)
        return high << np.uint64(self.low_bits) | self.low_part(index)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each of the ``values`` in the sequence, or -1."""
        bucket = (values >> np.uint64(self.low_bits)).astype(np.int64)
        ends = np.r_[0, self.bucket_ends]
        inside = bucket < len(self.bucket_ends)
        bucket = np.where(inside, bucket, 0)
        first, last = ends[bucket], np.where(inside, ends[bucket + 1], 0)
        return search(lambda i: self[i], first, np.minimum(last, self.count), values)


def search(read, first: np.ndarray, last: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in its own sorted range ``first .. last - 1`` of a sequence, or -1; all bisect together."""
    low, high = first.copy(), np.maximum(last, first)
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) >> 1
        below = read(middle) < values[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    place = np.full(len(values), -1)
    there = np.flatnonzero(low < last)
    there = there[read(low[there]) == values[there]]
    place[there] = low[there]
    return place


class Level:
    """One level of the trie over a flat buffer: contexts, pointers, successors and the value of each n-gram."""

    def __init__(self, buffer):
        self.parts, at = [], 0
        data = np.frombuffer(buffer, np.uint8)
        while at < len(data):
            size = int(data[at : at + 8].view(np.int64)[0])
            self.parts.append(data[at + 8 : at + 8 + size])
            at += 8 + size + -size % 8
        header, pointer_header = (self.parts[i].view(np.int64) for i in (0, 3))
        self.contexts = EliasFano(int(header[0]), int(header[1]), *self.parts[1:3])
        self.pointers = EliasFano(int(pointer_header[0]), int(pointer_header[1]), *self.parts[4:6])
        self.successors = self.parts[6].view(np.uint32)
        self.values = self.parts[7].view(np.uint64 if self.parts[8][0] else np.uint8)

    @staticmethod
    def encode(contexts: np.ndarray, successors: np.ndarray, values: np.ndarray, exact: bool = False) -> bytes:
        """The level of n-grams that are sorted by context and successor; ``exact`` values have eight bytes, others one."""
        starts = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]][: len(contexts)])
        pointers = np.r_[starts, len(contexts)].astype(np.uint64)
        parts = [*EliasFano.encode(contexts[starts]), *EliasFano.encode(pointers), successors, values, np.array([exact])]
        raw = [part.tobytes() for part in parts]
        return b"".join(len(r).to_bytes(8, "little") + r + bytes(-len(r) % 8) for r in raw)

    def look_up(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Value of each n-gram, 0 if it is unknown: find the context, then search among its successors alone."""
        found = np.zeros(len(contexts), self.values.dtype)
        at = self.contexts.find(contexts)
        known = np.flatnonzero(at >= 0)
        first, last = (self.pointers[at[known] + i].astype(np.int64) for i in (0, 1))
        place = search(lambda i: self.successors[i], first, last, successors[known])
        found[known[place >= 0]] = self.values[place[place >= 0]]
        return found


@dataclass(frozen=True)
class Chunk:
    """Some whole texts: the hashes of their distinct words, and their tokens as places among these."""

    words: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray
    learn: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Chunk:
        numbers = {c: row[c].values.to_numpy(zero_copy_only=False) for c in ("tokens", "sizes", "learn")}
        return cls(np.frombuffer(row["words"].as_py(), np.uint64), **numbers)

    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def before(self, values: np.ndarray, at_start) -> np.ndarray:
        """What stands one token earlier in the same text."""
        shifted = np.roll(values, 1)
        shifted[self.starts()] = at_start
        return shifted

    def grams(self, order: int, parts: int) -> Iterator[Grams]:
        """The distinct n-grams of each order from 1, sorted by the part that they belong to."""
        word = self.words[self.tokens]
        yield Grams(self.words, np.zeros(len(self.words), np.uint32), self.tokens, self, parts)
        gram = word
        for _ in range(order - 1):
            context = self.before(gram, START)
            gram = mixed(context * STEP + word)
            contexts, which = np.unique(context, return_inverse=True)
            pairs, which = np.unique(which.astype(np.uint64) << np.uint64(32) | word >> np.uint64(32), return_inverse=True)
            yield Grams(contexts[pairs >> np.uint64(32)], (pairs & np.uint64(2**32 - 1)).astype(np.uint32), which, self, parts)


class Grams:
    """Distinct n-grams of one order in a chunk, in the order in which parts are asked for them."""

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, which: np.ndarray, chunk: Chunk, parts: int):
        # With many parts the successors of a context spread over some of them, so that no context fills one alone.
        spread = successors % np.uint32(1 + parts // 64)
        part = ((contexts + spread) % np.uint64(parts)).astype(np.int64)
        self.order = np.argsort(part, kind="stable")
        self.contexts, self.successors, self.which, self.chunk = contexts[self.order], successors[self.order], which, chunk
        self.parts, self.starts = np.unique(part[self.order], return_index=True)

    def counts(self) -> np.ndarray:
        """How often each of them occurs in the texts to learn from."""
        learn = np.repeat(self.chunk.learn, self.chunk.sizes)
        return np.bincount(self.which[learn], minlength=len(self.order))[self.order].astype(np.uint32)

    def rows(self) -> Iterator[dict]:
        """One row for each part: contexts once, the number of their successors, the successors and their counts."""
        counts = self.counts()
        for part, start, end in zip(self.parts, self.starts, np.r_[self.starts[1:], len(self.order)], strict=True):
            contexts = self.contexts[start:end]
            first = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]])
            yield {
                "part": int(part), "contexts": contexts[first].tobytes(), "widths": narrow(np.diff(np.r_[first, len(contexts)])),
                "successors": self.successors[start:end].tobytes(), "counts": narrow(counts[start:end]),
            }

    def per_token(self, answers: dict[int, bytes], kind) -> np.ndarray:
        """The answers of all parts, as the value of the n-gram that ends at each token."""
        values = np.concatenate([np.frombuffer(answers[int(p)], kind) for p in self.parts])
        placed = np.empty_like(values)
        placed[self.order] = values
        return placed[self.which]


GRAM_ROWS = "n int, part int, chunk bigint, contexts binary, widths binary, successors binary, counts binary"
GRAM_SCHEMA = pa.schema(
    [("n", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), *[(c, pa.binary()) for c in ("contexts", "widths", "successors", "counts")]]
)


def narrow(numbers: np.ndarray) -> bytes:
    """Numbers from 0, in as few bytes each as the largest of them needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def widen(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64)


def read_grams(table: pa.Table, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, successor and count of each n-gram in a row."""
    contexts, widths, successors, counts = (table[c][row].as_py() for c in ("contexts", "widths", "successors", "counts"))
    contexts, successors = np.frombuffer(contexts, np.uint64), np.frombuffer(successors, np.uint32)
    return np.repeat(contexts, widen(widths, len(contexts))), successors, widen(counts, len(successors))


def read_chunks(docs: DataFrame, learn: Column) -> DataFrame:
    """Whole texts as token numbers, stored in chunks; ``learn`` marks the texts that a model may learn from.

    A null text counts as empty; an empty text has one token, its end.
    """
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"chunk bigint, doc_id array<{kind}>, learn array<boolean>, sizes array<bigint>, words binary, tokens array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, learns, tokens, sizes = [], [], [], []

        def chunk() -> pa.RecordBatch:
            words, places = np.unique(np.concatenate(tokens), return_inverse=True)
            lists = [pa.array(ids, id_type), pa.array(learns, pa.bool_()), pa.array(np.concatenate(sizes)), pa.array(places.astype(np.int32))]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
            columns = [pa.array([number], pa.int64()), *lists[:3], pa.array([words.tobytes()], pa.binary()), lists[3]]
            return pa.RecordBatch.from_arrays(columns, names=["chunk", "doc_id", "learn", "sizes", "words", "tokens"])

        for batch in slices(batches):
            found = text_tokens([(t or "").encode() for t in batch.column("text").to_pylist()])
            tokens.append(found[0])
            sizes.append(found[1])
            ids += batch.column("doc_id").to_pylist()
            learns += batch.column("learn").to_pylist()
            if sum(map(len, tokens)) >= CHUNK_TOKENS:
                yield chunk()
                number += 1
                ids, learns, tokens, sizes = [], [], [], []
        if ids:
            yield chunk()

    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    return store(rows.mapInArrow(run, schema), "text-chunks", LARGE_ROWS)


def gram_rows(chunks: DataFrame, order: int, parts: int) -> DataFrame:
    """The distinct n-grams of every chunk, a row for each part, with their counts in the texts to learn from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = Chunk.read({c: batch.column(c)[i] for c in batch.schema.names})
                for n, grams in enumerate(chunk.grams(order, parts), 1):
                    own = {"n": n, "chunk": batch.column("chunk")[i].as_py()}
                    yield pa.RecordBatch.from_pylist([own | row for row in grams.rows()], GRAM_SCHEMA)

    return chunks.select("chunk", "learn", "sizes", "words", "tokens").mapInArrow(run, GRAM_ROWS)


@dataclass(frozen=True)
class LanguageModel:
    """The stored levels of a trie, what they were learned from, and their answers to the chunks that taught them."""

    levels: DataFrame
    order: int
    parts: int
    tokens: int
    vocabulary: int
    texts: int
    chunks: DataFrame
    answers: DataFrame


def answer_rows(asked: pa.Table, level: Level) -> pa.Table:
    """The values of the n-grams that each chunk asks for."""
    found = [level.look_up(*read_grams(asked, i)[:2]).tobytes() for i in range(len(asked))]
    return pa.table([asked["n"], asked["part"], asked["chunk"], pa.array(found, pa.binary())], names=["n", "part", "chunk", "data"])


def build_level(table: pa.Table) -> tuple[bytes, int, int]:
    """The level of one part, with the number of its n-grams and the sum of their counts."""
    contexts, successors, counts = map(np.concatenate, zip(*(read_grams(table, i) for i in range(len(table))), strict=True))
    learned = np.flatnonzero(counts)
    learned = learned[np.lexsort((successors[learned], contexts[learned]))]
    contexts, successors, counts = contexts[learned], successors[learned], counts[learned]
    new = (contexts[1:] != contexts[:-1]) | (successors[1:] != successors[:-1])
    first = np.flatnonzero(np.r_[True, new][: len(contexts)])
    sums = np.add.reduceat(counts, first) if len(first) else counts
    exact = table["n"][0].as_py() == 1
    values = sums.astype(np.uint64) if exact else (np.searchsorted(CODES, sums, "right") - 1).astype(np.uint8)
    return Level.encode(contexts[first], successors[first], values, exact), len(first), int(sums.sum())


def fit_language_model(chunks: DataFrame, order: int = 2) -> LanguageModel:
    """Count the n-grams of the texts marked ``learn`` and store the levels of their trie, ``parts`` for each order."""
    total = chunks.select(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n")).agg(F.sum("n")).head()[0] or 0
    parts = 1 + total // PART_TOKENS

    def build(table: pa.Table) -> pa.Table:
        level, distinct, count = build_level(table)
        own = pa.table([table["n"][:1], table["part"][:1], pa.array([level], pa.binary()), pa.array([distinct]), pa.array([count])],
                       names=["n", "part", "data", "distinct", "total"])
        both = pa.concat_tables([own, answer_rows(table, Level(level))], promote_options="default")
        return both.select(["n", "part", "chunk", "data", "distinct", "total"])

    schema = "n int, part int, chunk bigint, data binary, distinct bigint, total bigint"
    built = store(gram_rows(chunks, order, parts).groupBy("n", "part").applyInArrow(build, schema), "ngram-trie", LARGE_ROWS)
    levels, answers = built.where("chunk IS NULL"), built.where("chunk IS NOT NULL").select("n", "part", "chunk", "data")
    words = levels.where("n = 1").agg(F.sum("total"), F.sum("distinct")).head()
    learned = chunks.select(F.size(F.filter("learn", lambda x: x)).alias("n")).agg(F.sum("n")).head()[0]
    return LanguageModel(levels, order, parts, words[0] or 0, words[1] or 0, learned or 0, chunks, answers)


def look_up(chunks: DataFrame, model: LanguageModel) -> DataFrame:
    """The answers of a model to the n-grams of other texts."""
    def answer(asked: pa.Table, levels: pa.Table) -> pa.Table:
        nothing = Level.encode(np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint8), asked["n"][0].as_py() == 1) if len(asked) else b""
        return answer_rows(asked, Level(levels["data"][0].as_py() if len(levels) else nothing))

    asked = gram_rows(chunks, model.order, model.parts).groupBy("n", "part")
    return asked.cogroup(model.levels.groupBy("n", "part")).applyInArrow(answer, "n int, part int, chunk bigint, data binary")


def score_chunks(chunks: DataFrame, model: LanguageModel, prior: float = 200.0) -> DataFrame:
    """Score every text: ``doc_id, learned, n_tokens, n_known, base_score, score``, one row per text.

    ``base_score`` is the log10 probability by single words with one added to each count, ``score`` that of the model;
    ``prior`` is the weight of the shorter context, as a count.
    """
    order, parts, tokens, vocabulary, texts = model.order, model.parts, model.tokens, model.vocabulary, model.texts
    answers = model.answers if chunks is model.chunks else look_up(chunks, model)

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk.read({c: own[c][0] for c in own.column_names})
        by_order = {n: {} for n in range(1, order + 1)}
        for n, part, found in zip(*(answers[c].to_pylist() for c in ("n", "part", "data")), strict=True):
            by_order[n][part] = found
        scale = max(tokens, 1)
        for n, grams in enumerate(chunk.grams(order, parts), 1):
            if n == 1:
                counts = grams.per_token(by_order[1], np.uint64).astype(np.float64)
                base = chance = (counts + 1) / (tokens + vocabulary + 1)
                joint = counts / scale
            else:
                context = chunk.before(joint, texts / scale)
                joint = CODES[grams.per_token(by_order[n], np.uint8)] / scale
                chance = (joint + prior / scale * chance) / (context + prior / scale)
        starts = chunk.starts()
        sums = [np.add.reduceat(v, starts) for v in (counts > 0, np.log10(base), np.log10(chance))]
        return pa.table(
            [own["doc_id"][0].values, own["learn"][0].values, pa.array(chunk.sizes), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
            names=["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"],
        )

    kind = chunks.schema["doc_id"].dataType.elementType.simpleString()
    schema = f"doc_id {kind}, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)
