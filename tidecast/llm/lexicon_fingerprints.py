"""Document fingerprints from randomised lexicons.

The lexicon holds the terms whose inverse document frequency lies in a chosen band: neither function words, which all
texts share, nor terms of single texts.  Several random sub-lexicons are drawn from it.  For each of them a document
keeps its distinct terms that belong to the sub-lexicon, sorts them and hashes the list.  Documents agree in a hash only
if they keep the same terms there, so the share of equal hashes says how alike two documents are.

A sub-lexicon that keeps a hundred terms of a long document would change with any edit.  Every sub-lexicon is therefore
halved again and again, and a document uses the thinnest half that still holds at least one of its terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import slices


@dataclass(frozen=True)
class LexiconParams:
    """Size and band of the lexicon and number of sub-lexicons.

    Terms are hashed into ``2 ** term_bits`` lexicon entries, which bounds the table of document frequencies whatever
    the corpus.  The band keeps entries in at least ``min_documents`` documents and at most ``max_share`` of all.
    """

    term_bits: int = 22
    min_documents: int = 2
    max_share: float = 0.02
    lexicons: int = 64
    seed: int = 20


def entries(text: str, bits: int) -> np.ndarray:
    """Sorted distinct lexicon entries of the lower-cased words of a text."""
    words = set(text.lower().encode().split())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(hashes >> np.uint64(64 - bits)).astype(np.int64)


def document_frequencies(docs: DataFrame, params: LexiconParams = LexiconParams()) -> tuple[np.ndarray, int]:
    """Number of documents that hold each lexicon entry, over all documents, and the number of documents with text.

    Tasks add up their own documents first, so what is shuffled is one row per entry and task.  The driver gets one
    number per lexicon entry: 2 ** term_bits at most.
    """
    size, bits = 2**params.term_bits, params.term_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(size + 1, np.int64), 0
        for batch in slices(batches):
            found = [entries(t, bits) for t in batch.column("text").to_pylist() if t]
            if found:
                counts[:size] += np.bincount(np.concatenate(found), minlength=size)
                texts += len(found)
        counts[size] = texts
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["entry", "n"])

    # The count of texts travels as the entry after the last.
    found = docs.select("text").mapInArrow(run, "entry bigint, n bigint").groupBy("entry").agg(F.sum("n").alias("n"))
    kept = found.where((F.col("n") >= params.min_documents) | (F.col("entry") == size)).toArrow()
    frequencies = np.zeros(size + 1, np.int64)
    frequencies[kept["entry"].to_numpy()] = kept["n"].to_numpy()
    return frequencies[:size], int(frequencies[size])


def idf_band(frequencies: np.ndarray, documents: int, params: LexiconParams) -> np.ndarray:
    """Packed bits that tell which lexicon entries lie in the band of inverse document frequency."""
    most = max(params.max_share * documents, params.min_documents)
    return np.packbits((frequencies >= params.min_documents) & (frequencies <= most))


class Fingerprinter:
    """Makes and compares fingerprints; ``band`` are the packed bits of the lexicon."""

    def __init__(self, band: np.ndarray, params: LexiconParams):
        self.params, self.band = params, np.unpackbits(band).astype(bool)
        rng = np.random.default_rng(params.seed)
        self.odd = rng.integers(1, 2**63, params.lexicons, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, text: str) -> np.ndarray:
        """One 32-bit hash for each sub-lexicon.

        Texts without terms in the band use all their terms; texts without any word hash the text itself.
        """
        terms = entries(text, self.params.term_bits)
        banded = terms[self.band[terms]]
        terms = (banded if len(banded) else terms).astype(np.uint64) + np.uint64(1)
        if not len(terms):
            return np.full(self.params.lexicons, xxhash.xxh32_intdigest(text.encode()), np.uint32)
        # Each sub-lexicon sees the terms in its own random order of 32-bit numbers; its n-th half holds those with n
        # leading zeros.  The terms of the thinnest non-empty half lie within the highest bit of the smallest number.
        mixed = (terms * np.uint64(0x9E3779B97F4A7C15)) ^ (terms << np.uint64(29))
        place = ((mixed ^ (mixed >> np.uint64(31)))[:, None] * self.odd) >> np.uint64(32)
        least = place.min(0)
        half = np.exp2(np.floor(np.log2(np.maximum(least, 1).astype(np.float64))) + 1).astype(np.uint64)
        kept = place < half
        # The sorted list of kept terms is hashed as a sum of mixed numbers, which no order can change.
        signs = (place * np.uint64(0xD6E8FEB86659FD93)) ^ (place >> np.uint64(15))
        return ((np.where(kept, signs, np.uint64(0)).sum(0, dtype=np.uint64) * self.odd) >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of sub-lexicons in which two fingerprints agree."""
    return float((a == b).mean())


def as_text(fingerprint: np.ndarray) -> str:
    """Eight hexadecimal digits for each sub-lexicon."""
    return fingerprint.astype(">u4").tobytes().hex()


def with_next(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """``doc_id`` and ``text`` dealt out by ranges of ``doc_id``, each range followed by the first row of the next one.

    Columns: ``part`` (the range), ``borrowed`` (true for the row that only serves as the successor of the range's
    last), ``doc_id``, ``text``.  The first document follows the last one.  Each range lies in one partition, sorted.
    Rows without an id have no place in the order and are left out; rows with equal ids are ordered by their text.
    """
    docs = docs.where("doc_id IS NOT NULL")
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / partitions for i in range(1, partitions)] or [0.5]
    cuts = docs.select(F.percentile_approx("doc_id", shares, 10_000)).head()[0]
    # Ranges are looked up by binary search; as doubles, ids keep their order.
    edges = [float("-inf"), *sorted({float(c) for c in cuts or [0]}), float("inf")]
    ranges = Bucketizer(splits=edges, inputCol="_id", outputCol="part")
    dealt = ranges.transform(docs.select(F.col("doc_id").cast("double").alias("_id"), "doc_id", "text")).drop("_id")
    # One row per range: its first document, which is also handed to the range before.
    firsts = dealt.groupBy("part").agg(F.min("doc_id").alias("first")).orderBy("part").collect()
    if not firsts:
        return dealt.select("part", F.lit(False).alias("borrowed"), "doc_id", "text")
    before = {row["first"]: firsts[i - 1]["part"] for i, row in enumerate(firsts)}
    follows = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    heads = dealt.where(F.col("doc_id").isin(list(before))).select(
        follows[F.col("doc_id")].alias("part"), F.lit(True).alias("borrowed"), "doc_id", "text"
    )
    rows = dealt.select("part", F.lit(False).alias("borrowed"), "doc_id", "text").unionByName(heads)
    return rows.repartition(partitions, "part").sortWithinPartitions("part", "borrowed", "doc_id", "text")


def fingerprint_edits(docs: DataFrame, params: LexiconParams = LexiconParams()) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edited version replaces the last quarter of the text by the beginning of the next document in order of
    ``doc_id``.  One row per document: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited and to the next document).  A null
    text counts as empty.  Equal texts have equal fingerprints.
    """
    band = docs.sparkSession.sparkContext.broadcast(idf_band(*document_frequencies(docs, params), params))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = Fingerprinter(band.value, params)
        held = None  # the last document, which waits for its successor
        for batch in slices(batches):
            out = []
            for part, borrowed, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                text = text or ""
                own = make(text)
                if held and held[0] == part:
                    _, last_id, last, mark = held
                    n = len(last) // 4
                    edited = last[: len(last) - n] + text[:n]
                    new = make(edited)
                    digest = sha256(edited.encode()).hexdigest()
                    out.append((last_id, len(last), digest, as_text(mark), as_text(new), likeness(mark, new), likeness(mark, own)))
                held = None if borrowed else (part, doc_id, text, own)
            columns = list(zip(*out, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return with_next(docs).mapInArrow(
        run,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )
