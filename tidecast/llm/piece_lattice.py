"""SentencePiece encoding and decoding as relational steps.

The distinct words of the corpus are exploded into their substrings of bounded length, and an equi-join with the table of
pieces leaves the edges of each word's lattice.  The edges of a word are grouped and folded with a higher-order
aggregate into its segmentation.  Documents then look up their words.

The fold suits vocabularies of the BPE kind, whose encoding isn't the path of the highest score but the result of
merging by rank.  In these vocabularies every piece is complete by the time of its own rank, so one pass over the edges
in order of rank merges exactly what the repeated search for the best merge would.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import store

SPACE = "▁"
# Words with the blanks before them; no piece reaches beyond one of these units.
UNITS = f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"


@dataclass
class Pieces:
    """The pieces of a vocabulary file: text, number and rank of each, and the bytes that every number stands for."""

    rows: list[tuple[str, int, float]] = field(default_factory=list)
    bytes_of: list[bytes] = field(default_factory=list)
    first_byte: int = 0

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file.  Raises ``ValueError`` for vocabularies that the fold can't encode."""
        model, out = sentencepiece.SentencePieceProcessor(model_file=path), cls()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                out.first_byte = out.first_byte or i
                out.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                out.bytes_of.append(b"")
            else:
                out.rows.append((piece, i, -model.get_score(i)))
                out.bytes_of.append(piece.replace(SPACE, " ").encode())
        ranks = {piece: rank for piece, _, rank in out.rows}
        if not out.first_byte or not all(_complete_in_time(p, ranks) and re.fullmatch(UNITS, p) for p in ranks):
            raise ValueError("only BPE vocabularies with byte pieces and without pieces across words can be encoded")
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


def _complete_in_time(piece: str, ranks: dict[str, float]) -> bool:
    """Whether merging by rank makes the piece out of its characters, with no merge of a later rank than its own."""
    parts = list(piece)
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank > ranks[piece]:
            return False
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return True


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``word`` and ``ids`` of every distinct, non-empty word."""
    spark, longest = words.sparkSession, max(len(p) for p, _, _ in pieces.rows)
    table = spark.createDataFrame(pa.table({
        "piece": [r[0] for r in pieces.rows],
        "id": pa.array([r[1] for r in pieces.rows], pa.int32()),
        "rank": [r[2] for r in pieces.rows],
    }))
    starts = words.select("word", F.explode(F.sequence(F.lit(0), F.char_length("word") - 1)).alias("start"))
    most = F.least(F.lit(longest), F.char_length("word") - F.col("start"))
    substrings = starts.select("word", "start", F.explode(F.sequence(F.lit(1), most)).alias("size"))
    substrings = substrings.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("size")))
    # The vocabulary has a fixed size.  Single characters without a piece stay, to be spelled in bytes.
    edges = substrings.join(F.broadcast(table), "piece", "left").where("id IS NOT NULL OR size = 1")
    lattice = edges.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("rank", "size", "start", "id"))).alias("edges"))
    # The state is a string with a 1 at every boundary.  An edge over exactly two present parts removes the one inside.
    # At the end the edges between neighbouring boundaries are the word's pieces.
    return lattice.selectExpr("word", f"""
        aggregate(filter(edges, e -> e.size > 1), repeat('1', char_length(word) + 1),
            (cuts, e) -> CASE WHEN substring(cuts, e.start + 1, e.size + 1) RLIKE '^10*10*1$'
                THEN overlay(cuts PLACING repeat('0', e.size - 1) FROM e.start + 2) ELSE cuts END,
            cuts -> flatten(transform(
                array_sort(transform(
                    filter(edges, e -> substring(cuts, e.start + 1, e.size + 1) = concat('1', repeat('0', e.size - 1), '1')),
                    e -> struct(e.start AS start, e.id AS id))),
                e -> CASE WHEN e.id IS NOT NULL THEN array(e.id) ELSE transform(
                    sequence(1, octet_length(substring(word, e.start + 1, 1))),
                    i -> cast(conv(hex(substring(encode(substring(word, e.start + 1, 1), 'UTF-8'), i, 1)), 16, 10) AS INT)
                         + {pieces.first_byte}) END))) AS ids""")


def encode_documents(docs: DataFrame, model_path: str, block_bytes: int = 2**24) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``restored`` (the ids decode to the text) of every whole text.

    Ids are those of the sentencepiece library without begin and end marks.  Null and empty texts have no ids.  The
    documents are dealt to blocks of about ``block_bytes``, and each block gets the encoding of its own words only, so
    no task needs the whole dictionary.  Repeated rows are encoded each on their own.
    """
    pieces = Pieces.load(model_path)
    size = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(1 + size // block_bytes)).alias("block")
    marked = F.when(F.col("text") != "", F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)))
    words = docs.select(block, F.explode(F.regexp_extract_all(marked, F.lit(UNITS), F.lit(0))).alias("word")).distinct()
    words = store(words, "words")
    coded = store(encode_words(words.select("word").distinct(), pieces), "coded-words")
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        ids = [np.asarray(i, np.int32).tobytes() for i in known["ids"].to_pylist()]
        code, units = dict(zip(known["word"].to_pylist(), ids, strict=True)), re.compile(UNITS).findall
        found, restored = [], []
        for text in texts["text"].to_pylist():
            own = units(SPACE + text.replace(" ", SPACE)) if text else []
            found.append(np.frombuffer(b"".join(map(code.__getitem__, own)), np.int32))
            restored.append(shared.value.decode(found[-1].tolist()) == (text or "").replace(SPACE, " "))
        lengths = pa.array([len(f) for f in found], pa.int32())
        flat = pa.array(np.concatenate(found) if found else [], pa.int32())
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths.to_numpy())], pa.int32()), flat)
        return pa.table({"doc_id": texts["doc_id"], "ids": lists, "n_tokens": lengths, "restored": restored})

    kind = docs.schema["doc_id"].dataType.simpleString()
    dictionary = words.join(coded, "word").select("block", "word", "ids")
    dealt = docs.select(block, "doc_id", "text").groupBy("block").cogroup(dictionary.groupBy("block"))
    return dealt.applyInArrow(run, f"doc_id {kind}, ids array<int>, n_tokens int, restored boolean")
