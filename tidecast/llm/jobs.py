"""Jobs of ``(spark, folder)`` that apply the training-data operators to the tables of a folder.

``tokenizers`` is the folder of the vocabulary files; it defaults to the one that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import (
    compression_quality,
    lexicon_fingerprints,
    merkle_manifest,
    near_duplicates,
    ngram_trie,
    packing,
    page_text,
    piece_lattice,
    pivot_index,
    repeated_passages,
    token_alignment,
    token_counts,
    toxicity,
)
from tidecast.llm.common import read_table


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def fold(count: int) -> F.Column:
    """The fold of a document from 0 to ``count - 1``, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by a classifier that learns from two of three folds.

    ``held_out`` marks the documents of the third fold; ``predicted`` is 1 from a score of 0.7.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(fold(3) != 1))
    scored = docs.select("doc_id", toxicity.toxicity_of(F.col("text"), model).alias("found"))
    predicted = (F.col("found.score") >= model.params.cut).cast("int").alias("predicted")
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "found.score", predicted, "found.language")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a classifier that learns from four of five folds.

    ``held_out`` marks the documents of the fifth fold; ``predicted`` is 1 from a score of 0.3.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = compression_quality.fit_quality(docs, labels.where(fold(5) != 0))
    scored = docs.select("doc_id", compression_quality.quality_of(F.col("text"), model).alias("score"))
    predicted = (F.col("score") >= compression_quality.KEEP_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", predicted)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document: at least 80 % of the two-word shingles in common."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates.group_near_duplicates(docs, near_duplicates.NearDuplicateParams(words=2))


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to its text."""
    return piece_lattice.encode_documents(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed into training sequences of 4096 tokens, one row per piece."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses and keeps when strings of 100 bytes that occurred before are removed."""
    return repeated_passages.measure_repeats(read_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-duplicates of every vector, and its group."""
    return pivot_index.group_near_vectors(read_table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    docs = read_table(spark, folder, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    texts = page_text.extract_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, with their likeness and that to the next document."""
    return lexicon_fingerprints.fingerprint_edits(read_table(spark, folder, "documents"))


def manifest_proofs(spark: SparkSession, folder: str, levels: int = merkle_manifest.BLOCK_LEVELS) -> DataFrame:
    """Merkle manifest of all documents by language, and a proof for each of them.

    One document in seven is shown again with a changed ``n_chars``: its proof must fail, and all others must hold.
    """
    docs = read_table(spark, folder, "documents")
    record = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = [F.col(c).cast("bigint") + 1 if c == "n_chars" else F.col(c) for c in record]
    shown = F.when((fold(7) == 0) & F.col("n_chars").isNotNull(), merkle_manifest.record_digest(changed))
    leaf = merkle_manifest.record_digest([F.col(c) for c in record])
    records = docs.select(F.col("lang").alias("tree"), "doc_id", leaf.alias("leaf"), shown.alias("shown"))
    return merkle_manifest.verify_records(records, levels)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a language model that learns from six of seven folds.

    ``held_out`` marks the documents of the seventh fold, ``train_tokens`` is the size of what the model learned from.
    """
    chunks = ngram_trie.read_chunks(read_table(spark, folder, "documents"), fold(7) != 2)
    model = ngram_trie.fit_language_model(chunks)
    scored = ngram_trie.score_chunks(chunks, model)
    return scored.select(
        "doc_id", F.coalesce(fold(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
    )


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary overlap in every document."""
    files = (tokenizer_file(name, tokenizers) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(read_table(spark, folder, "documents"), *files)
