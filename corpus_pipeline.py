"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns documents with the same columns; the last returns
the packed pieces.  ``run`` writes every stage's result to the shared folder and reads it again.

Rows may lack an id or share it with another row.  The stages that compare documents with each other number such rows,
so that every row takes part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import compression_quality, near_duplicates, packing, repeated_passages, toxicity
from tidecast.llm.common import join_by_shuffle, read_table, store
from tidecast.llm.jobs import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier calls bad."""
    model = compression_quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(compression_quality.quality_of(F.col("text"), model) >= compression_quality.KEEP_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the convolutional classifier calls toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_of(F.col("text"), model)["score"] < model.params.cut)


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in ``doc_id``; the ids move to ``_given_id``.

    Numbers keep the order of the ids, rows without one come last, and rows of one id stay in the order of the table.
    Ids that are neither null nor repeated serve as numbers themselves, which spares sorting the texts.
    """
    given = docs.withColumn("_given_id", F.col("doc_id"))
    if docs.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_n")).where("_n > 1 OR _id IS NULL").isEmpty():
        return given
    # The place in the table is part of the sort key, so that many rows of one id, or without any, are dealt over all tasks.
    placed = given.withColumn("_place", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "_place")
    return store(placed.drop("_place").withColumn("doc_id", F.monotonically_increasing_id()), "numbered")


def with_given_ids(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of numbered rows, with their ids in place of the numbers."""
    return rows.withColumn("doc_id", F.col("_given_id")).select(columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates: 80 % of the five-word shingles in common."""
    rows = number_rows(docs)
    kept = near_duplicates.group_near_duplicates(rows).where("kept").select("doc_id")
    return with_given_ids(join_by_shuffle(rows, kept, "doc_id", "left_semi"), docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 100 bytes and more that an earlier document or passage holds already."""
    cut = repeated_passages.remove_repeats(number_rows(docs)).withColumn("n_chars", F.char_length("text").cast("bigint"))
    return with_given_ids(cut, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", one_of_each_group),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
