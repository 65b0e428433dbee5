"""Helpers shared by the training-data operators: table access, stored stages and labelled samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.session import fresh_work_path

# Rows that Python handles at a time inside an Arrow batch, so that very long texts don't pile up.
SLICE_ROWS = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, stored as a file or as a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Parquet settings for tables whose rows hold megabytes.  By default a writer gathers 100 rows before it looks at their
# size, and a reader unpacks up to 4096 rows of a row group at once.
LARGE_ROWS = {"parquet.block.size": 2**24, "parquet.page.size.row.check.min": 1}


def store(df: DataFrame, name: str, options: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    The written table cuts the lineage: later steps neither recompute it nor depend on the executors that made it.
    ``options`` are settings of the Parquet writer.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_by_shuffle(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the input by sorting and merging them.

    Spark judges a stored table by its compressed files and doesn't count the rows that ``explode`` adds, so by itself it
    may send a table of many times its broadcast limit through the driver.
    """
    return left.join(right.hint("merge"), on, how)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches, a bounded number at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple[str, int]]:
    """Up to ``per_class`` labelled texts of each class, chosen by a hash of their id.

    The ids are picked from the label table first, so the texts are found in one scan with a broadcast of at most
    ``2 * per_class`` ids.  Rows without an id, a text or a 0/1 label are no examples; repeated ids count once.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
    known = known.where("_id IS NOT NULL AND _label IN (0, 1)").groupBy("_id").agg(F.min("_label").alias("_label"))
    order = F.xxhash64("_id"), F.col("_id")
    picked = [known.where(F.col("_label") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    ids = F.broadcast(picked[0].unionByName(picked[1]))
    texts = docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text")).where("_text IS NOT NULL")
    rows = texts.join(ids, "_id").dropDuplicates(["_id"]).collect()
    return [(r["_text"], r["_label"]) for r in sorted(rows, key=lambda r: r["_id"])]


# Bits of the map by which rows without a partner are dropped before a shuffle.
MAP_BITS = 2**26


def id_bucket(column: str) -> F.Column:
    """Place of an id in the bit map."""
    return F.pmod(F.xxhash64(column), F.lit(MAP_BITS))


def bit_map(buckets: DataFrame) -> Broadcast:
    """Bit map of fixed size (8 MB), whatever the number of rows, that marks the buckets in the column ``b``.

    Dropping the rows in unmarked buckets before a join spares the shuffle of most rows that the join would drop; the
    join itself still decides.
    """
    marks = buckets.groupBy(F.shiftright("b", 5).alias("word"))
    words = marks.agg(F.bit_or(F.expr("shiftleft(1L, cast(b & 31 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(MAP_BITS // 32, np.uint32)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return buckets.sparkSession.sparkContext.broadcast(bits)


def id_map(ids: DataFrame, column: str) -> Broadcast:
    """Bit map of the buckets that hold one of the ``ids``."""
    return bit_map(ids.select(id_bucket(column).alias("b")))


def marked(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Which buckets the map marks."""
    return bits[buckets >> 5] >> (buckets & 31).astype(np.uint32) & 1 == 1
