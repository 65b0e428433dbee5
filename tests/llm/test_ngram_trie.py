"""The n-gram trie against counts in plain dictionaries."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidecast.llm import jobs, ngram_trie
from tidecast.llm.ngram_trie import EliasFano, Level

SCHEMA = "doc_id bigint, text string, chunk string, learn string, words string"


def words(text: str | None) -> list[str]:
    small = (text or "").translate({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})
    return [*re.findall(r"[^\x20\x09-\x0D]+", small), None]


def expected(texts: dict[int, str | None], learn: set[int], order: int, prior: float) -> dict[int, tuple]:
    """``n_tokens, n_known, base_score, score`` by the formula, every count exact."""
    def grams(text, n):
        row = [""] * (n - 1) + words(text)
        return [tuple(row[i : i + n]) for i in range(len(words(text)))]

    counts = Counter(g for i in learn for n in range(1, order + 1) for g in grams(texts[i], n))
    starts = len(learn)
    total = sum(c for g, c in counts.items() if len(g) == 1)
    kinds = sum(len(g) == 1 for g in counts)
    out = {}
    for i, text in texts.items():
        base = score = 0.0
        for at, word in enumerate(words(text)):
            chance = (counts[(word,)] + 1) / (total + kinds + 1)
            base += math.log10(chance)
            for n in range(2, order + 1):
                gram = grams(text, n)[at]
                context = starts if gram[-2] == "" else counts[grams(text, n - 1)[at - 1]]
                chance = (counts[gram] + prior * chance) / (context + prior)
            score += math.log10(chance)
        out[i] = (len(words(text)), sum(counts[(w,)] > 0 for w in words(text)), base, score)
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_formula(spark, monkeypatch, order):
    """Made-up texts with few repeats, so that one byte holds every count exactly."""
    monkeypatch.setattr(ngram_trie, "PART_TOKENS", 12)  # several parts
    texts = {0: "a b c a b", 1: None, 2: "", 3: "A\tb\r\nC ä Ä É  d", 4: " a b  ", 5: "unseen Word here a b c", 6: "x" * 5000 + " y", 7: "a b c a b"}
    learn = {0, 1, 3, 4, 6}
    docs = spark.createDataFrame([(i, t, "x", "y", None) for i, t in texts.items()], SCHEMA).repartition(3)
    chunks = ngram_trie.read_chunks(docs, F.col("doc_id").isin(learn))
    model = ngram_trie.fit_language_model(chunks, order)
    got = {r[0]: tuple(r)[2:] for r in ngram_trie.score_chunks(chunks, model, 5.0).collect()}
    want = expected(texts, learn, order, 5.0)
    assert got.keys() == want.keys() and model.parts > 1
    for i in want:
        assert got[i] == pytest.approx(want[i], rel=1e-12)
    others = ngram_trie.read_chunks(docs.where("doc_id > 2"), F.lit(False))
    for row in ngram_trie.score_chunks(others, model, 5.0).collect():
        assert tuple(row)[2:] == pytest.approx(want[row[0]], rel=1e-12)


def test_held_out_documents_teach_nothing(spark, tmp_path):
    """Changing the text of held-out documents leaves the scores of all others as they are."""
    def job(name: str, word: str) -> dict:
        rows = [(i, f"common words {i % 5} {word if zlib.crc32(str(i).encode()) % 7 == 2 else 'known'}", "", "", "") for i in range(60)]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        return {r["doc_id"]: r for r in jobs.document_likelihoods(spark, f"{tmp_path}/{name}").collect()}

    one, two = job("one", "new"), job("two", "other words")
    assert any(r["held_out"] for r in one.values()) and any(not r["held_out"] for r in one.values())
    for i, row in one.items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 7 == 2)
        assert row["held_out"] or row == two[i]
        assert row["train_tokens"] == two[i]["train_tokens"]


def test_rows_without_an_id_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([(None, "a b", "", "", ""), (None, None, "", "", ""), (3, "a", "", "", ""), (3, "a", "", "", "")], SCHEMA).write.parquet(f"{tmp_path}/a/documents.parquet")
    rows = jobs.document_likelihoods(spark, f"{tmp_path}/a").collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 2, 2, 3] and not any(r["held_out"] for r in rows if r["doc_id"] is None)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert jobs.document_likelihoods(spark, f"{tmp_path}/b").collect() == []


@pytest.mark.parametrize("count,top", [(1, 0), (1, 2**64 - 1), (5, 9), (300, 2**64 - 1), (3000, 5000), (2000, 2**40)])
def test_elias_fano_finds_and_returns_every_number(count, top):
    rng = np.random.default_rng(count)
    values = np.unique(rng.integers(0, top, count, np.uint64, endpoint=True))
    header, low, high = EliasFano.encode(values)
    coded = EliasFano(*header, low, high)
    assert np.array_equal(coded[np.arange(len(values))], values)
    asked = np.r_[values, rng.integers(0, top, 500, np.uint64, endpoint=True), np.uint64(2**64 - 1)]
    at = coded.find(asked)
    assert np.array_equal(at >= 0, np.isin(asked, values)) and np.array_equal(values[at[at >= 0]], asked[at >= 0])


def test_level_can_be_mapped_from_a_file(tmp_path):
    contexts, successors = np.repeat(np.arange(50, dtype=np.uint64) << np.uint64(50), 3), np.tile(np.arange(3, dtype=np.uint32), 50)
    values = np.arange(150, dtype=np.uint8)
    (tmp_path / "level").write_bytes(Level.encode(contexts, successors, values))
    level = Level(np.memmap(tmp_path / "level", np.uint8, "r"))
    assert np.array_equal(level.look_up(contexts, successors), values)
    assert not level.look_up(contexts + np.uint64(1), successors).any() and not level.look_up(contexts, successors + np.uint32(3)).any()


def test_long_texts_are_hashed_like_short_ones():
    text = b"some Words\nof a text " * 120_000
    tokens, sizes = ngram_trie.text_tokens([b"", text, b"of"])
    assert sizes.tolist() == [1, 600_001, 2]
    assert np.array_equal(tokens[1:-3].reshape(-1, 5), np.tile(tokens[1:6], (120_000, 1))) and tokens[-2] == tokens[3]


def test_large_chunks_are_stored_a_few_together(spark, monkeypatch):
    """A reader unpacks the chunks of one row group together, so many large ones must not share it."""
    monkeypatch.setattr(ngram_trie, "CHUNK_TOKENS", 1)
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(2000)), lambda i: F.hex(F.xxhash64("doc_id", i))))
    docs = spark.range(512 * 6).select(F.col("id").alias("doc_id")).withColumn("text", words).coalesce(1)
    chunks = ngram_trie.read_chunks(docs, F.lit(True))
    files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in chunks.inputFiles()]
    assert sum(f.num_rows for f in files) >= 6
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 3
