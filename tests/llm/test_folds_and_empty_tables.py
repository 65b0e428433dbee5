"""Classifiers learn from their folds only, and every step of the pipeline takes tables without rows or labels."""

from __future__ import annotations

import zlib

import pytest

import corpus_pipeline
from tidecast.llm import jobs

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"
JOBS = [(jobs.document_toxicity, 3, 1), (jobs.document_quality, 5, 0)]


def write(spark, folder: str, docs: list[tuple], labels: list[tuple]) -> str:
    spark.createDataFrame(docs, DOCS).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).coalesce(1).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("job,folds,held_out", JOBS)
def test_labels_of_held_out_documents_change_nothing(spark, tmp_path, job, folds, held_out):
    """Made-up texts of two kinds; the second table turns the labels of the held-out fold round."""
    docs = [(i, f"{'dreadful awful 1234 $$$' if i % 2 else 'A calm walk by the lake'} number {i}, again {i % 7}.", "en", "web", 9) for i in range(120)]
    away = [zlib.crc32(str(i).encode()) % folds == held_out for i in range(120)]
    tables = [[(i, int((i % 2 == 0) ^ (turned and away[i])), int((i % 2 == 1) ^ (turned and away[i]))) for i in range(120)] for turned in (0, 1)]
    one, two = ({r["doc_id"]: r for r in job(spark, write(spark, f"{tmp_path}/{k}", docs, t)).collect()} for k, t in enumerate(tables))
    assert one == two and [one[i]["held_out"] for i in range(120)] == away
    rejects = 1 if folds == 3 else 0
    assert all((one[i]["predicted"] == rejects) == (i % 2 == 1) for i in range(120))


def test_tables_without_labels_or_rows(spark, tmp_path):
    some = write(spark, f"{tmp_path}/some", [(1, "one text", "en", "web", 8), (2, None, None, None, None)], [])
    assert [r["score"] for job, _, _ in JOBS for r in job(spark, some).collect()] == [0.5] * 4
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, some).collect()} >= {1}
    empty = write(spark, f"{tmp_path}/none", [], [])
    assert [job(spark, empty).count() for job, _, _ in JOBS] == [0, 0] and corpus_pipeline.run(spark, empty).count() == 0
