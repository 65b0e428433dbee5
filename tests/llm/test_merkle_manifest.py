"""The manifest against a plain recomputation with lists, on small made-up records and on the test tables."""

from __future__ import annotations

import os
import zlib
from hashlib import sha256

import numpy as np
import pytest

from tests.conftest import data_root
from tidecast.llm import jobs, merkle_manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, leaf string, place string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[int, str]]]]:
    """Root, and for each leaf its siblings with their side (0: left, 1: right, -1: none)."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            for k in range(len(run)):
                for leaf in owners[i + k]:
                    paths[leaf].append((1 - k, run[1 - k]) if len(run) == 2 else (-1, ""))
            above.append(digest(*run))
            held.append(sum(owners[i : i + 2], []))
        nodes, owners = above, held
    return nodes[0], paths


def expected(rows: list[dict]) -> set[tuple]:
    def leaf(row: dict, more: int = 0) -> str:
        values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"]]
        if more and values[3] is not None:
            values[3] += more
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    langs = sorted({r["lang"] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {k: sorted((r for r in rows if r["lang"] == k), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))) for k in langs}
    built = {k: climb([leaf(r) for r in trees[k]]) for k in langs}
    root, tops = climb([built[k][0] for k in langs])
    out = set()
    for lang, top in zip(langs, tops, strict=True):
        for row, path in zip(trees[lang], built[lang][1], strict=True):
            changed = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0
            node = leaf(row, int(changed))
            for side, other in path + top:
                node = digest(node) if side < 0 else digest(node, other) if side else digest(other, node)
            proof = digest(*[other for _, other in path + top])
            out.add((row["doc_id"], leaf(row), built[lang][0], root, proof, node, node == root))
    return out


def found(df) -> list[tuple]:
    return [tuple(r) for r in df.select("doc_id", *merkle_manifest.RESULT).collect()]


@pytest.mark.parametrize("levels", [1, 2, 3, 12])
def test_manifest_equals_plain_recomputation(spark, tmp_path, levels):
    """Blocks of any size give the same tree.  The records are made up: odd texts, nulls, and columns of clashing names."""
    texts = ["", None, "-", "1:a", "ähm\n", "x" * 20_000, " ", "same", "same"]
    langs = ["de"] * 13 + ["en"] * 8 + [None] * 3 + [""] + ["Ž"] * 2
    rows = [{"doc_id": 7 * i - 20, "text": texts[i % 9], "lang": lang, "source": [None, "s"][i % 2], "n_chars": [None, i, -1][i % 3],
             "leaf": "x", "place": "y"} for i, lang in enumerate(langs)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = found(jobs.manifest_proofs(spark, str(tmp_path), levels))
    assert len(got) == len(rows) and set(got) == expected(rows)


def test_rows_without_an_id_or_with_a_shared_one_are_proved_too(spark, tmp_path):
    rows = [{"doc_id": [None, 5, 6][i % 3], "text": f"t{i % 4}", "lang": "en", "source": None, "n_chars": 1, "leaf": None, "place": None}
            for i in range(30)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = found(jobs.manifest_proofs(spark, str(tmp_path)))
    assert len(got) == 30 and {r[1:4] for r in got} == {r[1:4] for r in expected(rows)}
    assert all(r[6] for r in got if r[0] is None or zlib.crc32(str(r[0]).encode()) % 7)


def test_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert found(jobs.manifest_proofs(spark, str(tmp_path))) == []


def test_manifest_of_the_test_tables(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert set(found(jobs.manifest_proofs(spark, folder))) == expected(rows)


@pytest.mark.parametrize("levels", range(1, 8))
def test_layout_gives_every_node_a_place_and_keeps_subtrees_together(levels):
    places = [merkle_manifest.addresses(levels, depth) for depth in range(levels)]
    assert sorted(np.concatenate(places)) == list(range(2**levels - 1))
    top = levels // 2
    for subtree in range(2**top if top else 0):
        depths = range(levels - top)
        inside = np.concatenate([places[top + d][subtree << d : (subtree + 1) << d] for d in depths])
        assert np.ptp(inside) == len(inside) - 1
