"""Operators that compare documents with each other, against brute force, and the pipeline on odd tables."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from tidecast.llm import jobs, lexicon_fingerprints, near_duplicates, packing, page_text, pivot_index, repeated_passages, suffix_order
from tidecast.llm.components import connected_components


def roots(n: int, links: list[tuple[int, int]]) -> list[int]:
    parent = list(range(n))

    def find(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 70)] + [(80, 80), (90, 85), (85, 90)]
    expected = roots(100, links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {i: expected[i] for i in {x for a, b in links if a != b for x in (a, b)}}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shared_keys_never_pass_through_the_driver(spark):
    """A document has 100 keys, which Spark doesn't expect of the few bytes that hold its hashes."""
    docs = spark.createDataFrame([(i, f"some words of document {i // 2}") for i in range(8)], "doc_id long, text string")
    params = near_duplicates.NearDuplicateParams()
    shared = near_duplicates.shared_keys(near_duplicates.signatures(docs, params), params)
    assert "SortMergeJoin" in plan(shared) and "Broadcast" not in plan(shared)
    assert shared.select("doc_id").distinct().count() == 8
    assert "Broadcast" not in plan(near_duplicates.group_near_duplicates(docs, params))


def test_pipeline_drops_near_duplicates_without_broadcasts(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(i, f"some words of document {i // 2}") for i in range(8)], schema)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert "Broadcast" not in plan(kept)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4, 6]


@pytest.mark.parametrize("odd", range(0, 20, 4))
def test_text_that_varies_on_one_page_is_content(odd):
    """Made-up pages without an article element; all of them count, not some."""
    rest = ["The river is low."] * 20
    rest[odd] = "The river has risen."
    pages = [f"<body><div class='t'>Report {i} of the day</div><div class='u'>{text}</div></body>" for i, text in enumerate(rest)]
    wrapper = page_text.induce(pages)
    assert [page_text.extract(page, wrapper) for page in pages] == [f"Report {i} of the day {text}" for i, text in enumerate(rest)]
    del pages[odd]
    assert page_text.extract(pages[0], page_text.induce(pages)).endswith("of the day")


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts: list[str | None] = [None, "", " \n", "one", "One", "two words", "TWO\twords"]
    for _ in range(12):
        base = [str(rng.randint(0, 500)) for _ in range(rng.randint(5, 90))]
        for _ in range(12):
            texts.append(" ".join(w if rng.random() > 0.03 else "x" + w for w in base))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    params = near_duplicates.NearDuplicateParams(words=2, hashes=12, block_documents=5)
    found = sorted(near_duplicates.group_near_duplicates(docs, params).collect())
    assert [r["n_shingles"] for r in found] == [len(s) for s in sets]
    assert [r["component_id"] for r in found] == roots(len(texts), links)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_suffixes_are_sorted_with_their_common_prefixes():
    rng = random.Random(3)
    for _ in range(300):
        letters = bytes(rng.choices(range(256), k=rng.choice([1, 2, 200]))) + b"\0"
        base = bytes(rng.choices(letters, k=110))
        strings = [base[: rng.randint(0, 110)] + bytes(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 12))]
        groups = np.array([rng.randint(0, 2) for _ in strings])
        ends = np.cumsum([len(s) for s in strings])
        order, shared = suffix_order.sort_suffixes(b"".join(strings), np.r_[0, ends[:-1]], ends, groups)
        assert order.tolist() == sorted(range(len(strings)), key=lambda i: (groups[i], strings[i], i))
        for before, i, n in zip(order, order[1:], shared[1:], strict=False):
            expected = len(os.path.commonprefix([strings[before], strings[i]])) if groups[before] == groups[i] else -1
            assert n == expected


@pytest.mark.parametrize("together", [20_000, 6])
def test_repeats_equal_brute_force(spark, together):
    rng = random.Random(5)
    base = "".join(rng.choices("abcé ", k=700))
    rows: list[tuple[int, str | None]] = [(3, None), (4, "")]
    for i in range(60):
        text = ""
        for _ in range(rng.randint(0, 4)):
            a = rng.randint(0, 600)
            text += rng.choice([base[a : a + rng.randint(50, 300)], "ab" * rng.randint(10, 90), "q" * rng.randint(50, 220)])
        rows.append((7 * i + 10, text))
    seen, expected = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        expected[doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    params = repeated_passages.PassageParams(sorted_together=together)
    assert {r[0]: tuple(r)[1:] for r in repeated_passages.measure_repeats(docs, params).collect()} == expected


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 16))
    x = np.repeat(centres, 8, axis=0) + rng.normal(size=(160, 16)) * 0.15
    x[5] = x[4]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(160, dtype=bool)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(160 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(pivot_index.group_near_vectors(table, pivot_index.PivotParams(pivots=32, block=6)).collect())
    links = sum(r["n_links"] for r in found)
    assert 0.95 * linked.sum() <= links <= linked.sum()
    assert all(r["n_links"] <= n for r, n in zip(found, linked.sum(1)))
    assert [(r["n_links"], r["component_id"]) for r in found[160:]] == [(0, 160 + i) for i in range(6)]


def test_most_links_are_found_when_a_third_of_the_vectors_are_near_copies(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(3000, 64))
    x[:1000] = x[0] + rng.normal(size=(1000, 64)) * rng.uniform(0.15, 0.21, (1000, 1))
    x[1000:1400] = np.repeat(x[1000:1100], 4, axis=0) + rng.normal(size=(400, 64)) * 0.15
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum(1) - 1
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = sorted(pivot_index.group_near_vectors(table).collect())
    for part in (slice(0, 1000), slice(1000, 3000)):
        assert sum(r["n_links"] for r in found[part]) >= 0.95 * linked[part].sum() > 0


def test_vectors_with_a_common_direction_are_not_all_compared(spark):
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    x = unit(unit(rng.normal(size=(3000, 64))) + np.sqrt(0.85 / 0.15) / 8)
    x[2000:] = unit(x[:1000] + rng.normal(size=(1000, 64)) * 0.015)
    assert 0.8 < (x[:1000] @ x[1000:2000].T).mean() < 0.9
    linked = (x @ x.T >= 0.95).sum() - len(x)
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    assert sum(r["n_links"] for r in pivot_index.group_near_vectors(table).collect()) >= 0.95 * linked >= 1900
    vectors = table.selectExpr("vec_id", "1L AS copies", "embedding AS vector")
    params = pivot_index.PivotParams()
    lists = pivot_index.inverted_lists(vectors, *pivot_index.choose_pivots(vectors, params), params)
    compared = sum(r["count"] ** 2 for r in lists.groupBy("list").count().collect())
    assert compared < 0.1 * len(x) ** 2


def test_fingerprints_of_edits_and_of_the_next_document(spark):
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randint(0, 4000)}" for _ in range(rng.randint(40, 300))) for _ in range(80)]
    texts[30:33] = [texts[5], "", "short"]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    params = lexicon_fingerprints.LexiconParams(max_share=0.3)
    found = sorted(lexicon_fingerprints.fingerprint_edits(docs, params).collect())
    assert [r["doc_id"] for r in found] == [3 * i for i in range(80)]
    for row, text, after in zip(found, texts, texts[1:] + texts[:1], strict=True):
        n = len(text) // 4
        assert row["edited_sha256"] == hashlib.sha256((text[: len(text) - n] + after[:n]).encode()).hexdigest()
    assert found[5]["fingerprint"] == found[30]["fingerprint"]
    assert np.mean([r["near_edited"] for r in found]) > 0.4 > 0.1 > np.mean([r["near_next"] for r in found])


def test_pipeline_on_empty_texts_shared_ids_and_clashing_columns(spark, tmp_path):
    rng = random.Random(8)
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, count long"
    word = lambda: rng.choice("ba do mi re su ta".split()) + rng.choice("la ne ko ri".split())
    rows = []
    for i in range(120):
        text = " ".join(word() for _ in range(60))
        # Invented bad and toxic examples: lists with bars, and the made-up insult "grumpf".
        rows.append((i, text.replace(" ", " | ") if i % 3 == 0 else text + " grumpf" * (i % 3 == 1), None, None, 1, None, 2))
    rows += [(None, "no id here", "en", "s", 1, 1.0, 1)] * 2 + [(500, None, None, None, None, None, None), (501, "", "", "", 0, 0.0, 0)]
    rows += [rows[2]] * 2 + [(5, "another text with the id of five", "en", "s", 3, 0.1, 0)]
    labels = [(i, int(i % 3 != 0), int(i % 3 == 1)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, table in (("full", rows), ("empty", [])):
        docs = spark.createDataFrame(table, schema)
        for _, stage in corpus_pipeline.STAGES[2:4]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "count"]
        assert (docs.count() > 0) == (name == "full")
        assert (corpus_pipeline.pack(spark, docs, str(tmp_path)).count() > 0) == (name == "full")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(packed & {i for i in range(120) if i % 3 == 2}) > 30
    assert not packed & {i for i in range(120) if i % 3 == 1}


def test_rows_without_an_id_of_their_own_are_compared(spark, tmp_path):
    rng = random.Random(10)
    text = lambda n: " ".join(str(rng.randint(0, 10**6)) for _ in range(n))
    copied, passage = text(200), text(40)
    rows = [(None, copied + " end"), (7, copied), (7, copied + " other"), (None, copied), (1, text(50) + passage), (None, text(60) + passage)]
    rows += [(1, passage + text(70)), (9, None), (None, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    key = lambda row: (str(row[0]), row[1] or "")
    assert sorted(((r[0], r[1]) for r in kept.collect()), key=key) == sorted([rows[1], *rows[4:]], key=key)
    cut = corpus_pipeline.cut_repeats(spark, kept, str(tmp_path)).collect()
    assert sum(passage in (r["text"] or "") for r in cut) == 1
    assert next(r["doc_id"] for r in cut if passage in (r["text"] or "")) == 1
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in cut)


def test_pieces_without_an_id_are_dealt_over_all_tasks(spark):
    docs = spark.createDataFrame([(None, f"text {i}") for i in range(400)], "doc_id long, text string")
    params = packing.PackingParams(pieces_per_task=50)
    found = packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), params).collect()
    shares = [r["sequence_id"] >> 32 for r in found]
    assert len(found) == 400 and max(map(shares.count, shares)) < 100


def test_jobs_take_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    for job in (
        jobs.document_near_duplicates, jobs.packed_documents, jobs.repeated_document_passages, jobs.near_vectors,
        jobs.document_token_counts, jobs.page_articles, jobs.document_fingerprints, jobs.document_pieces,
    ):
        assert job(spark, str(tmp_path)).count() == 0


def test_pages_without_host_or_text(spark):
    rows = [(1, None, "<p>a"), (2, "http://h/x", None), (3, "http://h/y", "<article>b</article>"), (3, "http://h/y", "<article>b</article>")]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == [(1, "a"), (2, ""), (3, "b"), (3, "b")]
