"""Token alignment against the vocabulary libraries and a byte-by-byte comparison."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import data_root
from tidecast.llm import jobs, token_alignment
from tidecast.llm.token_counts import byte_symbols

SCHEMA = "doc_id bigint, text string, pairs string, n_links string, chunk string"
COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def expected(rows: list[tuple]) -> Counter:
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    first = Tokenizer.from_file(path)
    first.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        entries = {i: entry for entry, i in json.load(f)["model"]["vocab"].items()}
    back = {c: b for b, c in enumerate(byte_symbols())}
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece(i: int) -> bytes:
        return bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    texts, links = [], Counter()
    for doc_id, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a, bytes_b = [bytes(back[c] for c in entries[i]) for i in a], [piece(i) for i in b]
        if b"".join(bytes_a) != b" " + (text or "").encode() or b"".join(bytes_b) != b" " + (text or "").encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        owner_a, owner_b = ([i for i, x in enumerate(side) for _ in x] for side in (bytes_a, bytes_b))
        own = sorted(set(zip(owner_a, owner_b, strict=True)))
        groups, start = [], (0, 0)
        for at in range(len(owner_a)):
            if at + 1 == len(owner_a) or (owner_a[at + 1] != owner_a[at] and owner_b[at + 1] != owner_b[at]):
                end = owner_a[at] + 1, owner_b[at] + 1
                groups.append("|".join(",".join(map(str, ids[s:e])) for ids, s, e in zip((a, b), start, end, strict=True)))
                start = end
        pairs = [(a[i], b[j]) for i, j in own]
        links.update(pairs)
        texts.append((doc_id, len(a), len(b), groups, pairs))
    best = defaultdict(int)
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    return Counter(
        (i, n_a, n_b, len(groups), len(pairs), sum(links[p] == best[p[1]] for p in pairs), sum(links[p] for p in pairs),
         sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, n_a, n_b, groups, pairs in texts
    )


def found(df) -> Counter:
    return Counter(tuple(r) for r in df.select(*COLUMNS).collect())


def test_alignment_of_odd_texts(spark, tmp_path, monkeypatch):
    """Made-up texts: special strings, control characters, other scripts, long runs, nulls and repeated ids."""
    texts = ["", None, " ", "a", "Hello world", "  two  spaces ", "<|endoftext|> <s> </s>", "tab\tnew\n\nline\r\n", "日本語のテキスト 😀👍🏽", "▁ marks ▁▁",
             "naïve café ﬁ ½", "x" * 3000, "ab " * 4000, "a\u0000b", "don't we'll 12345 !!!???", "Hello world"]
    rows = [(i if i % 5 else None, t) for i, t in enumerate(texts)] + [(1, "again"), (1, "again")]
    spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert found(jobs.document_token_alignment(spark, str(tmp_path))) == expected(rows)


def test_alignment_of_the_test_tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert found(jobs.document_token_alignment(spark, folder)) == expected(rows)


@pytest.mark.parametrize("text", [None, ""])
def test_tables_without_any_text(spark, tmp_path, text):
    spark.createDataFrame([(1, text, "", "", "")] if text is None else [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert found(jobs.document_token_alignment(spark, str(tmp_path))) == (Counter([(1, 0, 0, 0, 0, 0, 0, "")]) if text is None else Counter())


def test_pointers_end_where_both_sequences_cut():
    first, second = np.array([2, 3, 7, 8, 12]), np.array([1, 3, 5, 8, 9, 10, 12])
    assert [g.tolist() for g in token_alignment.group_ends(first, second)] == [[1, 1, 3, 3, 6], [1, 1, 3, 3, 6, 6, 6]]
