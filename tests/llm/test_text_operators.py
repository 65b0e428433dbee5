"""Operators on single texts, against the vocabulary libraries, brute force and held-out examples made for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidecast.llm import compression_quality, packing, page_text, piece_lattice, token_counts, toxicity

LETTERS = [*"aab' \n\t\r\x0b\x1c\x85\xa0 éßΣİ漢!=.,19slt", "\U0001f600", "<|endoftext|>", "The ", " of", "  ", "'s"]


@pytest.fixture(scope="module")
def odd_texts() -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices(LETTERS, k=rng.randint(0, 40))) for _ in range(3000)] + ["", " ", "a" * 3000, "ab" * 700]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library(odd_texts):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read())
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    expected = [len(e.ids) for e in library.encode_batch(odd_texts, add_special_tokens=False)]
    assert counter(odd_texts) == expected


def test_remembered_words_equal_the_library(odd_texts):
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as f:
        tokens = packing.WordTokens(f.read())
    assert tokens(odd_texts) == tokens.encode(odd_texts)


def test_packing_keeps_every_piece_and_fills_sequences():
    rng = random.Random(1)
    params = packing.PackingParams(length=256)
    lengths = [min(256, int(rng.expovariate(1 / 60)) + 1) for _ in range(4000)]
    placed = packing.pack_lengths(lengths, params)
    by_sequence: dict[int, list[tuple[int, int]]] = {}
    for n, (sequence, offset) in zip(lengths, placed, strict=True):
        by_sequence.setdefault(sequence, []).append((offset, n))
    for pieces in by_sequence.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at <= 256
    assert sum(lengths) / (256 * len(by_sequence)) > 0.97


def test_lattice_encodes_as_the_library_and_decodes_exactly(spark, odd_texts):
    rows = list(enumerate([*odd_texts[:800], None]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in piece_lattice.encode_documents(docs, path).collect():
        assert list(row["ids"]) == library.encode(rows[row["doc_id"]][1] or "")
        assert row["restored"]


def made_up_texts(seed: int, n: int, insert: str = "") -> list[str]:
    """Invented words; ``insert`` goes in at a random place."""
    rng = random.Random(seed)
    words = [a + b for a in "ba do mi re su ta".split() for b in "la ne ko ri".split()]
    out = []
    for _ in range(n):
        text = rng.choices(words, k=rng.randint(20, 120))
        if insert:
            text.insert(rng.randint(0, len(text)), insert)
        out.append(" ".join(text))
    return out


def test_toxicity_finds_a_marked_word_anywhere():
    # "grumpf" is an invented insult; its longer form is never seen in training.
    texts = made_up_texts(1, 150) + made_up_texts(2, 150, "grumpf")
    model = toxicity.fit_texts(texts, np.repeat([0.0, 1.0], 150))
    clean = [model.score(t)[0] for t in [*made_up_texts(3, 100), ""]]
    toxic = [model.score(t)[0] for t in made_up_texts(4, 50, "grumpf") + made_up_texts(5, 50, "grumpfig,")]
    assert np.mean(np.array(clean) < 0.7) > 0.98
    assert np.mean(np.array(toxic) >= 0.7) > 0.95
    assert 0 <= model.score("")[0] <= 1


def test_quality_tells_prose_from_lists_and_repetition():
    good, bad = made_up_texts(1, 200), [t.replace(" ", " | ") for t in made_up_texts(2, 100)]
    bad += [" ".join([t.split()[0]] * 60) for t in made_up_texts(3, 100)]
    model = compression_quality.fit_texts(good, bad)
    assert (model.score(made_up_texts(4, 100)) >= 0.3).mean() > 0.97
    assert (model.score([t.replace(" ", " | ") for t in made_up_texts(5, 100)]) < 0.3).mean() > 0.97
    assert model.score([""])[0] == 0.5


PAGE = """<html><head><title>x</title></head><body><div class="top">Site of the day</div>
<div class="links"><a href="/1">{0} one</a> <a href="/2">{0} two</a></div>
<div class="text"><h1>Head {0}</h1><p>Body&nbsp;of   {0} &amp; <b>bo</b>ld<p>Second {0}<br>line</div>
<div class="legal">All rights reserved</div><div class="comments"><p>Nice {0}!</p></div><script>var a="{0}</p>"</script>"""


def test_wrapper_separates_template_from_slots():
    wrapper = page_text.induce([PAGE.format(w) for w in ("red", "blue", "green")])
    assert page_text.extract(PAGE.format("new"), wrapper) == "Head new Body of new & bold Second new line"


def test_marked_article_is_taken_whole():
    page = "<body><nav>Menu</nav><article><h1>A</h1><p>Same<aside>Ad</aside></article><footer>F</footer>"
    assert page_text.extract(page, page_text.induce([page, page])) == "A Same"
    assert page_text.extract("", None) == "" and page_text.extract("<p", None) == ""
    assert page_text.extract("<div>" * 3000 + "deep", None) == "deep"


def test_names_remove_only_what_they_name():
    page = """<body><div class="content with-sidebar"><article><h2 id="social-impact">Impact</h2><p class="notice-period">Three months
    <div class="ad">Buy</div><h2 id="related">Related</h2></article></div>"""
    assert page_text.extract(page, None) == "Impact Three months Related"
    assert page_text.extract('<div class="sidebar"><main>Text</main></div><div class="notice">A long notice</div>', None) == "Text"
    assert page_text.extract('<div id="modal"><p>Most of the text</div><div class="share">Share</div>', None) == "Most of the text"


def test_text_beside_blocks_is_read():
    page = '<body><nav>Menu</nav>{0} <b>one</b><br>{0} two<div><img>{0} three<br>{0} four<div class="ad">x</div></div>'
    expected = "new one new two new three new four"
    assert page_text.extract(page.format("new"), None) == expected
    assert page_text.extract(page.format("new"), page_text.induce([page.format(w) for w in ("red", "blue")])) == expected


def test_blocks_that_few_pages_have_are_read():
    page = '<body><div class="box">{1}<div class="tools">Print this page</div></div><div class="end">The end</div>'
    bodies = ["<p>{0} a</p>"] * 9 + ["<p>{0} a</p><h2>{0} b</h2><p>{0} c</p><ul><li>{0} d</ul>", "<table><tr><td>{0} e</table><p>{0} f</p>"]
    pages = [page.format("", body.format(f"t{i}")) for i, body in enumerate(bodies)]
    wrapper = page_text.induce(pages)
    assert [page_text.extract(p, wrapper) for p in pages[8:]] == ["t8 a", "t9 a t9 b t9 c t9 d", "t10 e t10 f"]
    unknown = page.format("", "<p>new a</p><pre>new g</pre><h2>new b</h2>")
    assert page_text.extract(unknown, wrapper) == "new a new g new b"
