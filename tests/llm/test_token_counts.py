"""Counts after edits equal those of encoding the edited text anew."""

import os
import random

import pytest

from clickweave.llm.token_counts import TokenCounter, TokenTree, apply_edits, count_tokens, counted_after_masking

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = ["the", " of", "'", "r", "e", "'s", " ", "  ", "\n", "\n\n", "\t", "12", "é", "日本", "!!", "?", " word", "ing", "s "]


@pytest.fixture(scope="module")
def counter():
    with open(VOCABULARY, "rb") as file:
        return TokenCounter(file.read())


def text(rng, n):
    return "".join(rng.choice(PIECES) for _ in range(n))


def test_edits_equal_encoding_anew(counter):
    rng = random.Random(3)
    for trial in range(300):
        old = text(rng, rng.choice([0, 1, 5, 80, 700, 3000]))
        tree = TokenTree(old, counter.leaves(old), counter)
        for _ in range(12):
            start = rng.randrange(len(tree.text) + 1)
            tree.edit(start, min(len(tree.text), start + rng.choice([0, 0, 1, 3, 400])), text(rng, rng.choice([0, 1, 2, 300])))
            assert tree.tokens == len(counter._encoding.encode_ordinary(tree.text)), trial
            assert sum(c for c, _ in tree.leaves()) == len(tree.text)


def test_an_edit_encodes_little(counter):
    old = "Some plain words in a row. " * 20_000
    tree = TokenTree(old, counter.leaves(old), counter)
    tree.edit(300_000, 300_004, "other")
    assert tree.encoded < 1500


def test_tables(spark, counter, tmp_path):
    rng = random.Random(4)
    docs = [(i, text(rng, n), "own") for i, n in enumerate([0, 3, 500, 20_000])] + [(None, None, "own"), (2, "write me@home.example +49 30 1234567", "own")] * 2
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_tokens string")
    counted = count_tokens(frame, VOCABULARY)
    assert sorted(r.n_tokens for r in counted.collect()) == sorted(len(counter._encoding.encode_ordinary(t or "")) for _, t, _ in docs)
    edits = "case when doc_id = 2 then array(named_struct('start', 1, 'end', 9, 'replacement', 'new'), named_struct('start', 5, 'end', 12, 'replacement', null)) end"
    for r in apply_edits(counted.selectExpr("*", f"{edits} as edits", "text as old"), VOCABULARY).collect():
        old = r.old or ""
        assert r.text == (old[:1] + "new" + old[12:] if r.doc_id == 2 else old) and r.n_tokens == len(counter._encoding.encode_ordinary(r.text))
    frame.drop("n_tokens").write.parquet(str(tmp_path / "documents.parquet"))
    rows = counted_after_masking(spark, str(tmp_path), VOCABULARY).collect()
    masked = [r for r in rows if r.n_edits]
    assert len(rows) == len(docs) and len(masked) == 2 and masked[0].n_tokens_masked == len(counter._encoding.encode_ordinary("write <email> <phone>"))
    assert count_tokens(frame.limit(0), VOCABULARY).count() == 0
