"""Text measures against plain Python, and a verdict that doesn't depend on the order of rules."""

import random
import re
from collections import Counter

from clickweave.llm.quality_rules import apply_rules, default_rules, judged_documents, with_measures


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def texts():
    rng = random.Random(4)
    pieces = ["a", "b", "c", "the", "é x", "###", "|", "\n", "\n", " \t", "\x0b", "LOUD", "𝒳", "x　y", "\r\n"]
    some = [" ".join(rng.choice(pieces) for _ in range(rng.choice([2, 3, 4, 9, 60, 400]))) for _ in range(150)]
    plain = " ".join(f"word{i}" for i in range(300))
    return [None, "", " ", "\n\n", "a b", "a a a", "a a a a", "la " * 30_000, plain, plain.upper(), "x" * 100_000] + some


def test_measures(spark, tmp_path):
    docs = list(enumerate(texts())) + [(None, "twice"), (None, "twice")]
    frame = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, n_words string")
    for r in with_measures(frame).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(r.text), r.text[:90]
    frame.drop("n_words").write.parquet(str(tmp_path / "documents.parquet"))
    rows = judged_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id for r in rows if r.kept}
    assert 8 in kept and 9 not in kept


def test_order_changes_nothing(spark):
    rules = default_rules()
    frame = with_measures(spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string"))
    there, back = (apply_rules(frame, rules, order).select("doc_id", "kept").collect() for order in (list(rules), list(rules)[::-1]))
    assert there == back and apply_rules(frame.limit(0), rules, list(rules)).count() == 0
