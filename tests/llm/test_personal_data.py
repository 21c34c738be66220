"""Spans against the plain patterns, on texts and numbers made up for the test."""

import hashlib
import random
import re

from clickweave.llm.personal_data import documents_with_personal_data, find_spans

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(re.sub(r"\D", "", s)) <= 19 and checked(re.sub(r"\D", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15),
}


def checked(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain(text):
    return [(kind, *m.span()) for kind, (pattern, valid) in PLAIN.items() for m in re.finditer(pattern, text) if valid(m[0])]


def texts():
    rng = random.Random(6)
    parts = ["a.b", "@", "x@y.z", "_", "é", " ", "-", ".", "1", "23", "256", "10.0.0.1", "+4", "(030)", "4111 1111 1111 1111", "4111111111111112", "%", "٣", "\n", "0", "+49 30 1234567"]
    return [None, "", "@@a@b.c", "1.2.3.4.5.6.7.8", "0" * 30_000, "a" * 200_000, "+1" + "(" * 50_000] + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(600)]


def test_patterns(spark, tmp_path):
    docs = list(enumerate(texts())) + [(None, "me@home.example")] * 2
    spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, spans string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = documents_with_personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs)
    for r in rows:
        text = "me@home.example" if r.doc_id is None else docs[r.doc_id][1] or ""
        if len(text) > 100_000:
            assert r.spans == ""
            continue
        want = plain(text)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and r.spans.startswith(joined), text
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, *_ in want) for kind in PLAIN]


def test_checksums_and_context():
    kinds = lambda text: [(k, s) for k, _, _, s in find_spans(text)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 now") == [("iban", 0.6)]
    assert kinds("bank account GB82 WEST 1234 5698 7654 32") == [("iban", 1.0)]
    assert kinds("GB83 WEST 1234 5698 7654 32") == []
    made_up = "9f86d081884c7d659a2feaa0c55ad015"
    assert kinds(f'token = "{made_up}"') == [("token", 0.7)] and kinds(f"digest {made_up}") == []


def test_account_numbers_end_where_their_country_says():
    # well-known sample numbers, no real accounts
    found = lambda text: [text[a:b] for kind, a, b, _ in find_spans(text) if kind == "iban"]
    spain, belgium = "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034"
    for after in ("", " BIC", " BIC CAIXESBB", " 2024", " EUR 100", ", BIC"):
        assert found(f"to {spain}{after} please") == [spain]
    assert found(f"{spain} {belgium} {spain.replace(' ', '')} SWIFT") == [spain, belgium, spain.replace(" ", "")]
    assert found(f"NR12 ABCD EFGH {belgium} BIC") == [belgium]
