"""Spans of personal data against a plain search with Python's own patterns. All personal data here is made up."""

import hashlib
import random
import re

from tableprofile.llm.personal_data import CONTEXT, personal_data
from tableprofile.llm.queries import document_personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_search(text):
    def digits(found):
        return re.sub("[^0-9]", "", found)

    tests = [("email", EMAIL, lambda f: True), ("ip", IP, lambda f: all(int(p) <= 255 for p in f.split("."))),
             ("card", CARD, lambda f: 16 <= len(digits(f)) <= 19 and luhn(digits(f))),
             ("phone", PHONE, lambda f: 8 <= len(digits(f)) <= 15)]
    return [(kind, m.start(), m.end()) for kind, pattern, good in tests for m in re.finditer(pattern, text) if good(m[0])]


def found(spark, texts, only_certain=True):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    out = personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.certain or not only_certain] for r in out}


def test_random_texts_match_a_plain_search(spark):
    pick = random.Random(5)
    pieces = ["a", "B.", "%", "@", "@x", ".", "-", " ", "+", "+1 ", "(555) ", "4111 1111 1111 1111", "4111111111111111", "0", "00", "7",
              "255", "256", "1.2.3.4", "é", "🙂", "\n", "me@mail.example", "_"]
    texts = ["".join(pick.choices(pieces, k=pick.randrange(1, 40))) for _ in range(3000)]
    got = found(spark, texts)
    for i, text in enumerate(texts):
        assert got[i] == plain_search(text), text


def test_long_runs(spark):
    n = 100_000
    cases = {
        "1" * n: [], "a" * n: [], "a." * n: [], "1 " * n: [], "+1" + "(" * n: [], "+1 " * n: [], "A1" * n: [],
        "a@b" + ".c" * n: [("email", 0, 2 * n + 3)],
        "0.0." * n: [("ip", i, i + 7) for i in range(0, 4 * n, 8)],
        "me@mail.example, " * n: [("email", i, i + 15) for i in range(0, 17 * n, 17)],
    }
    got = found(spark, list(cases))
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_checksums_and_words_nearby(spark):
    cases = {
        "two cards 4111111111111111 5500005555555559 here": [("card", 10, 26), ("card", 27, 43)],
        "IBAN DE89 3704 0044 0532 0130 00 please": [("iban", 5, 32)],
        "IBAN DE88 3704 0044 0532 0130 00 please": [],
        "call 555-123-4567 today": [("phone", 5, 17)],
        "order 555-123-4567 today": [],
        "call +1 (555) 123-4567 today": [("phone", 5, 22)],
        "SSN 123-45-6789": [("ssn", 4, 15)],
        "123-45-6789": [],
        "SSN" + " " * CONTEXT + "123-45-6789": [],
    }
    got = found(spark, list(cases), only_certain=False)
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_odd_rows(spark):
    assert found(spark, [None, "", " ", "a@b.c"]) == {0: [], 1: [], 2: [], 3: [("email", 0, 5)]}
    rows = spark.createDataFrame([(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")], "doc_id long, text string")
    assert [len(r.spans) for r in personal_data(rows).collect()] == [1, 1, 1]
    assert personal_data(rows.limit(0)).collect() == []


def test_query_counts_and_digests(spark, tmp_path):
    texts = ["a@b.c, 1.2.3.4 and 4111111111111111 or +1 (555) 123-4567", "4111111111111111 5500005555555559", None, "é🙂 a@b.c a@b.c"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in document_personal_data(spark, str(tmp_path)).collect():
        spans = plain_search(texts[r.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert tuple(r)[1:6] == (*[sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")], hashlib.sha256(listed.encode()).hexdigest())
        assert r.spans == (listed if r.doc_id != 1 else "card:0:16,card:17:33")
