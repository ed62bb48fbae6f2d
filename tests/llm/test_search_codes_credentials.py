"""Ranked search, vector codes and credentials against brute force. All texts and credentials are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from keelson.llm import credentials, lexical_search, vector_codes

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_scanning(docs, items, k):
    """Every item's best documents, by scoring all documents."""
    bags = [(i, collections.Counter(terms(text))) for i, text in docs if terms(text)]
    uses, holders = sum(bag.total() for _, bag in bags), collections.Counter(t for _, bag in bags for t in bag)
    for item, text in items:
        scores = collections.Counter()
        for i, bag in bags:
            norm = 75 + 25 * bag.total() * len(bags) // uses
            for term in terms(text):
                if term in bag:
                    weight = math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * holders[term] + 1)))
                    scores[i] += weight * (10 ** 9 * bag[term] // (1000 * bag[term] + 12 * norm))
        best = sorted((-score, i) for i, score in scores.items() if score)[:k]
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(best, 1))


def test_search_equals_scanning(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 20_000)
    monkeypatch.setattr(lexical_search, "ITEMS", 7)
    r = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "日本", "Ab", "aB"]

    def text(n):
        return r.choice(["", " ", "-"]) + r.choice([" ", ", "]).join(words[int(len(words) * r.random() ** 3)] for _ in range(n))

    docs = [(i, text(r.randint(1, 60))) for i in range(900)]
    docs += [(900, None), (901, ""), (902, "-- !"), (903, "W0 " * 3000), *((904 + i, docs[5][1]) for i in range(30))]
    items = [(i, text(r.randint(1, 12))) for i in range(25)] + [(25, None), (26, "absent"), (27, "w1 w1 w0")]
    index = lexical_search.build_index(
        spark.createDataFrame([(i, text, 0) for i, text in docs], "doc_id long, text string, score int").repartition(3))
    found = lexical_search.search(index, spark.createDataFrame([*items, items[0]], "item_id long, text string"), k=10)
    assert {tuple(row) for row in found.collect()} == set(ranked_by_scanning(docs, items, 10))


def test_search_without_documents_or_ids(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (3, "a b", 1)], "doc_id long, text string, rank int")
    items = spark.createDataFrame([(1, "B")], "item_id int, text string")
    assert [row.doc_id for row in lexical_search.search(lexical_search.build_index(docs), items).orderBy("rank").collect()] == [None, 3]
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), items).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), items.limit(0)).count() == 0


def test_packed_numbers_round_trip():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2 ** 32, 5])
    packed, ends = lexical_search.pack(values)
    assert lexical_search.unpack(packed).tolist() == values.tolist() and ends[-1] == len(packed) == 16


def codes_by_comparing_all(rows):
    """Codes, errors and codebooks of (id, label, integers), each part compared with every entry."""
    rows = sorted(rows)
    points = np.array([row[2] for row in rows]).reshape(len(rows), 8, -1)
    books = points[:16].swapaxes(0, 1).copy()
    for step in range(7):
        distances = ((points[:, :, None] - books) ** 2).sum(3)
        nearest = distances.argmin(2)
        for part in range(8) if step < 6 else ():
            for entry in set(nearest[:, part]):
                own = points[nearest[:, part] == entry, part]
                books[part, entry] = own.sum(0) // len(own)
    errors, labels = distances.min(2).sum(1).tolist(), collections.Counter()
    for (_, label, _), error in zip(rows, errors):
        labels[label] += error
    return {(i, bytes(code.tolist()).hex(), error, labels[label])
            for (i, label, _), code, error in zip(rows, nearest, errors)}, books


@pytest.mark.parametrize("n", [5, 400])
def test_vector_codes_equal_full_comparison(spark, n):
    r = np.random.default_rng(n)
    rows = [(i, r.normal(size=24).round(1).tolist(), r.choice([None, 1, 2, 2, 2])) for i in range(n)]
    rows += [(n + i, rows[0][1], 1) for i in range(50)]
    odd = [(900, None, 1), (901, [float("nan")] * 24, 1), (902, [None] * 24, 1), (903, [], None), (904, [float("inf")] * 24, 2)]
    vectors = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<double>, label int, code string")
    codes, books = vector_codes.compress_vectors(vectors)
    expected, expected_books = codes_by_comparing_all(
        [(i, label or 0, [math.floor(4096 * x) for x in vector]) for i, vector, label in rows])
    assert {tuple(row) for row in codes.collect()} == expected
    assert (books == expected_books).all()


def test_vector_codes_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress_vectors(empty)[0].count() == 0


PATTERNS = {"assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
            "access": ("AKIA[A-Z0-9]+", 0, 16), "hex": ("[0-9a-f]+", 0, 32)}


def test_credentials_equal_patterns(spark):
    r = random.Random(6)
    parts = ["token", "PassWord", "api_key", "apikey", '"', "'", " ", "=", ":", "abcd", "x" * 9, "AKIA", "QWERTY123456", "é🙂", "0f" * 9,
             "secret: 'Zx81-Kq72'", "\n"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 25))) for _ in range(1500)] + [None, "", "token=abcdefgh " * 2000]
    docs = spark.createDataFrame([(i, text, f"s{i % 9}", 1) for i, text in enumerate(texts)],
                                 "doc_id long, text string, source string, spans int")
    found = {row.doc_id: [(s.start, s.end, s.kind) for s in row.spans if s.kind != "live"]
             for row in credentials.find_credentials(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = [(m.start(), m.end(), kind) for kind, (pattern, group, least) in PATTERNS.items()
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        assert found[i] == sorted(spans, key=lambda s: (s[0], list(PATTERNS).index(s[2]))), text


def test_live_credentials_have_one_owner(spark):
    own, copied, placeholder = "q7Rk29Zp41xW", "m3Tn58Yb60vK", "xxxxxxxxxxxx"
    rows = [(1, f"password={own}", "a"), (1, f"password={own}", "a"), (2, f"password={own}", "a"), (3, f"token: {copied}", "a"),
            (4, f"token: {copied}", None), (None, f"secret={placeholder}", "b"), (5, "nothing", "b")]
    found = credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows)
    live = [(row.doc_id, s.start, s.end, s.repositories) for row in found for s in row.spans if s.kind == "live"]
    assert sorted(live) == [(1, 9, 21, 2), (1, 9, 21, 2), (2, 9, 21, 2)]
    assert {s.owners for row in found for s in row.spans if row.doc_id in (3, 4)} == {2}
    assert credentials.find_credentials(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_digests_of_tables(spark, odd):
    """The jobs over a table folder return one row per document or vector, with digests as stated."""
    rows = credentials.document_credentials(spark, odd).collect()
    assert len(rows) == 1000
    for row in rows:
        spans = [span for span in row.spans.split(",") if span and not span.startswith("live")]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
    codes = vector_codes.embedding_codes(spark, odd).collect()
    assert len(codes) == 492 and len({row.codebooks_sha256 for row in codes}) == 1
