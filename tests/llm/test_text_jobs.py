"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import (byte_bpe, exact_dedup, licences, main_text, near_text, near_vectors, packing, personal_data, quality,
                         repeated_text)
from keelson.llm.licence_texts import LICENCES, MIT

SCHEMA = "doc_id long, text string, score string, spans int"  # the last two clash with names of results
ODD_TEXTS = [None, "", " ", "a", "a", "the same text twice", "the same text twice", "word " * 5000, "\n\n", "é́ 日本 🙂"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(ODD_TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.default_ranks_path())


def texts(seed: int, n: int, words: int = 30) -> list[str]:
    r = random.Random(seed)
    return [" ".join(r.choice("abcdefghijklmnopqrstuvwxyz") * r.randint(1, 3) for _ in range(words)) for _ in range(n)]


def test_bpe_equals_tiktoken_and_round_trips(spark, odd_docs, ranks):
    import tiktoken

    whole = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(odd_docs, ranks), ranks).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert list(memoryview(row.ids).cast("I")) == whole.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_bpe_memory_stays_bounded_and_keeps_words_in_use(ranks):
    kept = byte_bpe.Recent(100)
    encoder = byte_bpe.TextEncoder(ranks, {"words": kept, "pieces": byte_bpe.Recent(100)})
    first = encoder.encode("a often")
    for i in range(1000):
        assert encoder.encode(f"a often x{i}q")[:len(first)] == first
        assert len(kept.new) + len(kept.old) <= 200
    assert "often" in kept.new or "often" in kept.old
    assert "x0q" not in kept.new and "x0q" not in kept.old


def test_bpe_appends_and_edits(ranks):
    words, r = byte_bpe.Vocabulary(ranks), random.Random(1)
    for _ in range(200):
        old = bytes(r.choice(b"theing a") for _ in range(r.randint(0, 300)))
        start = r.randint(0, len(old))
        stop, new = r.randint(start, len(old)), bytes(r.choice(b"xthe ") for _ in range(r.randint(0, 5)))
        edited = byte_bpe.PrefixEncoding(words, old)
        edited.replace(start, stop, new)
        edited.append(b"ing")
        assert edited.ids() == byte_bpe.PrefixEncoding(words, old[:start] + new + old[stop:] + b"ing").ids()


@pytest.mark.parametrize("trie_bytes", [0, 1 << 20])
def test_exact_groups(spark, odd_docs, trie_bytes):
    docs = odd_docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    found = exact_dedup.owners(docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"), "digest"),
                               "largest", trie_bytes)
    groups = collections.defaultdict(list)
    for i, text in enumerate(ODD_TEXTS):
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(i)
    assert {r.digest: (r.keep_id, r.group_size) for r in found.collect()} == {k: (max(v), len(v)) for k, v in groups.items()}
    assert exact_dedup.exact_groups(odd_docs).where("kept").count() == len(groups)
    assert exact_dedup.exact_groups(odd_docs.limit(0)).count() == 0


def test_personal_data_equals_patterns():
    finder, r = personal_data.SpanFinder(), random.Random(4)
    parts = ["a", "@", "b.c", "1.2.3.4", ".", "1", "25", "+4", "-", " ", "4111111111111111", "é", "@x.y", "300", "0"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub(r"\D", "", text)
        return {"email": True, "ip": kind != "ip" or max(map(int, text.split("."))) < 256,
                "card": 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 14)))
        expected = {(m.start(), m.end(), kind) for kind, p in patterns.items() for m in re.finditer(p, text)
                    if valid(kind, m.group())}
        assert {s for s in finder.find(text) if s[2] in personal_data.BASE_KINDS} == expected, text


def test_personal_data_cues_and_masks(odd_docs):
    text = "Konto DE89 3704 0044 0532 0130 00, https://bob:secret@host.example/x"  # made up
    spans = personal_data.SpanFinder().find(text)
    assert personal_data.mask(text, spans) == "Konto <ACCOUNT>, <LOGIN>/x"
    assert personal_data.find_personal_data(odd_docs).where("size(spans) > 0").count() == 0


@pytest.mark.parametrize("text, masked", [  # all numbers are made up
    ("passport 123456789 was issued in Berlin.", "passport <ACCOUNT> was issued in Berlin."),
    ("IBAN DE89370400440532013000 please pay now", "IBAN <ACCOUNT> please pay now"),
    ("IBAN GB29 NWBK 6016 1331 9268 19 is ours", "IBAN <ACCOUNT> is ours"),
    ("ssn 123-45-6789 or so", "ssn <ACCOUNT> or so"),
    ("konto 12345678-Z und mehr", "konto <ACCOUNT> und mehr"),
    ("IBAN DE88370400440532013000 fails its check", "IBAN DE88370400440532013000 fails its check"),
])
def test_account_numbers_end_before_words(text, masked):
    assert personal_data.mask(text, personal_data.SpanFinder().find(text)) == masked


@pytest.mark.parametrize("cue", ["Tax ID ", "Account Number: ", "social security number ", "passport no. ", "İİ PassPort Nr.: ",
                                 "Kontonummer ", "SSN#"])
def test_account_cues_in_any_case(cue):
    text = f"{cue}123456789 is made up"
    assert personal_data.mask(text, personal_data.SpanFinder().find(text)) == f"{cue}<ACCOUNT> is made up"


def test_licences(spark):
    known = licences.known_digests(spark.createDataFrame(list(LICENCES), "licence string, text string"))
    docs = spark.createDataFrame([(1, "Copyright (c) 2020 Someone\n" + MIT.upper()), (2, "x\n* released under the  MIT Licence\ny"),
                                  (3, None), (4, "!!")], "doc_id long, text string")
    rows = {r.doc_id: (r.licence, r.notices) for r in licences.find_licences(docs, known).collect()}
    assert rows == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}


def test_long_licences(spark):
    """Entire licence files are found, also with the holder filled in, other line breaks or no appendix."""
    names = ["Apache-2.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    whole = {name: max((text for n, text in LICENCES if n == name), key=len) for name in names}
    apache = whole["Apache-2.0"]
    docs = [*whole.items(), ("filled in", apache.replace("[yyyy] [name of copyright owner]", "2020 Someone")),
            ("no appendix", apache[:apache.index("APPENDIX")]), ("a part", apache[:5000])]
    known = licences.known_digests(spark.createDataFrame(list(LICENCES), "licence string, text string"))
    found = licences.find_licences(spark.createDataFrame(docs, "doc_id string, text string"), known)
    assert {r.doc_id: r.licence for r in found.collect()} == {
        **{name: name for name in names}, "filled in": "Apache-2.0", "no appendix": "Apache-2.0", "a part": None}


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_scores_odd_texts(odd_docs):
    model = quality.PositiveUnlabelledModel(0.5, steps=50).fit(
        np.random.default_rng(0).normal(1, 1, (50, quality.N_FEATURES)), np.zeros((50, quality.N_FEATURES)))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd_docs, model).collect())


def test_near_duplicates(spark):
    base = texts(1, 40, 60)
    near = [re.sub(r"^\S+", "changed", t) for t in base[:20]]
    rows = list(enumerate(base + near + [base[0], None, "", "two words"]))
    found = {r.doc_id: r.class_id for r in near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = {i: i for i, _ in rows} | {40 + i: i for i in range(20)} | {60: 0, 62: 61}
    assert found == expected


def classes_by_all_pairs(rows: list[str]) -> list[int]:
    """The near-duplicate class of each text, by comparing all pairs."""
    bags = [collections.Counter(tuple(w[at:at + 5]) for at in range(len(w) - 4)) for w in map(str.split, rows)]
    classes = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    return classes


def test_near_duplicates_of_one_template(spark):
    """Copies of one text, each with its own changed words: links between copies are found as by comparing all pairs."""
    r, template = random.Random(7), texts(8, 1, 200)[0].split()
    rows = []
    for i in range(120):
        words = list(template)
        for at in r.sample(range(200), r.choice([1, 2, 3, 12])):
            words[at] = f"own{i}"
        rows.append((i, " ".join(words)))
    found = {x.doc_id: x.class_id for x in near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(classes_by_all_pairs([text for _, text in rows])))


def test_near_duplicates_linked_by_a_less_likely_pair(spark):
    """Many pairs are close to the limit, so the pair that links two classes is often not the one that looks most similar."""
    r, rows = random.Random(2), []
    for i in range(100):
        words = [f"w{at}" for at in range(200)]
        for at in r.sample(range(20, 60), 4):
            words[at] = f"own{i}"
        rows.append((i, " ".join(words)))
    found = {x.doc_id: x.class_id for x in near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(classes_by_all_pairs([text for _, text in rows])))


def test_likely_links_connect_a_bucket_with_few_pairs():
    r = np.random.default_rng(1)
    values = np.tile(r.integers(0, 256, 160, np.uint8), (50, 1))
    for row in values:
        row[r.choice(160, 20, False)] = r.integers(0, 256, 20)
    alone, both = np.arange(50), np.full(50, 2)
    assert len(near_text.likely_links(values, both, alone)) == 49
    assert len(near_text.likely_links(values, both, alone // 25)) == 1
    pairs = near_text.likely_links(values, alone % 2, alone)
    assert len(pairs) == 49 and (pairs.sum(1) % 2 == 1).all()


def test_signatures_estimate_weighted_similarity():
    elements = np.arange(300, dtype=np.uint64)
    a, b = np.ones(300, np.int64), np.ones(300, np.int64)
    a[:50], b[:50] = 9, 4
    sign = near_text.signatures([(elements, a), (elements, b)], 4096)
    assert abs((sign[0] == sign[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_near_vectors(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + r.normal(size=16) * 0.1).tolist(), i % 2) for i in range(400)]
    rows += [(400, rows[0][1], 0), (401, None, 0), (402, [0.0] * 16, 0), (403, rows[0][1], None), (404, [float("nan")] * 16, 0)]
    found = {x.vec_id: x.n_links for x in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    valid = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:401]]
    expected = {i: sum(j != i and k == label and v @ w >= 0.98 for j, w, k in valid) for i, v, label in valid}
    assert found == expected | dict.fromkeys(range(401, 405), 0)


def test_near_vectors_across_lists(spark, monkeypatch):
    """Links between several lists, with copies, and vectors that link with nothing."""
    r = np.random.default_rng(4)
    points = np.repeat(r.normal(size=(20, 6)), 15, 0) + r.normal(size=(300, 6)) * 0.15
    points[0, 2] = 0.0
    vectors = np.concatenate([points, points[::7]])
    vectors[300, 2] = -0.0  # still a copy of the first
    odd = [None, [], [0.0] * 6, [-0.0] * 6, [None] * 6, [None, *[1.0] * 5], [float("nan"), *[1.0] * 5],
           [float("inf"), *[1.0] * 5], [float("-inf"), *[1.0] * 5]]
    rows = [(i, v, 0) for i, v in enumerate([*vectors.tolist(), *odd, *odd])] + [(1000, points[0].tolist(), None)]
    quantiser = near_vectors.Quantiser
    monkeypatch.setattr(near_vectors, "Quantiser", lambda sample, lists: quantiser(sample, 7))
    found = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}

    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.98
    component = np.arange(len(units))
    while (lower := np.where(linked, component, len(units)).min(1)).tolist() != component.tolist():
        component = lower
    expected = {i: (int(linked[i].sum()) - 1, int(c), i == c) for i, c in enumerate(component)}
    assert found == expected | {i: (0, i, True) for i, *_ in rows[len(units):]}


def test_near_vectors_are_not_sorted_by_value(spark):
    """Results go back to the rows by a join that sorts them by a number first, not by label and vector."""
    rows = [(i, [1.0, i / 50], 0) for i in range(20)]
    result = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    sorted_by = set(re.findall(r"Sort \[(\w+)#", plan))
    assert "key" in sorted_by and not sorted_by & {"label", "vector"}


def test_near_vectors_of_two_lists_meet_once():
    r = np.random.default_rng(5)
    points = r.normal(size=(400, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    home, visits = near_vectors.Quantiser(points, 6).visits(points, 0.3)
    a, b = np.nonzero(near_vectors.squared_distances(points, points) <= 0.3 ** 2)
    times = visits[a, home[b]].astype(int) + visits[b, home[a]]
    assert set(times[home[a] != home[b]]) == {1} and set(times[home[a] == home[b]]) == {2}


def test_remove_repeats(spark):
    r, length = random.Random(5), 12
    parts = ["".join(r.choice("abc é") for _ in range(r.randint(5, 60))) for _ in range(8)]
    docs = {i: "".join(r.choice(parts)[r.randint(0, 20):] + "".join(r.choice("defgh") for _ in range(r.randint(0, 20)))
                       for _ in range(r.randint(0, 5))) for i in range(80)} | {80: "ab" * 40, 81: None}
    data = {i: (text or "").encode() for i, text in docs.items()}
    counts = collections.Counter(t[i:i + length] for t in data.values() for i in range(len(t) - length + 1))
    for row in repeated_text.remove_repeats(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), length=length).collect():
        text = data[row.doc_id]
        gone = {at for i in range(len(text) - length + 1) if counts[text[i:i + length]] > 1 for at in range(i, i + length)}
        assert bytes(row.kept) == bytes(b for at, b in enumerate(text) if at not in gone)


def test_remove_repeats_without_ids(spark):
    own = texts(12, 5, 300)
    rows = [(None, own[0]), (None, own[1] + own[2]), (1, own[2] + own[3]), (1, own[4]), (None, None)]
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert min(map(len, own)) > 400
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found) == sorted(
        [(0, own[0]), (0, own[1]), (1, own[3]), (1, own[4]), (0, "")])


def test_document_repeats_returns_remaining_text(spark, scratch):
    own, shared = texts(13, 3, 300), "x" + "".join(map(chr, range(0x100, 0x1C8)))  # 401 bytes
    short = shared[:200]  # 399 bytes, too short to go
    rows = [(1, own[0] + shared), (2, shared + own[1]), (3, short + own[2]), (4, None),
            (5, "é" + "".join(map(chr, range(0x400, 0x4C8)))), (6, "ũ" + "".join(map(chr, range(0x400, 0x4C8))))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    found = {r.doc_id: r for r in repeated_text.document_repeats(spark, scratch).collect()}
    assert {i: r.text for i, r in found.items()} == {1: own[0], 2: own[1], 3: short + own[2], 4: "", 5: "\ufffd", 6: "\ufffd"}
    assert found[5].kept_sha256 == hashlib.sha256("é".encode()[:1]).hexdigest()


def test_packing_keeps_every_id(spark, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer_path())
    rows = packing.pack(odd_docs, packing.default_tokenizer_path(), capacity=64).collect()
    for doc, text in enumerate(ODD_TEXTS):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc)
        ids = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    lengths = collections.Counter()
    for r in rows:
        lengths[r.sequence_id] += len(r.ids) // 4
    assert all(n <= 64 and n & n - 1 == 0 for n in lengths.values())


def test_word_tokenizer_encodes_the_forms_of_a_word_once():
    with open(packing.default_tokenizer_path(), encoding="utf-8") as file:
        tokenizer = packing.WordTokenizer(file.read())
    texts = ["Haus haus,\tHAUS...\nhaus", "", "J\u030c j\u030c İx it's. 'S x\x1cy a\u00a0b c\u2003d", " ...", "... \u0301a É.é ×. ß!?",
             "<|endoftext|> 12a ½. \u0958\u0915 a\u0338. \"'s'\" don't' \u00bb.", "x" * 70, ".", "Σας ΣΑΣ. 東京都。 "]
    assert tokenizer.encode([]) == [] and tokenizer.encode([b"", b""]) == [b"", b""]
    for some in (texts[:1], texts, texts[::-1]):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode([text.encode() for text in some])] == [
            tokenizer.tokenizer.encode(text, add_special_tokens=False).ids for text in some]
        if some == texts[:1]:
            assert set(tokenizer.words.new) == {" ", " haus", ",", "..."}
    assert " " + "x" * 70 not in tokenizer.words.new


def test_fill_is_closest_to_capacity():
    assert packing.fill({7: 3, 5: 1}, 20) == {7: 2, 5: 1}
    assert packing.fill({30: 2}, 20) == {}


def test_main_text():
    html = ("<nav>menu</nav><article><h1>T &amp; U</h1><p>One<br>two <b>bold</b><p>Three</article>"
            "<div class='comments'><p>nice</p></div><footer>f</footer>")
    assert main_text.main_text(main_text.parse(html)) == "T & U\n\nOne two bold\n\nThree"
    assert main_text.main_text(main_text.parse("")) == ""


def main_texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"https://host.example/{i}", html) for i, html in enumerate(pages)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [row.text for row in found.orderBy("page_id").collect()]


def test_template_is_what_pages_share(spark):
    own = texts(7, 5)
    pages = [f"<body><div><p>Always here</p><p>{text}</p></div></body>" for text in own]
    assert main_texts(spark, pages) == own
    assert main_texts(spark, pages[:3] + pages[:1]) == [f"Always here\n\n{text}" for text in own[:3] + own[:1]]


def test_template_of_each_layout(spark):
    """Each layout has a template of its own, behind many elements or deep in others; a page of no layout changes nothing."""
    own = texts(9, 21)
    many, deep = "<p></p>" * 300, "<div>" * 60
    pages = [f"<body><div class='a'>{many}<p>First kind</p><p>{text}</p></div></body>" for text in own[:10]]
    pages += [f"<body><section>{deep}<p>Second kind</p><p>{text}</p></section></body>" for text in own[10:20]]
    assert main_texts(spark, [*pages, f"<body><p>{own[20]}</p></body>"]) == own


def test_article_parts_with_odd_class_names():
    """Prose stays whatever its class; lists of links and site headers go."""
    html = ("<div class='particles'><header><p>site</p></header></div><article><header><h1>T</h1></header>"
            "<div class='search-results'><p>A long sentence with <a href='x'>one link</a>.</p></div>"
            "<ul class='related'><li><a href='a'>Other</a></li><li><a href='b'>Another</a></li></ul></article>")
    assert main_text.main_text(main_text.parse(html)) == "T\n\nA long sentence with one link."
    assert main_text.main_text(main_text.parse(html.replace("article", "section"))) == "A long sentence with one link."


def test_tree_matching():
    """The aligned elements are as many as in the plain recursive definition, on random trees."""
    r = random.Random(5)

    def tree(depth):
        kids = "".join(tree(depth - 1) for _ in range(r.randint(0, 4))) if depth else ""
        return "<{0}>{1}</{0}>".format(r.choice(("div", "section", "ul")), kids)

    def matched(node, place):
        if node.tag != place.tag:
            return 0
        best = [0] * (len(place.kids) + 1)
        for run in node.runs:
            row = [0]
            for j, kid in enumerate(place.kids):
                row.append(max(best[j + 1], row[j], best[j] + matched(run[0], kid)))
            best = row
        return 1 + best[-1]

    for _ in range(200):
        page, other = main_text.parse(tree(4)), main_text.parse(tree(4))
        wrapper = main_text.read_outline(main_text.outline(other))
        assert wrapper.shape == other.shape
        main_text.align(page, wrapper)
        places, waiting = [], [page]
        while waiting:
            node = waiting.pop()
            places.append(node.place)
            waiting += (run[0] for run in node.runs)
        aligned = [place for place in places if "/" not in place]
        assert len(aligned) == len(set(aligned)) == matched(page, wrapper)
    main_text.align(main_text.parse("<div>" * 5000 + "x"), main_text.read_outline(main_text.outline(main_text.parse("<div>" * 4000))))


def test_same_text_in_another_place_is_content(spark):
    """What all pages have in one place is template there, not where one page says it too."""
    own = texts(11, 6)
    pages = [f"<body><div><h3>Always here</h3><div><p>{text}</p></div></div></body>" for text in own]
    pages[0] = pages[0].replace("</p>", "</p><p>Always here</p>")
    assert main_texts(spark, pages) == [own[0] + "\n\nAlways here", *own[1:]]


def test_open_pairs_are_compared_once_and_exactly():
    """Over all bands, each pair of a bucket is open in at most one; shared occurrences decide exactly."""
    r = np.random.default_rng(2)
    marks = np.tile(r.integers(0, 256, near_text.REGISTERS, np.uint8), (30, 1))
    for row in marks:
        row[r.choice(near_text.REGISTERS, 20, False)] = r.integers(0, 256, 20)
    seen = collections.Counter()
    for band in range(near_text.BANDS):
        pairs = near_text.OpenPairs(band, np.full(30, 2), np.arange(30), [row.tobytes() for row in marks])
        own = marks[:, band * near_text.BAND_ROWS:(band + 1) * near_text.BAND_ROWS]
        seen.update((i, int(j)) for i in range(29) for j in pairs.of(i) if (own[i] == own[j]).all())
    assert set(seen.values()) == {1} and len(seen) > 400
    present = np.zeros(20, bool)
    texts = [np.arange(8), np.arange(10), np.arange(2, 12), np.arange(1)]
    assert near_text.similar(np.arange(10), texts, present).tolist() == [True, True, False, False] and not present.any()


def test_long_runs_of_digits(spark):
    """More digits than Python turns into a number; made up."""
    finder = personal_data.SpanFinder()
    assert [s[2] for s in finder.find("0" * 5000 + "1.2.3.4")] == ["ip"]
    assert finder.find("7" * 5000 + ".2.3.4") == []


def test_licences_of_rows_without_ids(spark):
    known = licences.known_digests(spark.createDataFrame(list(LICENCES), "licence string, text string"))
    docs = spark.createDataFrame([(None, MIT), (None, "released under the MIT licence"), (None, None), (1, "x"), (1, "x")],
                                 "doc_id long, text string")
    found = licences.find_licences(docs, known).collect()
    assert sorted(((r.doc_id, r.licence, r.notices) for r in found), key=str) == sorted(
        [(None, "MIT", []), (None, "MIT", ["MIT"]), (None, None, []), (1, None, []), (1, None, [])], key=str)
    assert licences.find_licences(docs.limit(0), known).count() == 0
