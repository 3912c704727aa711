"""Operators for training text, on small invented rows that include odd ones."""

from __future__ import annotations

import hashlib
import io
import os
import random
import struct

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from quarry.llm import (
    decontaminate,
    host_reputation,
    html_text,
    language_model,
    mixing,
    near_duplicates,
    token_files,
    toxicity,
    vector_search,
    warc,
)

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "si", "to") for b in ("", "da", "fe", "gi", "ho", "ju")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    rows = [
        (1, base, "a"), (2, base, "b"), (3, base.replace("bada", "kefe", 1), None), (4, prose(2, 300), "a"),
        (5, None, "a"), (6, "", "b"), (7, "one", None), (8, prose(3, 20_000), "b"), (9, prose(4, 40) + " " + base[:300], "a"),
    ]
    # Columns whose names clash with those the operators work with.
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"copies": F.lit(7), "class_id": F.lit("x"), "words": F.lit(1.5), "a b": F.lit(0)}
    )


def test_near_copies(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_copies_within_a_template(spark):
    # Sixty made-up forms are 0.77 alike; two and two share twelve more words, which makes them 0.82 alike.
    template = prose(50, 352)
    rows = [(i, f"{template} {prose(1000 + i // 2, 12)} {prose(2000 + i, 40)}") for i in range(60)]
    forms = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(forms).collect()}
    assert classes == {i: i - i % 2 for i in range(60)}


def test_dart_signatures_estimate_weighted_similarity():
    elements = np.array([1, 2, 3, 4, 1, 2, 3, 5], np.uint64)
    weights = np.array([3.0, 1.5, 0.5, 2.0, 3.0, 0.5, 0.5, 1.0])
    signature = near_duplicates.dart_signatures(elements, np.repeat([0, 1], 4), weights, 2, 4000)
    assert abs((signature[0] == signature[1]).mean() - 4.0 / 8.0) < 0.04


def test_mix_reaches_its_targets(spark, docs):
    many = spark.createDataFrame([(i, prose(i, 5 + i % 90), "pqr"[i % 3]) for i in range(600)], "doc_id long, text string, source string")
    rows = mixing.copies_for_targets(many).toPandas()
    assert sorted(rows.groupby("source").target.first().round(3) / rows["size"].sum()) == pytest.approx([1 / 8, 2 / 8, 5 / 8], abs=1e-3)
    taken = (rows.copies * rows["size"]).groupby(rows.source).sum()
    assert ((taken - rows.groupby("source").target.first()).abs() <= 95).all()
    again = mixing.copies_for_targets(many.repartition(7, "text")).toPandas()
    assert dict(zip(rows.doc_id, rows.copies)) == dict(zip(again.doc_id, again.copies))
    odd = mixing.copies_for_targets(docs).toPandas().set_index("doc_id")
    assert odd.copies[5] == odd.copies[6] == 0 and odd.copies.max() <= 3
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == odd.copies.sum()
    assert mixing.copies_for_targets(docs.limit(0)).count() == 0


def test_mix_takes_rows_without_id(spark):
    rows = [(None if i % 2 else i // 4, prose(i, 5 + i % 7), (None, "p", "q")[i % 3]) for i in range(120)]
    some = spark.createDataFrame(rows, "doc_id long, text string, source string")
    counted = mixing.copies_for_targets(some).groupBy("source").agg(F.sum(F.col("copies") * F.col("size"))).collect()
    words = F.size(F.split("text", " "))
    mixed = mixing.mix(some)
    assert mixed.where("doc_id IS NULL").count() > 0
    assert {tuple(r) for r in mixed.groupBy("source").agg(F.sum(words)).collect()} == {tuple(r) for r in counted}


def test_benchmark_passages(spark, docs):
    base = prose(1, 200).split()
    items = [(1, " ".join(base[20:35]).upper()), (2, prose(99, 30)), (3, None), (4, "ONE"), (10, " ".join(base[20:35])), (5, "..")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_contamination(docs, items).collect()}
    assert len(found) == 9 and found[1].n_hit == 15 and found[1].items == ["1", "10"]
    assert (found[7].n_words, found[7].n_hit, found[7].items) == (1, 1, ["4"])
    assert found[5].n_words == found[6].n_words == found[4].n_hit == 0
    clean = decontaminate.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and {4, 5, 6, 8} <= {r.doc_id for r in clean.collect()}
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 9


def test_toxicity_grades(spark):
    # Made-up insults stand in for toxic words; three grades share one set of weights.
    rows = [(i, prose(i, 60) + " grumblo" * (i % 3 > 0) + " vilefax" * (i % 3 > 1), i % 3) for i in range(300)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, grade int"))
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    mild, bad = model.severity(prose(900, 60) + " Grumblo!"), model.severity(prose(901, 60) + " grumblo vilefax")
    assert model.severity(prose(902, 60)) < 0.5 < mild < 1.5 < bad
    scored = toxicity.score_toxicity(spark.createDataFrame([(1, None, 5)], "doc_id long, text string, severity int"), model)
    assert scored.columns == ["doc_id", "text", "severity"] and scored.first().severity < 0.5
    texts = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (3, "c"), (4, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, None), (5, 1)], "doc_id long, grade int")
    labelled = toxicity.labelled_texts(texts, labels)
    assert sorted((r.doc_id, r.grade) for r in labelled.collect()) == [(1, 0), (2, 1), (3, 1), (3, 1)]
    assert toxicity.labelled_texts(texts.distinct(), labels, 2).count() == 2
    empty = toxicity.fit_toxicity(spark.createDataFrame([], "doc_id long, text string, grade int"))
    assert empty.severity("anything") == 0


def test_trie_probabilities(spark, docs):
    grams, _ = language_model.text_grams(["the", "then that", "a", "the thé", None])
    levels = language_model.build_levels(*np.unique(grams, return_counts=True))
    # All bytes are distinct outcomes after any context, known or not.
    for context in (b"\n\n\n\n\n\n", b"\n\n\n\nth", b"xxxthe", b"xxxxxx"):
        after = np.array([int.from_bytes(context + bytes([b])) for b in range(256)], np.uint64)
        assert (10 ** language_model.score_grams(after, levels)).sum() == pytest.approx(1)
    scored = language_model.score_texts(docs.withColumn("held_out", F.col("doc_id") == 4)).toPandas().set_index("doc_id")
    assert len(scored) == 9 and scored.n_tokens[5] == scored.n_tokens[6] == 1
    assert scored.n_tokens[4] == 301 and (scored.score < 0).all()
    assert scored.score[4] > -301 * 3  # far better than the 3 bytes and more per word would cost evenly


def test_trie_keeps_rare_contexts(spark, monkeypatch):
    # A made-up name stands twice in four million bytes.
    rows = [(1, "ba ke li mo " * 340_000, False), (2, "qzxjvk", False), (3, "qzxjvk", False), (4, "qzxjvk", True), (5, "kvjxzq é", True)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    scores = {r.doc_id: r.score for r in language_model.score_texts(texts).collect()}
    assert scores[4] > -3 and scores[5] < -20
    # Grams looked up by join score the same as broadcast ones.
    monkeypatch.setattr(language_model, "GRAM_SHARE", 0.01)
    monkeypatch.setattr(language_model, "STEP", 10)
    assert {r.doc_id: r.score for r in language_model.score_texts(texts).collect()} == pytest.approx(scores)


def test_trie_contexts_cross_words(spark):
    rows = [(1, "to be or so " * 50, False), (2, "to be or so to be or so", True), (3, "so or be to so or be to", True)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    scores = {r.doc_id: r.score for r in language_model.score_texts(texts).collect()}
    assert scores[2] > scores[3] + 5


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "é text " * 40
    rows = [(3, "http://x.test/\n", page), (2, None, page), (5, "u", None), (7, "u", ""), (9, "v", "short"), (8, "v", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert len(got) == 6 and got[3].record_type == "revisit" and got[3].refers_to == 2 and got[3].payload is None
    assert got[3].payload_bytes == len(page.encode()) and bytes(got[2].payload).decode() == page
    assert got[9].record_type == got[8].record_type == "response"
    assert got[5].payload_digest == hashlib.sha256(b"").hexdigest()
    path = archives.first().path
    data = open(path, "rb").read()
    (tmp_path / "cut.warc.zst").write_bytes(data[:-3])
    with open(tmp_path / "cut.warc.zst", "rb") as cut, pytest.raises(ValueError):
        list(warc.read_records(cut))
    with pytest.raises(ValueError):
        warc.decode_record(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n")


@pytest.mark.parametrize("top", [0, 1, 50, 49_407, 2**32, 2**60 - 1])
@pytest.mark.parametrize("n", [0, 1, 1023, 1025, 5000])
def test_packed_ids_round_trip(top, n):
    draw = np.random.default_rng(n)
    ids = draw.integers(0, top, n, np.uint64, endpoint=True) >> draw.integers(0, 60, n, np.uint64)
    assert (token_files.unpack(*token_files.pack(ids), n) == ids).all()


def test_token_files(docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(docs.unionByName(docs.where("doc_id = 7")), path, str(tmp_path / "t"))
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [1, 2, 3, 4, 5, 6, 7, 7, 8, 9]
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for row in rows:
        assert row.ids == [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 1] and row.start == start
        start += row.n_tokens
    odd = "x² <|endoftext|>y é é İI ΟΔΟΣ. a b 日本語テキスト don't 12,345 😀👍🏽 w​w ß, é."
    ids, _ = token_files.WordEncoder(path).encode([odd], 1)
    assert ids.tolist() == [*tokenizer.encode(odd, add_special_tokens=False).ids, 1]
    with open(tmp_path / "bad", "wb") as bad:
        bad.write(struct.pack("<8s4Q", b"TOKIDS00", 0, 0, 0, 0))
    with open(tmp_path / "bad", "rb") as bad, pytest.raises(ValueError):
        list(token_files.read_blocks(bad))


@pytest.mark.parametrize("most", [0, 3, 1000])
def test_each_word_of_a_batch_is_encoded_once(most):
    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, pieces = token_files.WordEncoder(path, most), []
    plain = encoder.model
    encoder.model = type("Counted", (), {"tokenize": lambda _, piece: pieces.append(piece) or plain.tokenize(piece)})()
    texts = ["  Harbour lights, harbour lights. ", None, "", "Été lights,\tlights\n", "\u00a0 x", "lights " * 500]
    for _ in range(2):
        pieces.clear()
        ids, lengths = encoder.encode(pa.array(texts), 1)
        want = [[*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]
        assert ids.tolist() == sum(want, []) and lengths.tolist() == list(map(len, want))
        assert pieces.count("lights") <= 1


def test_rules_and_reputation(spark):
    urls = [
        "http://Shop.COM/x", "http://shop.com", "https://example.com/en/1", "http://www.example.com/en/1?x", "http://a.net/fr/",
        "http://bad.org/1", "http://good.org/1", None, "no address", "http://knet/fr/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(3))
    seen = [("bad.org", True)] * 60 + [("good.org", False)] * 60 + [("few.org", True)] + [(None, True), ("x.org", None)]
    reputation = host_reputation.host_reputation(spark.createDataFrame(seen, "host string, bad boolean"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_urls(pages, reputation).collect()}
    assert got[0] == ("shop.com", "/x", "com/", "allow") and got[1][2] is None
    assert got[2][2:] == ("example.com/en/", "block") and got[3][2:] == ("www.example.com/en/", "allow")
    assert got[4][2:] == ("net/fr/", "block") and got[9][2] is None
    assert got[5][3] == "block" and got[6][3] == "allow" and got[7] == got[8] == ("", "", None, "allow")
    lower = {r.host: r.lower for r in reputation.collect()}
    assert set(lower) == {"bad.org", "good.org", "few.org"} and lower["few.org"] < 0.5


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-300, 300, (700, 40))
    vectors[100:120] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [None] * 40), (903, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.nearest_vectors(frame.where("vec_id % 50 = 0"), frame).collect()}
    for q in range(0, 700, 50):
        best = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert len(got) == 70


def test_main_text():
    article = "The cat sat on the mat and it was the best of all the mats that we have ever seen in this house."
    page = (
        "<html><head><title>T</title><script>var t='</p>';</script></head><body><header>Top of the site</header>"
        f"<nav><a href=/a>Menu</a></nav><p class='cookie-notice'>We use cookies<article><h1>A &amp; B</h1><p>{article}<br>Yes.<p>So.</p>"
        f"<section class='comments'><p>{article}</p></section><form>{article}</form></article><footer>{article}</footer>"
    )
    assert html_text.main_text(page) == f"A & B\n{article} Yes.\nSo."
    plain = f"<div><a href=x>Home and more</a></div><div>Short</div><p>{article * 3}</p><div>The end.</div>"
    assert html_text.main_text(plain).endswith("The end.") and "Home" not in html_text.main_text(plain)
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


def test_main_text_inside_hinted_wrappers():
    article = "The cat sat on the mat and it was the best of all the mats that we have ever seen in this house. " * 3
    comments = f"<div id='comments'><article class='comment-body'><p>I saw it. {article}</p></article></div>"
    text = f"<h1>Cats</h1><p>{article}</p>"
    for page in (
        f"<div class='content-sidebar-wrap'><p>Menu</p><article>{text}</article>{comments}</div>",
        f"<div class='with-comments'>{text}{comments}</div>",
        f"<main class='has-sidebar'>{text}</main>",
        f"{text}{comments}",
    ):
        assert html_text.main_text(page).endswith(f"Cats\n{article.strip()}"), page


def test_vectors_in_several_groups(spark, monkeypatch):
    rows = [(i, [i % 7, -i % 5, i % 3]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    whole = sorted(vector_search.nearest_vectors(table, table, 3).collect())
    monkeypatch.setattr(vector_search, "QUERIES_PER_PASS", 25)
    assert sorted(vector_search.nearest_vectors(table, table, 3).collect()) == whole and len(whole) == 180


def test_archives_with_other_dictionaries_and_odd_ids(spark, tmp_path):
    records = [warc.encode_record(i, "u", b"x" * i, hashlib.sha256(b"x" * i).hexdigest(), None, "1970") for i in (5, 500)]
    plain = b"".join(map(zstandard.ZstdCompressor().compress, records))
    assert list(warc.read_records(io.BytesIO(plain))) == records
    raw = prose(1, 500).encode()
    with_dictionary = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(raw))
    packed = zstandard.ZstdCompressor().compress(raw)
    head = struct.pack("<II", warc.DICTIONARY_MAGIC, len(packed)) + packed
    assert list(warc.read_records(io.BytesIO(head + b"".join(map(with_dictionary.compress, records))))) == records
    assert list(warc.read_records(io.BytesIO(b""))) == []
    page = prose(2, 100)
    rows = [(None, page), (None, page), (3, page), (4, page), (4, "short"), (4, page + "!")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "'u' url", "html")
    got = warc.read_archives(warc.write_archives(pages, str(tmp_path / "w"))).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.refers_to) for r in got if r.refers_to is not None) == [(4, len(page), 3)]
    assert len(got) == 6 and sum(r.page_id is None and bytes(r.payload).decode() == page for r in got) == 2
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "e"))).count() == 0
