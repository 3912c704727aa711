"""Ranked search against a scan of all documents, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or "")))


def scanned(items, documents, k):
    held = [(doc_id, found) for doc_id, text in documents if (found := terms(text))]
    total, length = len(held), sum(f.total() for _, f in held)
    frequency = Counter(t for _, found in held for t in found)
    wanted = {}
    for item_id, text in items:
        if item_id is not None:
            wanted.setdefault(item_id, set()).update(terms(text))
    rows = []
    for item_id, asked in wanted.items():
        scores = []
        for doc_id, found in held:
            m = 50 + 50 * found.total() * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * m))
                for t in asked
                if found[t]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=lambda r: r[:2])


def test_equals_a_scan(spark):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "naïve", "x-y", "don't", "漢字"]
    weights = [1 / (i + 1) for i in range(len(words))]
    documents = [(i, " ".join(draw.choices(words, weights, k=draw.choice([1, 5, 40, 200])))) for i in range(400)]
    documents += [(i, documents[3][1]) for i in range(400, 480)]  # copies, which tie
    documents += [(500, None), (501, ""), (502, "!?"), (7, "w1 w2"), (None, "w3 W3 w59"), (503, "w0 " * 50_000)]
    items = [(i, " ".join(draw.choices(words, k=8))) for i in range(12)] + [(20, None), (21, "nowhere"), (None, "w1"), (3, "w5 W5"), (22, documents[3][1])]
    found = spark.createDataFrame(documents, "doc_id long, text string").withColumns({"term": F.lit(1), "rank": F.lit("a b")})
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("segment", F.lit(0))
    got = rank_documents(asked, found.repartition(3), k=10, segment_bytes=5_000)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == scanned(items, documents, 10)
    assert rank_documents(asked, found.limit(0)).count() == 0
    assert rank_documents(asked.limit(0), found).count() == 0
