"""Packing against the true optimum of small cases, and a round trip of all ids."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.packing import best_fit, complete_bins, fewest, pack, packed_sequences, token_pieces


def optimum(sizes, room):
    """Fewest bins, by trying every bin for every piece."""
    sizes, best = sorted(sizes, reverse=True), len(sizes)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(sizes):
            best = len(free)
            return
        for room_left in {r for r in free if r >= sizes[i]}:
            at = free.index(room_left)
            place(i + 1, [*free[:at], room_left - sizes[i], *free[at + 1 :]])
        place(i + 1, [*free, room - sizes[i]])

    place(0, [])
    return best


def test_fewest_sequences():
    draw, improved = random.Random(3), 0
    for case in range(400):
        room = draw.choice([10, 20, 50, 100])
        low, high = (1, room) if case % 2 else (room // 5, room // 2 + 3)
        sizes = [draw.randint(low, high) for _ in range(draw.randint(0, 11))]
        counts, least = Counter(sizes), optimum(sizes, room)
        plan = complete_bins(counts, room)
        used = Counter()
        for filling, times in plan:
            assert sum(s * n for s, n in filling.items()) <= room
            used.update({s: n * times for s, n in filling.items()})
        assert used == counts
        assert fewest(counts, room) <= least == sum(times for _, times in plan)
        improved += sum(times for _, times in best_fit(counts, room)) > least
    assert improved  # best fit alone does not always do


def test_all_ids_are_packed_once(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    draw = random.Random(5)
    texts = ["".join(draw.choices("aeé 漢1'\n.", k=draw.randint(0, 300))) for _ in range(80)]
    texts += [None, "", "a<|endoftext|>b", "word " * 3000, "same", "same", "same", " " * 1_000_000 + "x"]
    rows = [(i if i % 9 else None, text) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumn("length", F.lit("x"))
    pieces = token_pieces(documents, file, room=64, end_id=2).withColumns({"size": F.lit(0), "offset": F.lit("y"), "row": F.lit(None)})
    packed = pack(pieces, room=64)
    packed.cache()
    sequences = {r.sequence_id: r.ids for r in packed_sequences(packed).collect()}
    assert sorted(sequences) == list(range(len(sequences))) and max(map(len, sequences.values())) <= 64
    parts = [r for r in packed.collect() if r.doc_id is not None]
    for r in parts:
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids
        assert r.length == 64 or r.piece == 0
    assert sum(map(len, sequences.values())) == packed.agg(F.sum("length")).first()[0]
    by_document = {}
    for r in sorted(parts, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_document.setdefault(r.doc_id, []))
        by_document[r.doc_id] += r.ids
    assert by_document == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows if i is not None}
    assert pack(pieces.limit(0), room=64).count() == 0
    with pytest.raises(ValueError, match="1 to 10"):
        pack(pieces, room=10)
