"""Ranked lexical search with range-maximum tables over posting lists.

Documents are indexed in segments of bounded size.  A posting list names the documents of a
segment that hold a term, with the share of the score it gives to each.  A sparse table per list tells the
greatest share between any two documents at once, so the sum of these maxima bounds what
any document of an interval can score.  The search opens the most promising intervals first, scores the
document with the greatest single share in each, splits the interval there, and ends when no
interval left can reach the best documents found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Bytes of text after which a segment is closed, and items searched together in one group.
SEGMENT_BYTES = 32 << 20
ITEMS_PER_BLOCK = 1_000
#: Intervals opened at once: few at first, while the best scores are still unknown.
FIRST_WIDTH, LAST_WIDTH = 8, 1_024

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: bytes.translate table: A-Z lower-cased, ASCII other than letters and digits made blanks.
_FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: Column) -> Column:
    """The distinct terms of ``text``: runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased."""
    pieces = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_distinct(F.filter(pieces, lambda term: term != ""))


_LISTS = pa.schema(
    [("segment", pa.string()), ("term", pa.string()), ("documents", pa.int64()), ("terms", pa.int64()),
     ("ids", pa.list_(pa.int64())), ("places", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]
)


def _segment(name: str, ids: list[int | None], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """One row for the documents, without a term, and one per posting list.

    Documents are ordered by length: neighbours then get similar scores, which keeps bounds tight.
    """
    words = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string()))
    owner = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy())
    words = words.flatten()
    real = pc.not_equal(words, "")
    owner, words = owner[real.to_numpy(zero_copy_only=False)], words.filter(real).dictionary_encode()
    lengths = np.bincount(owner, minlength=len(texts))
    order = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]  # those without a term come first
    if not len(order):
        return
    place = np.zeros(len(texts), np.int64)
    place[order] = np.arange(len(order))
    key, counts = np.unique(words.indices.to_numpy() * np.int64(len(order)) + place[owner], return_counts=True)
    size = np.bincount(key // len(order), minlength=len(words.dictionary))
    ends = np.cumsum(size)
    places, counts = (key % len(order)).astype(np.int32), counts.astype(np.int32)
    head = {
        "segment": name, "documents": len(order), "terms": int(lengths.sum()),
        "ids": [ids[i] for i in order], "counts": lengths[order],
    }
    yield pa.RecordBatch.from_pylist([head], _LISTS)
    for start in range(0, len(size), 50_000):
        part = slice(start, start + 50_000)
        n, first = len(size[part]), ends[start] - size[start]
        offsets = pa.array(np.concatenate([[0], ends[part] - first]).astype(np.int32))
        inside = slice(first, ends[part][-1])
        columns = [
            pa.array([name] * n), words.dictionary[part], pa.array(size[part]), pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(places[inside])),
            pa.ListArray.from_arrays(offsets, pa.array(counts[inside])),
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=_LISTS)


def posting_lists(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The index of all ``documents`` (doc_id, text), written and read back.

    Each task indexes the documents it reads, so nothing is shuffled.  Per segment there is a row
    without term for its documents (ids, counts: their lengths) and one per term (places among them, counts there).
    Documents without a term, null ones included, are not in the index.
    """
    ship_package(documents.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, closed, held = TaskContext.get().partitionId(), 0, 0
        ids: list[int | None] = []
        texts: list[bytes] = []
        for batch in batches:
            text = batch.column("text")
            for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                ids.append(doc_id)
                texts.append((text[row].as_py() or b"").translate(_FOLD))
                held += len(texts[-1])
                if held >= segment_bytes:
                    yield from _segment(f"{part}-{closed}", ids, texts)
                    closed, held, ids, texts = closed + 1, 0, [], []
        if texts:
            yield from _segment(f"{part}-{closed}", ids, texts)

    schema = "segment string, term string, documents bigint, terms bigint, ids array<bigint>, places array<int>, counts array<int>"
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return written(texts.mapInArrow(index, schema), "posting-lists")


class RangeMaxima:
    """Posting lists laid end to end, with sparse tables that find the greatest share in any range of a list."""

    def __init__(self, lists: list[np.ndarray], shares: list[np.ndarray], documents: int):
        sizes = np.array([len(x) for x in lists], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.documents = documents
        self.places = np.concatenate(lists).astype(np.int64)
        self.shares = np.concatenate(shares)
        # Ascending over all lists: one binary search finds a document in any of them.
        self.keys = np.repeat(np.arange(len(lists)), sizes) * documents + self.places
        # tables[j, i]: where the greatest of the 2**j shares from i on lies.
        levels = int(sizes.max()).bit_length()
        self.tables = np.zeros((levels, len(self.places)), np.int32)
        self.tables[0] = np.arange(len(self.places))
        for j in range(1, levels):
            step = 2 ** (j - 1)
            left, right = self.tables[j - 1, :-step], self.tables[j - 1, step:]
            self.tables[j, :-step] = np.where(self.shares[right] > self.shares[left], right, left)

    def largest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position and value of the greatest share in every range; the value is 0 where it is empty."""
        empty = end <= start
        level = np.frexp((end - start + empty).astype(np.float64))[1] - 1
        left = self.tables[level, np.minimum(start, len(self.places) - 1)]
        right = self.tables[level, np.maximum(end - (1 << level), 0)]
        a, b = self.shares[left], self.shares[right]
        return np.where(b > a, right, left), np.where(empty, 0, np.maximum(a, b))


def search_segment(index: RangeMaxima, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents that score at least as much as the ``k``-th best, for one item's lists."""
    start, end = index.starts[terms][:, None], index.ends[terms][:, None]  # terms x intervals
    found, scores = [np.zeros(0, np.int64)], np.zeros(0, np.int64)
    floor, width = 1, FIRST_WIDTH

    def bounded(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        position, value = index.largest(start, end)
        top = position[value.argmax(axis=0), np.arange(value.shape[1])]
        return start, end, value.sum(axis=0), index.places[top]

    start, end, bound, split = bounded(start, end)
    while True:
        alive = bound >= floor
        if not alive.all():
            start, end, bound, split = start[:, alive], end[:, alive], bound[alive], split[alive]
        if not len(bound):
            return np.concatenate(found), scores
        if len(bound) > width:
            chosen = np.zeros(len(bound), bool)
            chosen[np.argpartition(bound, len(bound) - width)[-width:]] = True
        else:
            chosen = np.ones(len(bound), bool)
        here_start, here_end, document = start[:, chosen], end[:, chosen], split[chosen]
        at = np.searchsorted(index.keys, terms[:, None] * index.documents + document)
        inside = np.minimum(at, len(index.keys) - 1)
        hit = (at < here_end) & (index.places[inside] == document)
        score = np.where(hit, index.shares[inside], 0).sum(axis=0)
        good = score >= floor
        found.append(document[good])
        scores = np.concatenate([scores, score[good]])
        if len(scores) >= k:
            floor = max(floor, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
            if len(scores) > 4 * k:
                stay = scores >= floor
                found, scores = [np.concatenate(found)[stay]], scores[stay]
        halves = bounded(np.hstack([here_start, at + hit]), np.hstack([at, here_end]))
        rest = ~chosen
        start, end, bound, split = (
            np.concatenate([old[..., rest], new], axis=-1) for old, new in zip((start, end, bound, split), halves, strict=True)
        )
        width = min(2 * width, LAST_WIDTH)


def rank_documents(items: DataFrame, documents: DataFrame, k: int = 50, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The ``k`` best ``documents`` (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A term t of the item gives a document with tf occurrences weight(t) * (10^9 tf div (10^3 tf + 20 m)), where m is
    50 plus 50 times the document's length over the mean one, and weight(t) = floor(1000 ln((2N+2) / (2df+1))).
    Only scores above 0 count.  Equal scores go by ascending doc_id, null last.  Null texts have no terms; rows with
    equal item_id are one item with the terms of all; items without id are left out.  Repeated documents each take a rank.
    Every segment is searched on its own by groups of ``ITEMS_PER_BLOCK`` items, so a group holds at most one segment,
    however common a term is.
    """
    lists = posting_lists(documents, segment_bytes)
    total, length = lists.where("term IS NULL").agg(F.sum("documents"), F.sum("terms")).first()
    total, length = total or 0, length or 1
    asked = items.where("item_id IS NOT NULL").select("item_id", F.explode(terms_of(F.col("text"))).alias("term")).distinct()
    blocks = -(-asked.select("item_id").distinct().count() // ITEMS_PER_BLOCK) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("block")
    found_in = lists.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total + 2) / (2 * F.col("df") + 1)))
    vocabulary = (
        asked.groupBy("term", block)
        .agg(F.collect_list("item_id").alias("items"))
        .join(found_in, "term")
        .select("term", "block", weight.alias("weight"), "items")
        .where("weight > 0")
    )
    wanted = lists.drop("documents", "terms").join(written(vocabulary, "item-terms"), "term")
    heads = lists.where("term IS NULL").drop("documents", "terms").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )

    def search(group: pa.Table) -> pa.Table:
        is_head = pc.is_null(group.column("term"))
        head, group = group.filter(is_head), group.filter(pc.invert(is_head))
        ids = head.column("ids").combine_chunks().flatten()
        counts = head.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        norm = 20 * (50 + 50 * counts * total // length)
        lists, shares, terms = [], [], {}
        columns = (group.column(c) for c in ("places", "counts", "weight", "items"))
        for number, (places, tf, weight, items) in enumerate(zip(*columns, strict=True)):
            places, tf = places.values.to_numpy(), tf.values.to_numpy().astype(np.int64)
            lists.append(places)
            shares.append(weight.as_py() * (10**9 * tf // (1000 * tf + norm[places])))
            for item in items.as_py():
                terms.setdefault(item, []).append(number)
        results = []
        index = RangeMaxima(lists, shares, len(ids)) if lists else None
        for item, numbers in terms.items():
            places, scores = search_segment(index, np.array(numbers), k)
            table = pa.table({"item_id": pa.array([item] * len(places), pa.int64()), "doc_id": ids.take(pa.array(places)), "score": scores})
            results.append(table.sort_by([("score", "descending"), ("doc_id", "ascending")]).slice(0, k))
        return pa.concat_tables(results) if results else _FOUND.empty_table()

    found = (
        wanted.unionByName(heads, allowMissingColumns=True)
        .groupBy("segment", "block")
        .applyInArrow(search, "item_id bigint, doc_id bigint, score bigint")
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


_FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that best match each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
