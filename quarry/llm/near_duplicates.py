"""Near copies by weighted MinHash signatures made with darts.

A text is the weighted set of its five-word shingles.  Hashed darts fall on every element's
region, as high as its weight, in an order that is the same for all texts.  Each dart belongs to one
coordinate of the signature, and the earliest dart that hits a text fills it.  Two texts agree on a
coordinate with the probability of their weighted Jaccard similarity.

Texts whose signatures agree in a band meet in a bucket.  Exact copies are folded before, and a
large bucket is first linked through its most central text instead of pair by pair, so the work
follows the number of texts.  Every candidate pair is then compared exactly.

Where that leaves a large bucket in several classes, its texts are joined on their rarest shingles:
two texts that are similar enough must share one of these.  Texts that share only a template
do not meet there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import ASCII_LOWER, written
from quarry.session import ship_package
from quarry.sources.tables import read_table

SHINGLE, SIMILARITY = 5, 0.8
#: 26 bands of 5 coordinates: of pairs with similarity 0.8, 3 in 100,000 share no band.
BANDS, ROWS = 26, 5
#: Buckets up to this many distinct texts are compared pair by pair at once, larger ones through their most central text first.
PAIRWISE = 12
#: Pairs whose signatures agree on a smaller share are not compared: five deviations below the threshold.
LEAST_AGREEMENT = 0.62
#: Slots of the filter that keeps texts without a likely partner out of the shuffle: 8 MB whatever the input.
FILTER_SLOTS = 1 << 26
#: Slots in which shingles are counted to tell rare from common ones: 32 MB whatever the input.
COUNT_SLOTS = 1 << 22

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()


def shingle_elements(texts: list[list[bytes]], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text (a list of words), repeats included, and the text each belongs to.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    counts = np.array([len(words) for words in texts], np.int64)
    if not counts.sum():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lengths = np.fromiter((len(w) for words in texts for w in words), np.int64, counts.sum())
    data = np.frombuffer(b"".join(w for words in texts for w in words), np.uint8)
    inside = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    mixed = _mix((data.astype(np.uint64) + np.uint64(1)) * _ODD + inside.astype(np.uint64))
    word = _mix(np.add.reduceat(mixed, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))
    first = np.cumsum(counts) - counts
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), shingles)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[owner]
    end = (first + counts)[owner]
    total = np.zeros(len(owner), np.uint64)
    for k in range(size):
        at = start + k
        total = total * _ODD + np.where(at < end, word[np.minimum(at, len(word) - 1)], np.uint64(k + 1))
    return _mix(total), owner


def weigh(elements: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of every set, sorted by set and element, with their owners and numbers of occurrences."""
    order = np.argsort(elements)
    order = order[np.argsort(owner[order], kind="stable")]
    elements, owner = elements[order], owner[order]
    new = np.ones(len(elements), bool)
    new[1:] = (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return elements[at], owner[at], np.diff(np.append(at, len(elements))).astype(np.float64)


def dart_signatures(
    elements: np.ndarray, owner: np.ndarray, weights: np.ndarray, sets: int, size: int = BANDS * ROWS
) -> np.ndarray:
    """Signatures (sets x size) of weighted sets: the arrival time of the earliest dart per coordinate.

    Element i belongs to set ``owner[i]`` with a positive weight.  Darts fall on each unit of weight at random
    times, one per unit of time on average, and count if they land below the weight.  A set of total weight W is
    watched for size * (log(size) + 2) / W, and twice as long again while a coordinate is empty.  Sets
    without elements keep infinity everywhere.
    """
    signature = np.full((sets, size), np.inf)
    total = np.bincount(owner, weights, sets)
    watch = np.divide(size * (np.log(size) + 2), total, out=np.zeros(sets), where=total > 0)
    pending = total > 0
    while pending.any():
        mine = np.flatnonzero(pending[owner])
        units = np.ceil(weights[mine]).astype(np.int64)
        item = np.repeat(mine, units)
        unit = np.arange(len(item)) - np.repeat(np.cumsum(units) - units, units)
        seed = _mix(elements[item] + unit.astype(np.uint64) * _ODD)
        time, top, until = np.zeros(len(item)), weights[item] - unit, watch[owner[item]]
        row = owner[item]
        throw = 0
        while len(seed):
            throw = (throw + 0xD1342543DE82EF95) % 2**64
            dart = _mix(seed + np.uint64(throw))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
            live = time <= until
            seed, time, top, until, row, dart = (x[live] for x in (seed, time, top, until, row, dart))
            other = _mix(dart ^ _ODD)
            height = (other >> np.uint64(32)).astype(np.float64) / 2.0**32
            hit = height < top
            column = ((other & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(signature.reshape(-1), (row * size + column)[hit], time[hit])
        watch *= 2
        pending &= np.isinf(signature).any(axis=1)
    return signature


def sign_texts(documents: DataFrame) -> DataFrame:
    """doc_id, digest (of the words; null without words), bands and sketch (one byte per coordinate) of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 250):
                batch = whole.slice(start, 250)
                texts = [words_of(t) for t in batch.column("text").to_pylist()]
                elements, owner, weights = weigh(*shingle_elements(texts))
                bits = dart_signatures(elements, owner, weights, len(texts)).view(np.uint64)
                mixed = _mix(bits)
                keys = np.zeros((len(texts), BANDS), np.uint64)
                for k in range(ROWS):
                    keys = _mix(keys * _ODD + mixed[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
                digests = [hashlib.blake2b(b" ".join(t), digest_size=16).digest() if t else None for t in texts]
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.view(np.int64).reshape(-1))
                )
                sketch = pa.array([row.tobytes() for row in (mixed & np.uint64(255)).astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(digests, pa.binary()), bands, sketch],
                    ["doc_id", "digest", "bands", "sketch"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, digest binary, bands array<bigint>, sketch binary"
    )


def candidate_pairs(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs a < b of ``signed`` (doc_id, bands) that should be compared first, and the large buckets (band, doc_id).

    Small buckets give all their pairs.  In a larger one every text is paired with the most central one, the one whose
    buckets hold the most texts: the original that the others were made from agrees with more of them than they do with
    each other.  Texts that are close to each other but not to it are left to ``rare_shingle_pairs``.
    """
    entries = signed.select("doc_id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    entries = written(entries.join(shared, "band"), "band-entries")
    central = entries.groupBy("doc_id").agg(F.sum("texts").alias("reach"))
    small = (
        entries.where(F.col("texts") <= PAIRWISE)
        .groupBy("band")
        .agg(F.array_sort(F.collect_list("doc_id")).alias("ids"))
        .select(F.posexplode("ids").alias("at", "a"), "ids")
        .select("a", F.explode(F.expr("slice(ids, at + 2, size(ids))")).alias("b"))
    )
    large = entries.where(F.col("texts") > PAIRWISE)
    hubs = (
        large.join(central, "doc_id")
        .groupBy("band")
        .agg(F.max(F.struct("reach", (-F.col("doc_id")).alias("id"))).alias("best"))
        .select("band", (-F.col("best.id")).alias("hub"))
    )
    stars = (
        large.join(hubs, "band")
        .where("doc_id <> hub")
        .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
    )
    return small.unionByName(stars).distinct(), large.select("band", "doc_id")


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of each text as a set, the n-th occurrence of one apart from the others, and the texts they belong to."""
    elements, owner, weights = weigh(*shingle_elements([words_of(t) for t in texts]))
    times = weights.astype(np.int64)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return _mix(np.repeat(elements, times) + nth.astype(np.uint64) * _ODD), np.repeat(owner, times)


def rare_shingle_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs a < b of ``texts`` (doc_id, class_id, text) in different classes, with all that are as similar as ``threshold``.

    Sets of m and n shingles that similar have at least threshold / (1 + threshold) * (m + n) in common.  With all
    shingles in one order, rare ones first, the first common one comes early enough in both for that many to follow.
    """
    slots = np.uint64(COUNT_SLOTS - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_SLOTS, np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, 250):
                tokens, _ = _tokens(whole.slice(start, 250).column("text").to_pylist())
                np.add.at(total, (tokens & slots).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counted = texts.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(COUNT_SLOTS, np.int64)
    table[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    common = texts.sparkSession.sparkContext.broadcast(table)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 250):
                batch = whole.slice(start, 250)
                tokens, owner = _tokens(batch.column("text").to_pylist())
                order = np.lexsort((tokens, common.value[(tokens & slots).astype(np.int64)], owner))
                tokens, owner = tokens[order], owner[order]
                sizes = np.bincount(owner, minlength=batch.num_rows)
                rest = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(tokens))  # this one and all after it
                early = rest >= threshold * sizes[owner] - 1e-6
                rows = pa.array(owner[early])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(tokens[early].view(np.int64)),
                        batch.column("doc_id").take(rows),
                        batch.column("class_id").take(rows),
                        pa.array(sizes[owner[early]]),
                        pa.array(rest[early]),
                    ],
                    ["token", "doc_id", "class_id", "size", "rest"],
                )

    entries = written(
        texts.select("doc_id", "class_id", "text").mapInArrow(
            first, "token bigint, doc_id bigint, class_id bigint, size bigint, rest bigint"
        ),
        "rare-shingles",
    )
    # Texts of a token's largest class meet only those of its other classes, never each other.
    largest = (
        entries.groupBy("token", "class_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("token")
        .agg(F.max(F.struct("n", "class_id"))["class_id"].alias("largest"), F.count(F.lit(1)).alias("classes"))
        .where("classes > 1")
        .select("token", "largest")
    )
    entries = written(entries.join(largest, "token"), "shared-shingles")
    share = threshold / (1 + threshold)
    # The smaller set's first common shingle comes earlier still.
    smaller = entries.where(F.col("rest") >= 2 * share * F.col("size") - 1e-6)

    def meet(larger: DataFrame, smaller: DataFrame) -> DataFrame:
        x, y = larger.alias("x"), smaller.alias("y")
        enough = share * (F.col("x.size") + F.col("y.size")) - 1e-6
        return x.join(
            y,
            (F.col("x.token") == F.col("y.token"))
            & (F.col("x.class_id") != F.col("y.class_id"))
            & (F.col("x.size") >= F.col("y.size"))
            & (F.least("x.rest", "y.rest") >= enough),
        ).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))

    other = F.col("class_id") != F.col("largest")
    return meet(entries.where(other), smaller).unionByName(meet(entries.where(~other), smaller.where(other))).distinct()


def _agreeing(pairs: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (a, b, sketch_a, sketch_b) whose sketches agree enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for c in ("sketch_a", "sketch_b")
                )
                yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= LEAST_AGREEMENT))

    return pairs.select("a", "b", "sketch_a", "sketch_b").mapInArrow(compare, "a bigint, b bigint")


def similarity(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two weighted sets (sorted elements, weights)."""
    _, i, j = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    both = np.minimum(left[1][i], right[1][j]).sum()
    return float(both / (left[1].sum() + right[1].sum() - both))


def _verified(pairs: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``pairs`` (a, b, text_a, text_b) whose texts are as similar as ``threshold``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 250):
                batch = whole.slice(start, 250)
                texts = list(dict.fromkeys(batch.column("text_a").to_pylist() + batch.column("text_b").to_pylist()))
                elements, owner, weights = weigh(*shingle_elements([words_of(t) for t in texts]))
                cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
                sets = {t: (elements[i:j], weights[i:j]) for t, i, j in zip(texts, cuts, cuts[1:], strict=False)}
                close = [
                    similarity(sets[a], sets[b]) >= threshold
                    for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True)
                ]
                yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def connected(links: DataFrame) -> DataFrame:
    """node and class_id, the smallest id it is connected to, of every node in ``links`` (a, b).

    Every round hands each node the smallest label among its neighbours and then that label's own label, so
    distances shrink by half or more.
    """
    both = written(
        links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("other"))
        ),
        "links",
    )
    labels = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("class_id")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("other"), "class_id"), "other")
            .groupBy("node")
            .agg(F.min("class_id").alias("near"))
        )
        step = labels.join(near, "node").select(
            "node", F.least("class_id", "near").alias("label"), F.col("class_id").alias("before")
        )
        up = labels.select(F.col("node").alias("label"), F.col("class_id").alias("up"))
        step = written(
            step.join(up, "label", "left").select("node", F.least("label", "up").alias("class_id"), "before"), "labels"
        )
        labels = step.select("node", "class_id")
        if step.where("class_id <> before").isEmpty():
            return labels


def _likely_rows(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose doc_id is in ``ids``, and the few whose hash shares a slot with one of them.

    The slots in use are bitmaps of ``FILTER_SLOTS`` bits altogether, small enough to send to every task.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_SLOTS)) + 1
    bit = F.bitmap_bit_position(slot)
    used = ids.groupBy(F.bitmap_bucket_number(slot).alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    return (
        documents.withColumn("_part", F.bitmap_bucket_number(slot))
        .join(F.broadcast(used), "_part")
        .where(F.getbit(byte, (bit % 8).cast("int")) == 1)
        .drop("_part", "_bits")
    )


def _texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of ``documents`` (doc_id, text) for each row of ``ids``, whose doc_id is distinct, with the columns of both."""
    likely = _likely_rows(documents.select("doc_id", "text"), ids)
    # An inner join with distinct ids: Spark would move a semi-join ahead of the filter.
    return written(likely.join(ids, "doc_id").dropDuplicates(["doc_id"]), "pair-texts")


def _close_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose ``texts`` (doc_id, text) are as similar as ``threshold``."""
    return _verified(
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
            texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
        ),
        threshold,
    )


def near_duplicate_classes(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id of every row of ``documents`` (doc_id, text).

    Texts with equal words, or connected by pairs of at least ``threshold`` weighted Jaccard similarity over five-word
    shingles, share a class, named by its smallest doc_id.  A null text or one without words is a class of its own.
    """
    ship_package(documents.sparkSession)
    signed = written(sign_texts(documents), "signatures")
    folded = written(
        signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first")), "distinct-texts"
    )
    distinct = signed.join(folded.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").where("digest IS NOT NULL")
    distinct = distinct.dropDuplicates(["doc_id"])
    pairs, large = candidate_pairs(distinct)
    pairs = written(pairs, "candidates")
    sketch = distinct.select("doc_id", "sketch")
    pairs = written(
        _agreeing(
            pairs.join(sketch.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a")), "a").join(
                sketch.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b")), "b"
            )
        ),
        "likely-pairs",
    )
    involved = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    links = written(_close_pairs(pairs, _texts_of(documents, involved), threshold), "close-pairs")
    classes = connected(links)
    # Large buckets whose texts are not all in one class by now.
    members = large.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )
    split = members.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    members = written(members.join(split, "band").select("doc_id", "class_id").distinct(), "split-buckets")
    if not members.isEmpty():
        texts = _texts_of(documents, members)
        pairs = written(rare_shingle_pairs(texts, threshold), "rare-pairs")
        classes = connected(links.unionByName(_close_pairs(pairs, texts, threshold)))
    return (
        signed.select("doc_id", "digest")
        .join(folded, "digest", "left")
        .withColumn("first", F.coalesce("first", "doc_id"))
        .join(classes, F.col("first") == F.col("node"), "left")
        .select("doc_id", F.coalesce("class_id", "first").alias("class_id"))
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``documents`` with one row per class: that with the smallest doc_id.  Columns stay as they are.

    Of rows that repeat a doc_id one stays; rows with a null doc_id all stay.
    """
    classes = near_duplicate_classes(documents.where("doc_id IS NOT NULL"), threshold)
    kept = classes.where("doc_id = class_id").select("doc_id").distinct()
    columns = [F.col(f"`{c}`") for c in documents.columns]
    unnamed = documents.where("doc_id IS NULL").select(*columns)
    return documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*columns).unionByName(unnamed)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
