"""Log-probability of texts under a byte-context trie (prediction by partial matching).

The trie counts which byte follows each context of up to six bytes.  A byte is coded in
the longest context that the trie knows; if it never followed there, an escape leads to
the next shorter context, where bytes already ruled out no longer take probability.
Contexts run on across words, back to the text's start.

What a byte costs depends only on itself and the six bytes before it: its gram.  So grams are
counted, each distinct one is scored once, and a text costs the sum of its grams.  All
contexts that a gram can fall back to end in the same three bytes.  Dealt by these, every part of
the gram table holds all it needs but the counts of contexts of up to two bytes, which are few.

Grams and words that each make up a given share of the corpus are broadcast with their scores, which is
bounded because only so many can.  The other words are joined, and the other grams are dealt over parts together with
their scores, many to a row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import ASCII_LOWER, written
from quarry.session import ship_package
from quarry.sources.tables import read_table

ORDER = 6
#: Bytes at the end of a context by which grams are dealt; shorter contexts are known to every task.
TAIL = 3
#: Shares of all bytes and tokens from which a gram and a word are broadcast: at most ten million grams and a million words.
GRAM_SHARE, WORD_SHARE = 1e-7, 1e-6
#: Stands for a text's end and for what comes before its start; white space never occurs in a word.
END = b"\n"
#: Distinct words a task counts before it passes them on, and the same for grams.
HELD_WORDS, HELD_GRAMS = 500_000, 4_000_000
#: Grams that are sorted or scored at a time.
STEP = 1 << 20
#: Occurrences of rare grams that are looked up at a time, and the least number of parts they are dealt over.
PART_GRAMS, LEAST_PARTS = 2_000_000, 31

_NONE = np.uint64(2**64 - 1)


def text_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()


def _last_bytes(keys: np.ndarray, n: int) -> np.ndarray:
    return keys & np.uint64((1 << 8 * n) - 1)


def text_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte of ``texts`` and the text it belongs to.

    A text is its words with a space between them, and its end.  A gram holds the coded byte lowest and
    the ``ORDER`` bytes before it above.
    """
    if not texts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    parts = [END * ORDER + b" ".join(text_words(t)) + END for t in texts]
    lengths = np.array([len(p) for p in parts], np.int64)
    data = np.frombuffer(b"".join(parts), np.uint8)
    grams = np.zeros(len(data), np.uint64)
    for back in range(ORDER, -1, -1):
        grams <<= np.uint64(8)
        grams[back:] |= data[: len(data) - back]
    inside = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths) >= ORDER
    return grams[inside], np.repeat(np.arange(len(texts)), lengths - ORDER)


def add_up_keys(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their ``counts``."""
    order = np.argsort(keys)
    keys = keys[order]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[start], *(np.add.reduceat(c[order], start) if len(keys) else c for c in counts)


def _find(among: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in the sorted array ``among``, and whether they are there."""
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return at, among[at] == keys


@dataclass(frozen=True)
class Level:
    """Edges (context and next byte) of one context length with their counts, and what each context weighs.

    Every byte known in a context is known in all shorter ones.  So what is ruled out after an escape
    depends only on the context escaped from, and is worked out once, here.
    """

    edges: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    ruled_out: np.ndarray  # what the context's known bytes count in the next shorter context


def build_levels(grams: np.ndarray, counts: np.ndarray, order: int = ORDER, shorter: tuple[Level, ...] = ()) -> tuple[Level, ...]:
    """Levels 0 to ``order`` of the trie of ``grams``; those already in ``shorter`` are taken from there."""
    edges = []
    for length in range(order, len(shorter) - 1, -1):
        grams, counts = add_up_keys(_last_bytes(grams, length + 1), counts)
        edges.append((grams, counts.astype(np.float64)))
    levels = list(shorter)
    for keys, n in reversed(edges):
        contexts, start = np.unique(keys >> np.uint64(8), return_index=True)
        ruled_out = np.zeros(len(contexts))
        if levels and len(keys):
            below = levels[-1]
            ruled_out = np.add.reduceat(below.counts[np.searchsorted(below.edges, _last_bytes(keys, len(levels)))], start)
        totals = np.add.reduceat(n, start) if len(keys) else n
        levels.append(Level(keys, n, contexts, totals, np.diff(np.append(start, len(keys))).astype(np.float64), ruled_out))
    return tuple(levels)


def score_grams(grams: np.ndarray, levels: tuple[Level, ...]) -> np.ndarray:
    """log10 probability of each gram's last byte after the bytes before it."""
    total, mass, gone = np.zeros(len(grams)), np.zeros(len(grams)), np.zeros(len(grams))
    left = np.arange(len(grams))
    for order in range(len(levels) - 1, -1, -1):
        level = levels[order]
        if not len(level.edges):
            continue
        edge = _last_bytes(grams[left], order + 1)
        at, known = _find(level.contexts, edge >> np.uint64(8))
        left_known, edge, at = left[known], edge[known], at[known]
        place, follows = _find(level.edges, edge)
        # A byte seen c times weighs 2c - 1; each known byte leaves 1 to the escape.
        weight = 2 * (level.totals[at] - mass[left_known])
        share = np.where(follows, 2 * level.counts[place] - 1, level.distinct[at] - gone[left_known])
        some = weight > 0
        total[left_known[some]] += np.log10(share[some] / weight[some])
        mass[left_known], gone[left_known] = level.ruled_out[at], level.distinct[at]
        coded = np.zeros(len(grams), bool)
        coded[left_known[follows]] = True
        left = left[~coded[left]]
    total[left] -= np.log10(np.maximum(256 - gone[left], 1))
    return total


@dataclass(frozen=True)
class ScoreTable:
    """Scores by gram in an open hash table."""

    keys: np.ndarray
    scores: np.ndarray

    @staticmethod
    def _slots(grams: np.ndarray, size: int) -> np.ndarray:
        mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) & np.uint64(size - 1)).astype(np.int64)

    @staticmethod
    def build(grams: np.ndarray, scores: np.ndarray) -> ScoreTable:
        size = 1 << max(4, int(len(grams) * 3 // 2).bit_length())
        table = ScoreTable(np.full(size, _NONE), np.zeros(size))
        slot, left = ScoreTable._slots(grams, size), np.arange(len(grams))
        while len(left):
            free = left[table.keys[slot[left]] == _NONE]
            table.keys[slot[free]] = grams[free]
            mine = table.keys[slot[left]] == grams[left]
            table.scores[slot[left[mine]]] = scores[left[mine]]
            left = left[~mine]
            slot[left] = (slot[left] + 1) & (size - 1)
        return table

    def look_up(self, grams: np.ndarray) -> np.ndarray:
        """Score of each gram; NaN for those not in the table."""
        found = np.full(len(grams), np.nan)
        slot, left = self._slots(grams, len(self.keys)), np.arange(len(grams))
        while len(left):
            there = self.keys[slot]
            hit = there == grams[left]
            found[left[hit]] = self.scores[slot[hit]]
            on = ~hit & (there != _NONE)
            left, slot = left[on], (slot[on] + 1) & (len(self.keys) - 1)
        return found


def _count_words(documents: DataFrame) -> DataFrame:
    """word, trained (occurrences in training texts) and used (in all) of every distinct word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained: Counter[bytes] = Counter()
        held: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = list(trained.keys() | held.keys())
            known = [trained[w] for w in words]
            return pa.RecordBatch.from_pydict(
                {
                    "word": pa.array(words, pa.binary()),
                    "trained": pa.array(known, pa.int64()),
                    "used": pa.array([n + held[w] for n, w in zip(known, words, strict=True)], pa.int64()),
                }
            )

        for batch in batches:
            for text, held_out in zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist(), strict=True):
                (held if held_out else trained).update([*text_words(text), END])
                if len(trained) + len(held) > HELD_WORDS:
                    yield rows()
                    trained.clear()
                    held.clear()
        yield rows()

    return (
        documents.select("text", "held_out")
        .mapInArrow(count, "word binary, trained bigint, used bigint")
        .groupBy("word")
        .agg(F.sum("trained").alias("trained"), F.sum("used").alias("used"))
    )


def _count_grams(documents: DataFrame) -> DataFrame:
    """gram, trained (occurrences in training texts) and used (in all), with a row per task or more for each gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        fresh: list[np.ndarray] = []

        def merged() -> tuple[np.ndarray, ...]:
            # The highest bit marks grams of held-out texts.
            keys, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *fresh]), return_counts=True)
            fresh.clear()
            new = (_last_bytes(keys, ORDER + 1), np.where(keys >> np.uint64(63), 0, n), n)
            return add_up_keys(*(np.concatenate(x) for x in zip(total, new, strict=True)))

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in total], ["gram", "trained", "used"])

        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                grams, owner = text_grams(batch.column("text").to_pylist())
                held_out = np.array([bool(h) for h in batch.column("held_out").to_pylist()], np.uint64)
                fresh.append(grams | held_out[owner] << np.uint64(63))
                if sum(map(len, fresh)) > 8 * STEP:
                    total = merged()
                    if len(total[0]) > HELD_GRAMS:
                        yield rows()
                        total = tuple(x[:0] for x in total)
        total = merged()
        yield rows()

    return documents.select("text", "held_out").mapInArrow(count, "gram bigint, trained bigint, used bigint")


def gram_scores(documents: DataFrame) -> DataFrame:
    """gram, used (its occurrences) and score of every distinct gram of ``documents`` (text, held_out)."""
    counted = written(_count_grams(documents), "gram-counts")
    short = (
        counted.where("trained > 0")
        .groupBy(F.col("gram").bitwiseAND((1 << 8 * TAIL) - 1).alias("gram"))
        .agg(F.sum("trained").alias("n"))
        .toArrow()
    )
    shorter = documents.sparkSession.sparkContext.broadcast(
        build_levels(short.column("gram").to_numpy().view(np.uint64), short.column("n").to_numpy(), TAIL - 1)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(part: np.ndarray) -> pa.RecordBatch:
            grams, trained, used = add_up_keys(part[0].view(np.uint64), part[1], part[2])
            known = trained > 0
            scores = score_grams(grams, build_levels(grams[known], trained[known], ORDER, shorter.value))
            return pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(used), pa.array(scores)], ["gram", "used", "score"]
            )

        held: list[np.ndarray] = []
        size, limit = 0, STEP
        for batch in batches:
            held.append(np.stack([batch.column(c).to_numpy() for c in ("gram", "trained", "used")]))
            size += batch.num_rows
            if size >= limit:
                # Rows come in order of their tails; the last tail may go on in the next batch.
                part = np.concatenate(held, axis=1)
                tails = part[0] >> 8 & (1 << 8 * TAIL) - 1
                cut = int(np.searchsorted(tails, tails[-1]))
                if cut:
                    yield rows(part[:, :cut])
                held = [part[:, cut:]]
                size -= cut
                limit = 2 * size + STEP
        if size:
            yield rows(np.concatenate(held, axis=1))

    tail = F.shiftright("gram", 8).bitwiseAND((1 << 8 * TAIL) - 1)
    return written(
        counted.repartition(tail).sortWithinPartitions(tail).mapInArrow(score, "gram bigint, used bigint, score double"),
        "gram-scores",
    )


def trie_scores(documents: DataFrame) -> DataFrame:
    """doc_id, held_out and score (log10 probability under the trie), in one or more rows to be added up for each document."""
    scored = gram_scores(documents)
    total = scored.agg(F.sum("used")).first()[0] or 0
    common = F.col("used") >= GRAM_SHARE * total
    frequent = scored.where(common).select("gram", "score", "used").toArrow()
    # An odd number spreads grams by all their bytes.  No gram that is left is frequent, so parts are of nearly equal size.
    parts = max(LEAST_PARTS, 2 * ((total - int(frequent.column("used").to_numpy().sum())) // (2 * PART_GRAMS)) + 1)
    frequent = documents.sparkSession.sparkContext.broadcast(
        ScoreTable.build(frequent.column("gram").to_numpy().view(np.uint64), frequent.column("score").to_numpy())
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For every few documents, a row with the cost of their frequent grams and one for each part of their other grams."""
        done = 0
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                grams, owner = text_grams(batch.column("text").to_pylist())
                scores = frequent.value.look_up(grams)
                rare = np.isnan(scores)
                rows = [(done % parts, np.arange(batch.num_rows), np.bincount(owner[~rare], scores[~rare], batch.num_rows), b"", b"")]
                done += 1
                grams, owner = grams[rare], owner[rare]
                part = grams % np.uint64(parts)
                order = np.lexsort((grams, part))
                ends = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
                for p in np.flatnonzero(np.diff(ends)).tolist():
                    mine = order[ends[p] : ends[p + 1]]
                    docs, places = np.unique(owner[mine], return_inverse=True)
                    rows.append((p, docs, np.zeros(len(docs)), places.astype(np.uint8).tobytes(), grams[mine].tobytes()))
                part, docs, sums, places, grams = zip(*rows, strict=True)
                ends = pa.array(np.cumsum([0, *map(len, docs)]), pa.int32())
                at = pa.array(np.concatenate(docs))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part, pa.int64()),
                        pa.ListArray.from_arrays(ends, batch.column("doc_id").take(at)),
                        pa.ListArray.from_arrays(ends, batch.column("held_out").take(at)),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sums))),
                        pa.array(places, pa.binary()),
                        pa.array(grams, pa.binary()),
                    ],
                    ["part", "docs", "held_out", "sums", "places", "grams"],
                )

    def add_up(dealt: pa.Table, scores: pa.Table) -> pa.Table:
        """What the grams of one part cost the documents."""
        docs, held_out, sums = (pa.chunked_array([x.flatten() for x in dealt.column(c).chunks], t) for c, t in _DEALT)
        total = sums.to_numpy()
        grams = np.frombuffer(b"".join(dealt.column("grams").to_pylist()), np.int64)
        if len(grams):
            places = dealt.column("places").to_pylist()
            lengths = np.array([len(x) for x in dealt.column("docs").to_pylist()])
            owner = np.frombuffer(b"".join(places), np.uint8) + np.repeat(np.cumsum(lengths) - lengths, [len(x) for x in places])
            keys, costs = (scores.column(c).to_numpy() for c in ("gram", "score"))
            order = np.argsort(keys)
            total = total + np.bincount(owner, costs[order][np.searchsorted(keys[order], grams)], len(total))
        return pa.table({"doc_id": docs, "held_out": held_out, "score": total})

    dealt = documents.select("doc_id", "held_out", "text").mapInArrow(
        deal, "part bigint, docs array<bigint>, held_out array<boolean>, sums array<double>, places binary, grams binary"
    )
    rest = scored.where(~common).select((F.col("gram") % parts).alias("part"), "gram", "score")
    return (
        dealt.groupBy("part")
        .cogroup(rest.groupBy("part"))
        .applyInArrow(add_up, "doc_id bigint, held_out boolean, score double")
    )


_DEALT = [("docs", pa.int64()), ("held_out", pa.bool_()), ("sums", pa.float64())]


def score_texts(documents: DataFrame) -> DataFrame:
    """Scores ``documents`` (doc_id, text, held_out), learning from the rows that are not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training), train_tokens, base_score (log10 probability
    under add-one word frequencies) and score (log10 probability under the trie).  A null text counts as empty: it has
    only its end.  Rows that share doc_id and held_out are scored as one, their tokens added up.
    """
    spark = documents.sparkSession
    ship_package(spark)
    words = written(_count_words(documents), "word-counts")
    sizes = words.agg(
        F.sum("trained").alias("trained"), F.sum("used").alias("used"), F.count(F.when(F.col("trained") > 0, 1)).alias("types")
    ).first()
    trained, types = sizes["trained"] or 0, sizes["types"] or 0
    common = F.col("used") >= WORD_SHARE * (sizes["used"] or 0)
    frequent = words.where(common).toArrow()
    frequent = spark.sparkContext.broadcast(
        {
            word: (n > 0, float(np.log10(n + 1)))
            for word, n in zip(*(frequent.column(c).to_pylist() for c in ("word", "trained")), strict=True)
        }
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document for its frequent words, under a key that is no word, and one for each other word with its count."""
        table, done = frequent.value, 0
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                rows = []
                for doc_id, held_out, text in zip(
                    *(batch.column(c).to_pylist() for c in ("doc_id", "held_out", "text")), strict=True
                ):
                    counts = Counter(text_words(text))
                    counts[END] += 1
                    known, base = 0, 0.0
                    for word, n in counts.items():
                        found = table.get(word)
                        if found is None:
                            rows.append((doc_id, held_out, word, n, 0, 0, 0.0))
                        else:
                            known += n * found[0]
                            base += n * found[1]
                    rows.append((doc_id, held_out, b"%b%d" % (END, done), 0, counts.total(), known, base))
                    done += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PARTS.types, strict=True)], _PARTS.names
                )

    times, before = F.col("times"), F.coalesce("trained", F.lit(0))
    counted = written(
        documents.select("doc_id", "held_out", "text")
        .mapInArrow(count, "doc_id bigint, held_out boolean, word binary, times bigint, n bigint, known bigint, base double")
        .join(words.where(~common).select("word", "trained").hint("shuffle_hash"), "word", "left")
        .groupBy("doc_id", "held_out")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("known") + F.when(before > 0, times).otherwise(0)).alias("known"),
            F.sum(F.col("base") + times * F.log10(before + 1)).alias("base"),
        ),
        "word-sums",
    )
    seen = float(np.log10(trained + types + 1))
    return (
        counted.unionByName(trie_scores(documents), allowMissingColumns=True)
        .groupBy("doc_id", "held_out")
        .agg(*(F.sum(c).alias(c) for c in ("n", "known", "base", "score")))
        .select(
            "doc_id",
            "held_out",
            F.col("n").alias("n_tokens"),
            F.col("known").alias("n_known"),
            F.lit(trained).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n") * seen).alias("base_score"),
            "score",
        )
    )


_PARTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("held_out", pa.bool_()),
        ("word", pa.binary()),
        ("times", pa.int64()),
        ("n", pa.int64()),
        ("known", pa.int64()),
        ("base", pa.float64()),
    ]
)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document; a seventh of them, by a checksum of the id, is held out from training."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 2
    return score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))
