"""Packing of token pieces into as few sequences as possible: bin completion.

Pieces of equal length are interchangeable, so the search works on how many pieces
there are of each length, a table no longer than a sequence.  It takes the longest piece left, enumerates the
fillings of the room beside it that no other filling dominates, and applies one as often as the pieces allow.
A branch ends when the room it has wasted, or must still waste, rules out fewer sequences than the best
packing known; best fit gives the first one.  Spark then numbers the pieces of each length and
joins them with the places that the plan has for them.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Fillings tried before the search settles for the best packing found.
EFFORT = 4_000

#: A filling: how many pieces of each length share a sequence, and how many sequences are filled so.
Filling = tuple[dict[int, int], int]

#: How byte-level tokenizers of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def best_fit(counts: dict[int, int], room: int) -> list[Filling]:
    """Best-fit decreasing: every piece, longest first, goes where it leaves the least room."""
    open_bins: dict[int, list[Filling]] = {}  # by room left
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            free = min((r for r in open_bins if r >= size), default=None)
            filling, number = open_bins[free].pop() if free is not None else ({}, left)
            if free is not None and not open_bins[free]:
                del open_bins[free]
            free = room if free is None else free
            # A sequence that has just taken a piece is the tightest fit for the next one, until it is full.
            each = min(free // size, left)
            filled = min(number, left // each)
            open_bins.setdefault(free - each * size, []).append((filling | {size: each}, filled))
            if number > filled and filling:
                open_bins.setdefault(free, []).append((filling, number - filled))
            left -= filled * each
    return [filling for group in open_bins.values() for filling in group]


def unavoidable_waste(counts: dict[int, int], room: int) -> int:
    """Room that no packing of ``counts`` can use, since the pieces that would fit beside the long ones run out."""
    shortest = sorted(counts)
    waste = spare = at = 0
    for size in reversed(shortest):
        if 2 * size <= room:
            break
        beside = room - size
        while shortest[at] <= beside:
            spare += shortest[at] * counts[shortest[at]]
            at += 1
        need = counts[size] * beside
        waste, spare = waste + max(need - spare, 0), max(spare - need, 0)
    return waste


def fewest(counts: dict[int, int], room: int) -> int:
    """A lower bound of the sequences that ``counts`` needs."""
    return -(-(sum(s * n for s, n in counts.items()) + unavoidable_waste(counts, room)) // room)


def _dominated(filling: dict[int, int], waste: int, counts: dict[int, int], available: int) -> bool:
    """Whether some pieces of ``filling`` could give way to one piece left out that is at least as long as they are together.

    ``available`` has a bit set for every length of which there are pieces.
    """
    for size, used in filling.items():
        if counts[size] == used:
            available &= ~(1 << size)
    single = several = 0  # bit sets of what one piece, and two or more, add up to
    for size, used in filling.items():
        for _ in range(used):
            several |= (several | single) << size
            single |= 1 << size
    return bool(several & available) or any((several | single) << more & available for more in range(1, waste + 1))


def fillings(counts: dict[int, int], room: int, most_waste: int) -> Iterator[tuple[dict[int, int], int] | None]:
    """Undominated fillings of ``room`` from ``counts`` with their waste, the tightest and longest pieces first.

    None stands for a dominated one, so that callers can bound their effort.
    """
    sizes = [s for s in sorted(counts) if s <= room]
    available = sum(1 << s for s in sizes)
    if available >> room & 1:  # one piece that fits exactly dominates all else
        yield {room: 1}, 0
        return
    full = (1 << room + 1) - 1
    reach = [1]  # reach[i]: bit set of what the i shortest lengths can add up to
    for size in sizes:
        sums, left, step = reach[-1], counts[size], 1
        while left and step * size <= room:
            taken = min(step, left)
            sums |= sums << taken * size & full
            left, step = left - taken, 2 * step
        reach.append(sums)

    def exact(target: int, upto: int) -> Iterator[dict[int, int]]:
        if not target:
            yield {}
            return
        for i in range(upto - 1, -1, -1):
            if not reach[i + 1] >> target & 1:
                return
            size = sizes[i]
            for used in range(min(counts[size], target // size), 0, -1):
                if reach[i] >> (target - used * size) & 1:
                    for rest in exact(target - used * size, i):
                        yield {size: used} | rest

    for waste in range(min(most_waste, room) + 1):
        if reach[-1] >> (room - waste) & 1:
            for filling in exact(room - waste, len(sizes)):
                yield None if _dominated(filling, waste, counts, available) else (filling, waste)


def complete_bins(counts: dict[int, int], room: int, effort: int = EFFORT) -> list[Filling]:
    """A packing of ``counts`` pieces by length into sequences of ``room``; the fewest possible, if ``effort`` lasts to prove it."""
    best = best_fit(counts, room)
    number = sum(n for _, n in best)
    goal = fewest(counts, room)
    total = sum(s * n for s, n in counts.items())

    def branches(left: dict[int, int], wasted: int) -> Iterator[tuple[Filling, int] | None]:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        if not rest[longest]:
            del rest[longest]
        for found in fillings(rest, room - longest, (number - 1) * room - total - wasted):
            if not found:
                yield None
                continue
            filling, waste = found
            filling = filling | {longest: filling.get(longest, 0) + 1}
            often = min(left[size] // used for size, used in filling.items())
            for times in dict.fromkeys((often, 1)):
                yield (filling, times), waste * times

    # Depth first; path[i] is the filling that led to the i-th open level.
    path: list[Filling] = []
    levels = [(counts, 0, branches(counts, 0))] if counts else []
    while levels and number > goal and effort:
        left, wasted, options = levels[-1]
        option = next(options, "none left")
        if option == "none left":
            levels.pop()
            if path:
                path.pop()
            continue
        effort -= 1
        if not option:
            continue
        (filling, times), waste = option
        rest = {s: n - filling.get(s, 0) * times for s, n in left.items() if n > filling.get(s, 0) * times}
        wasted += waste
        if not rest:
            found = [*path, (filling, times)]
            if sum(n for _, n in found) < number:
                best, number = found, sum(n for _, n in found)
        elif total + wasted + unavoidable_waste(rest, room) <= (number - 1) * room:
            path.append((filling, times))
            levels.append((rest, wasted, branches(rest, wasted)))
    return best


def pack(pieces: DataFrame, room: int, length: str = "length", effort: int = EFFORT) -> DataFrame:
    """``pieces`` with the sequence each goes to and its place there: sequence_id (from 0) and offset.

    Sequences hold at most ``room`` and have no gaps.  ``length`` must lie between 1 and ``room``.  Columns named
    sequence_id or offset are replaced; all others stay as they are.  Repeated rows are packed one by one.  The driver only sees how
    many pieces there are of each length, at most ``room`` numbers; a length that most pieces share is numbered
    in parallel, by the partitions the pieces were written in.
    """
    spark = pieces.sparkSession
    kept = pieces.drop("sequence_id", "offset")
    rows = written(
        kept.select(
            F.struct("*").alias("row"), F.col(length).cast("int").alias("size"), F.monotonically_increasing_id().alias("at")
        ).withColumn("part", F.shiftright("at", 33)),
        "pieces",
    )
    by_part = rows.groupBy("size", "part").agg(F.count("*").alias("n"))
    counts = {r["size"]: r["n"] for r in by_part.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    if any(size is None or not 0 < size <= room for size in counts):
        raise ValueError(f"pieces must be 1 to {room} long")
    places, used, first = [], dict.fromkeys(counts, 0), 0
    for filling, times in complete_bins(counts, room, effort):
        offset = 0
        for size, each in filling.items():
            places.append((size, used[size], used[size] + each * times, first, each, offset))
            used[size] += each * times
            offset += size * each
        first += times
    plan = spark.createDataFrame(places, "size int, low long, high long, first long, each int, base int")
    before = F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n")
    inside = F.row_number().over(Window.partitionBy("size", "part").orderBy("at")) - 1
    number = F.col("before") + F.col("inside")
    nth = F.col("number") - F.col("low")
    return (
        rows.withColumn("inside", inside)
        .join(by_part.select("size", "part", before.alias("before")), ["size", "part"])
        .select("row", "size", number.alias("number"))
        # A few rows per length at most, whatever the number of pieces.
        .join(F.broadcast(plan), "size")
        .where("number >= low AND number < high")
        .select(
            "row.*",
            (F.col("first") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("base") + nth % F.col("each") * F.col("size")).alias("offset"),
        )
    )


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> Callable[[str], list[int]]:
    """The ids of a text by ``tokenizer_file``.

    Plain byte-level merges run in a faster engine than the tokenizer's own, with equal results; other
    tokenizers, and texts too long for that engine, take the tokenizer itself.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def plainly(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    with open(tokenizer_file, encoding="utf-8") as stream:
        described = json.load(stream)
    splitter, model, added = described["pre_tokenizer"] or {}, described["model"], described["added_tokens"]
    merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges", [])]
    vocabulary = model.get("vocab", {})
    ranked = [vocabulary.get(m.replace(" ", "")) for m in merges]
    byte_level = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
    if not byte_level or described["normalizer"] or ranked != sorted(ranked) or any(t["lstrip"] or t["rstrip"] for t in added):
        return plainly
    # Printable Latin-1 characters stand for their own byte, those from U+0100 on for the others in turn.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in added}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    engine = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return engine.encode(text, allowed_special="all")
        except ValueError:  # a run of white space too long for its pattern
            return plainly(text)

    return encode


_PIECES = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())]


def token_pieces(documents: DataFrame, tokenizer_file: str, room: int, end_id: int, with_ids: bool = True) -> DataFrame:
    """The token ids of ``documents`` (doc_id, text), closed by ``end_id`` and cut where they exceed ``room``.

    One row per piece: doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32 (of the ids as
    little-endian 32-bit numbers) and, if ``with_ids``, ids.  All pieces of a document but the first are ``room``
    long.  A null text counts as empty and is just ``end_id``; a null doc_id stays null.
    """
    ship_package(documents.sparkSession)
    schema = pa.schema(_PIECES + [("ids", pa.list_(pa.int32()))] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file)
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                    ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                    starts = [0, *range(len(ids) % room or room, len(ids), room)]
                    for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                        part = ids[start:end]
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(part.tobytes()), part)[: len(schema)])
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    columns = "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(cut, columns)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of every sequence of packed ``pieces`` that hold their ids: sequence_id, ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every document's tokens go when all are packed into sequences of 1,024.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file, room=1024, end_id=2, with_ids=False)
    return pack(pieces, room=1024)
