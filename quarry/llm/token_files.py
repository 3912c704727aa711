"""Token ids in packed binary files.

Ids are packed word by word: each 64-bit word starts with a 4-bit selector that says how
many ids of how many bits fill the other 60.  An id too wide to share a word is an escape: it
takes a word of its own.  A file is a sequence of blocks of whole documents.  A header
per block gives offsets, so any block decodes alone, one selector at a time over all words.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import open_input, open_output, written
from quarry.session import fresh_path, ship_package
from quarry.sources.tables import read_table

#: Ids per word by selector, most first; each takes 60 // n bits.  The last selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
MAGIC = b"TOKIDS01"
#: Ids per stretch packed on its own, and ids per block of a file.
STRETCH, BLOCK = 1024, 1 << 20
#: Bytes of text encoded at once, about.
TEXT = 4 << 20


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` (below 2**60) as 64-bit words, and the first word of each stretch of ``STRETCH`` ids.

    Every stretch is packed greedily, all stretches side by side.
    """
    ids = ids.astype(np.uint64)
    if len(ids) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    if int(ids.max()) >> 60:
        raise ValueError("ids must be below 2**60")
    rows = -(-len(ids) // STRETCH)
    padded = np.zeros((rows, STRETCH + 60), np.uint64)  # what lies past the end packs as zeros
    flat = np.zeros(rows * STRETCH, np.uint64)
    flat[: len(ids)] = ids
    padded[:, :STRETCH] = flat.reshape(rows, STRETCH)
    lengths = np.full(rows, STRETCH)
    lengths[-1] = len(ids) - (rows - 1) * STRETCH
    # choice[r, i]: the first selector that fits the ids from i on.
    choice = np.full((rows, STRETCH), len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        wide = padded >= np.uint64(1 << int(BITS[selector]))
        if (1 - wide.mean()) ** COUNTS[selector] < 1e-4:
            continue  # so many narrow ids in a row hardly occur; wider selectors hold the few there are
        total = np.zeros((rows, STRETCH + 61), np.int16)
        np.cumsum(wide, axis=1, out=total[:, 1:])
        n = COUNTS[selector]
        choice[total[:, n : n + STRETCH] == total[:, :STRETCH]] = selector
    # All stretches go from word to word side by side; places[r, w]: where word w of stretch r begins.
    steps, at = COUNTS[choice], np.zeros(rows, np.int64)
    first, live = np.arange(rows) * STRETCH, np.arange(rows)
    places = np.full((rows, STRETCH), -1, np.int64)
    word = 0
    while len(live):
        places[live, word] = here = at[live]
        at[live] = here = here + steps.ravel()[first[live] + here]
        word += 1
        live = live[here < lengths[live]]
    row, column = np.nonzero(places[:, :word] >= 0)
    starts = places[row, column]
    chosen = choice[row, starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    starts += row * padded.shape[1]
    for selector in np.unique(chosen):
        mine = np.flatnonzero(chosen == selector)
        for k in range(COUNTS[selector]):
            words[mine] |= padded.ravel()[starts[mine] + k] << np.uint64(k * BITS[selector])
    return words, np.searchsorted(row, np.arange(rows)).astype(np.uint32)


def unpack(words: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids packed in ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    # Only the last word of a stretch may hold fewer ids than its selector says.
    before = np.cumsum(counts) - counts
    stretch = np.searchsorted(offsets, np.arange(len(words)), "right") - 1
    starts = stretch * STRETCH + before - before[offsets[stretch]] if len(words) else before
    ids = np.zeros(len(offsets) * STRETCH + 60, np.uint64)
    ends = np.minimum((stretch + 1) * STRETCH, count)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for k in range(COUNTS[selector]):
            place = starts[mine] + k
            inside = place < ends[mine]
            ids[place[inside]] = (words[mine[inside]] >> np.uint64(k * BITS[selector])) & mask
    return ids[:count]


def encode_block(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A block: counts of documents, ids, words and stretches, then doc ids, lengths, offsets and words."""
    words, offsets = pack(ids)
    head = struct.pack("<8s4Q", MAGIC, len(doc_ids), len(ids), len(words), len(offsets))
    return b"".join(
        [head, doc_ids.astype("<i8").tobytes(), lengths.astype("<u8").tobytes(), offsets.astype("<u4").tobytes(),
         words.astype("<u8").tobytes()]
    )


def read_blocks(stream) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Doc ids, lengths and ids of every block of a file."""
    while head := stream.read(40):
        if len(head) < 40 or not head.startswith(MAGIC):
            raise ValueError("not a block of token ids")
        docs, count, n_words, stretches = struct.unpack("<4Q", head[8:])
        parts = []
        for kind, n in (("<i8", docs), ("<u8", docs), ("<u4", stretches), ("<u8", n_words)):
            data = stream.read(n * int(kind[-1]))
            if len(data) != n * int(kind[-1]):
                raise ValueError("the last block is cut short")
            parts.append(np.frombuffer(data, kind))
        yield parts[0], parts[1].astype(np.int64), unpack(parts[3], parts[2], count)


class WordEncoder:
    """Encodes texts word by word, remembering words.

    White space always ends a token in the tokenizers this is for (those that drop it), so a text's ids
    are those of its words in a row.  Each different word of a batch is looked up once.  The first ``most`` different words are remembered (some 150 MB), which
    are nearly all frequent ones; others are encoded whenever they occur.
    """

    def __init__(self, tokenizer_file: str, most: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {b"": b""}  # what splitting finds beside outer white space
        self.most = most
        self.pieces: dict[str, bytes] = {}
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        # Whether words of ASCII letters are never cut, but only lower-cased, before the model gets them.
        self.plain = self._pieces(ascii_letters) == [ascii_letters.lower()]
        # Full stop and comma, where the tokenizer always parts them from the letters before.
        self.marks = {}
        for mark in ".,":
            word, alone, both = self._whole(["ab", mark, f"ab{mark}"])
            if len(self._pieces(f"ab{mark}")) == 2 and both == word + alone:
                self.marks[mark.encode()] = alone

    def _pieces(self, text: str) -> list[str]:
        tokenizer = self.tokenizer
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    def _whole(self, strings: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [np.array(f.ids, "<u4").tobytes() for f in found]

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            tokens = self.model.tokenize(piece)
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
            if len(self.pieces) < self.most // 4:
                self.pieces[piece] = ids
        return ids

    def _new_words(self, strings: list[str]) -> list[bytes]:
        """Ids of words never seen before.

        The words are cut into the tokenizer's own pieces in one go, since new words mostly share pieces
        with known ones (all but a comma, say).  The gap left by a dropped space tells where a word ends.
        """
        tokenizer = self.tokenizer
        text = " ".join(strings)
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None or self.special.search(text):
            return self._whole(strings)
        coded: list[list[bytes]] = []
        last = -1
        for piece, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text)):
            if start != last:
                coded.append([])
            coded[-1].append(self._piece(piece))
            last = end
        if len(coded) != len(strings):  # a word that holds other white space, or vanishes
            return self._whole(strings)
        return [b"".join(word) for word in coded]

    def _learn(self, unseen: set[bytes]) -> dict[bytes, bytes]:
        """The ids of words that aren't remembered."""
        marked = [w for w in unseen if w[-1:] in self.marks and w[:-1].decode("utf-8", "replace").isalpha()]
        new = unseen.difference(marked).union(w[:-1] for w in marked).difference(self.known)
        found = {}
        if self.plain:
            found = {w: self._piece(w.lower().decode()) for w in new if w.isalpha()}  # of bytes: ASCII letters only
        rest = list(new.difference(found))
        for start in range(0, len(rest), 1000):
            part = rest[start : start + 1000]
            found |= zip(part, self._new_words([word.decode("utf-8", "replace") for word in part]), strict=True)
        return found | {w: (found if w[:-1] in found else self.known)[w[:-1]] + self.marks[w[-1:]] for w in marked}

    def encode(self, texts: pa.Array | list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and each text's number of ids."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        known = self.known
        found = self._learn({word for word in words if word not in known})
        ids = [known[word] if word in known else found[word] for word in words]
        if len(known) < self.most:
            known |= found
        # The end is one more word, put behind the words of every text.
        ids.append(struct.pack("<I", end_id))
        table, lengths = np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        places = np.insert(coded.indices.to_numpy(), ends, len(words))
        counts = lengths[places]
        after = np.cumsum(counts)
        source = np.repeat((np.cumsum(lengths) - lengths)[places] - after + counts, counts)
        source += np.arange(len(source))
        return table[source], np.diff(after[ends + np.arange(len(ends))], prepend=0)


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer_file)


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1) -> DataFrame:
    """Writes the ids of ``documents`` (doc_id, text) below ``folder``, in ascending doc_id order.

    Returns one row per file in that order: part, path, documents, ids.  A null text counts as
    empty and is just ``end_id``.  Rows with equal doc_id stay together, ordered by text.
    ``tokenizer_file`` must be readable by every executor.
    """
    ship_package(documents.sparkSession)
    ordered = (
        documents.select("doc_id", "text")
        .repartitionByRange(F.col("doc_id"))
        .sortWithinPartitions("doc_id", "text")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        stream, total, part = None, [0, 0], 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> None:
            block = [np.concatenate(x) for x in zip(*held, strict=True)]
            stream.write(encode_block(*block))
            total[0] += len(block[0])
            total[1] += len(block[2])
            held.clear()

        for whole in batches:
            rows = max(1, whole.num_rows * TEXT // max(whole.nbytes, 1))
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                if stream is None:
                    part = batch.column("part")[0].as_py()
                    uri, stream = open_output(folder, ".tokens")
                ids, lengths = encoder.encode(batch.column("text"), end_id)
                held.append((batch.column("doc_id").to_numpy(zero_copy_only=False), lengths, ids))
                if sum(len(x[2]) for x in held) >= BLOCK:
                    flush()
        if stream is not None:
            if held:
                flush()
            stream.close()
            row = {"part": part, "path": uri, "documents": total[0], "ids": total[1]}
            yield pa.RecordBatch.from_pylist([row], _FILES)

    files = ordered.mapInArrow(write, "part int, path string, documents bigint, ids bigint")
    return written(files, "token-files")


_FILES = pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """The documents in ``files``: doc_id, start (ids before it in all files), n_tokens, ids_crc32 and ids.

    ids is left out unless ``with_ids``.  Ids are returned as bigint; the checksum is that of
    their little-endian 32-bit form.
    """
    ship_package(files.sparkSession)
    # One row per file, so one task can sum them up.
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    placed = written(files.withColumn("first", before), "token-file-starts")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(batch.column(c).to_pylist() for c in ("path", "first")), strict=True):
                with open_input(path) as stream:
                    for doc_ids, lengths, ids in read_blocks(stream):
                        ends = np.cumsum(lengths)
                        small = ids.astype("<u4")
                        sums = [zlib.crc32(small[e - n : e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                        columns = [pa.array(doc_ids), pa.array(first + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                        if with_ids:
                            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                            columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int64))))
                            names.append("ids")
                        first += len(ids)
                        yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return placed.repartition(max(1, placed.count()), "part").mapInArrow(read, schema)


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes every document's token ids to files and lists the documents as read back from them.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    return tokenize(read_table(spark, data_dir, "documents"), tokenizer_file)


def tokenize(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``documents`` written as token files and read back, without the ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = fresh_path(documents.sparkSession, "llm", "tokens")
    return read_token_files(write_token_files(documents, tokenizer_file, folder), with_ids=False)
