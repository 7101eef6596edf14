"""Token ids in packed binary files, and back.

Texts are encoded in ascending ``doc_id`` order, an end id follows each, and
the ids are packed with Simple-8b: a 64-bit word holds a 4-bit selector and as
many ids of equal width as fit into the other 60 bits.  An id over 60 bits is
escaped: selector 15 and its place in a list of such ids.

The packed words are rows of a Parquet table, so that a lost or repeated task
never leaves half a file behind.  One row holds a run of documents:

* ``part``, ``run``      order of the rows; ids go on from one to the next
* ``doc_ids``, ``sizes`` the documents and how many ids each has
* ``offsets``            where each block of ``BLOCK`` ids begins, in words
* ``escapes``            ids over 60 bits, as little-endian words
* ``words``              the packed words, little-endian

Blocks start on a word of their own, so all blocks of a row are decoded side by
side, and any document can be read without those before it.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaar.llm.columns import pieces, share_code
from bazaar.llm.word_arrays import WordIds, byte_set, letter_ends, text_bytes
from bazaar.session import new_work_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
BLOCK = 1024
ROW_BYTES = 4 << 20
KEPT_WORDS = 1_000_000
ESCAPE = 15
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)
COUNTS = 60 // WIDTHS
JOINABLE = re.compile(r" ?\S+")
SPACE, BREAK = byte_set(b" "), byte_set(range(9, 14))
SOLID = byte_set(range(33, 127))
TWO_BYTES = byte_set(range(0xC3, 0xE0))
FILE_SCHEMA = "part int, run int, doc_ids array<long>, sizes array<long>, offsets array<int>, n_ids long, escapes binary, words binary"
FILE_TYPES = {
    "part": pa.int32(),
    "run": pa.int32(),
    "doc_ids": pa.list_(pa.int64()),
    "sizes": pa.list_(pa.int64()),
    "offsets": pa.list_(pa.int32()),
    "n_ids": pa.int64(),
    "escapes": pa.binary(),
    "words": pa.binary(),
}


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder(WordIds):
    """A byte-level tokenizer that works out each word once."""

    def __init__(self, path: str):
        super().__init__(KEPT_WORDS)
        self.tokenizer = Tokenizer.from_file(path)
        self.line_break = self.ids("\n")[0]
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self.added_bytes = re.compile(self.added.pattern.encode())

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like that of all words; texts that hold a token of the vocabulary's own list go to the library as a whole."""
        if not self.added_bytes.search(text_bytes(texts)[0]):
            return super().encode(texts)
        given = texts.to_pylist()
        whole = {row: self.ids(text) for row, text in enumerate(given) if self.added.search(text or "")}
        ids, sizes = super().encode(pa.array([None if row in whole else text for row, text in enumerate(given)], texts.type))
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        for row, own in whole.items():
            parts[row], sizes[row] = own, len(own)
        return np.concatenate(parts), sizes

    def word_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where words start: places that the vocabulary's own splitting always cuts at.

        It cuts between a letter and another ASCII character, before a space or
        line break that follows a visible character, and after a
        single line break.
        Where that is unclear (rare kinds of space), words stay together.
        """
        cut = np.zeros(len(data), bool)
        before, here = data[:-1], data[1:]
        visible = SOLID[before]
        visible[1:] |= (before[1:] >= 0x80) & TWO_BYTES[data[:-2]]
        cut[1:] = letter_ends(data) | (visible & (SPACE | BREAK)[here])
        single = BREAK[before]
        single[1:] &= visible[:-1]
        cut[1:] |= single & (SOLID | TWO_BYTES)[here]
        rows = bounds[:-1]
        cut[rows[rows < len(data)]] = True
        return np.flatnonzero(cut)

    def learn(self, new: dict[int, str]) -> None:
        """Work out new words.  Those without inner space go as lines of one text; the id of a line break parts them."""
        joined = {x: word for x, word in new.items() if JOINABLE.fullmatch(word)}
        for x in new.keys() - joined.keys():
            self.words[x] = self.ids(new[x]).tobytes()
        found = self.ids("\n".join(joined.values()))
        breaks = np.flatnonzero(found == self.line_break).tolist()
        for x, a, b in zip(joined, [-1, *breaks], [*breaks, len(found)], strict=False):
            self.words[x] = found[a + 1 : b].tobytes()


@cache
def load_encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def pack(ids: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed words of ``ids`` (unsigned), the first word of each block, and the escaped ids."""
    ids = ids.astype(np.uint64)
    size = len(ids)
    ends = np.minimum(np.arange(0, size, block) + block, size)
    # the selector that each id needs, a row for each block; places after its end need none
    need = np.zeros((len(ends), block + int(COUNTS[0])), np.uint8)
    own = np.zeros(len(ends) * block, np.uint8)
    largest = int(ids.max(initial=0))
    for width in WIDTHS[WIDTHS < largest.bit_length()]:
        own[:size] += ids >= np.uint64(1 << int(width))
    need[:, :block] = own.reshape(-1, block)
    # the narrowest width at which the ids from each place on fill a word
    choice = np.full((len(ends), block), ESCAPE, np.uint8)
    most, reach = need, 1
    for selector in range(len(WIDTHS) - 1, -1, -1):
        while reach < COUNTS[selector]:
            step = min(reach, COUNTS[selector] - reach)
            most, reach = np.maximum(most[:, : most.shape[1] - step], most[:, step:]), reach + step
        choice[most[:, :block] <= selector] = selector
    choice = choice.reshape(-1).astype(np.int64)
    # all blocks step through their words together
    at, owner = np.arange(0, size, block), np.arange(len(ends))
    starts, owners = [], []
    counts = np.append(COUNTS, [1, 1])
    while len(at):
        starts.append(at)
        owners.append(owner)
        at = at + counts[choice[at]]
        going = at < ends[owner]
        at, owner = at[going], owner[going]
    first = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
    order = np.argsort(first)
    first, owner = first[order], owner[order]
    selectors = choice[first]
    taken = np.minimum(counts[selectors], ends[owner] - first)
    words = selectors.astype(np.uint64) << np.uint64(60)
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    for selector in np.unique(selectors[selectors != ESCAPE]):
        own = np.flatnonzero(selectors == selector)
        for slot in range(COUNTS[selector]):
            own = own[taken[own] > slot]
            words[own] |= ids[first[own] + slot] << np.uint64(slot * WIDTHS[selector])
    return words, np.searchsorted(first, np.arange(0, size, block)), ids[first[escaped]]


def unpack(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, size: int, block: int = BLOCK) -> np.ndarray:
    """The ``size`` ids of packed words, all blocks at once."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [1, 1])[selectors]
    owner = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    before = np.cumsum(counts) - counts
    starts = before - before[offsets][owner] + owner * block
    taken = np.minimum(counts, np.minimum((owner + 1) * block, size) - starts)
    ids = np.zeros(size, np.uint64)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            ids[starts[own]] = escapes[words[own] & np.uint64((1 << 60) - 1)]
            continue
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            own = own[taken[own] > slot]
            ids[starts[own] + slot] = (words[own] >> np.uint64(slot * width)) & np.uint64((1 << width) - 1)
    return ids


def _pack_batches(path: str, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, run, part = load_encoder(path), 0, TaskContext.get().partitionId()
    for batch in batches:
        for piece in pieces(batch, "text", ROW_BYTES):
            ids, sizes = encoder.encode(piece.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            words, offsets, escapes = pack(ids)
            row = [part, run, piece.column("doc_id").to_pylist(), sizes + 1, offsets, len(ids), escapes.tobytes(), words.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, FILE_TYPES.values(), strict=True)], names=list(FILE_TYPES))
            run += 1


def write_ids(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``docs`` in ascending ``doc_id`` order (rows without one first) into packed files in ``folder``.

    A null or empty text has the end id only.  One shuffle puts the texts in
    order; each task then encodes its range of ids piece by piece.
    """
    share_code(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    packed = ordered.mapInArrow(partial(_pack_batches, vocabulary or default_vocabulary(), end_id), FILE_SCHEMA)
    packed.write.parquet(folder)


def _read_batches(with_ids: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            words, escapes = (np.frombuffer(row[name], np.uint64) for name in ("words", "escapes"))
            ids = unpack(words, np.array(row["offsets"], np.int64), escapes, row["n_ids"]).astype("<u4")
            cuts = np.concatenate([[0], np.cumsum(row["sizes"])])
            size = len(row["doc_ids"])
            found = {
                "part": pa.array([row["part"]] * size, pa.int32()),
                "run": pa.array([row["run"]] * size, pa.int32()),
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "place": pa.array(cuts[:-1]),
                "n_ids": pa.array(np.diff(cuts)),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.int64()),
            }
            if with_ids:
                found["ids"] = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.astype(np.int64)))
            yield pa.RecordBatch.from_pydict(found)


def read_ids(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document from packed files.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_ids``, the
    ``ids_crc32`` of its ids as little-endian 32-bit integers and, if asked for,
    the ``ids``.  Where each row of the files starts comes from one small row
    per task that wrote them and from the sizes within its part.
    """
    share_code(spark)
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = totals.select("part", F.expr("sum(total) over (order by part) - total").alias("before"))
    within = F.expr("sum(n_ids) over (partition by part order by run) - n_ids").alias("within")
    starts = files.select("part", "run", within).join(before, "part").select("part", "run", (F.col("before") + F.col("within")).alias("before"))
    fields = "part int, run int, doc_id long, place long, n_ids long, ids_crc32 long" + ", ids array<long>" * with_ids
    found = files.mapInArrow(partial(_read_batches, with_ids), fields).join(starts, ["part", "run"])
    return found.withColumn("start", F.col("before") + F.col("place")).select("doc_id", "start", "n_ids", "ids_crc32", *["ids"] * with_ids)


def stored_ids(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write ``docs`` as packed ids into the shared folder; return what ``read_ids`` finds there, without the ids."""
    folder = new_work_dir(spark, "token-ids")
    write_ids(docs, folder, vocabulary)
    return read_ids(spark, folder, with_ids=False)
