"""Removal of passages that already stand in an earlier document, or earlier in the same one.

A window is a run of ``WINDOW`` words.  Most windows of a corpus are unique, and a
count-min sketch finds nearly all of those without comparing any text:

1. documents are stored in blocks.  Each block sketches its windows: two counters
   each, sent as sorted, compressed positions to the owners of the counters;
2. an owner merges the sketches and answers which of the positions were counted
   more than once.  A window counts as repeated if both of its counters were.  Counters
   can only be too high, so no repeated window is missed;
3. only these windows are grouped exactly, by 128-bit digests of their words.
   Neighbouring ones go as segments that are cut where the text itself says so.
   Copies therefore consist of equal segments, and a text with thousands of copies
   is reduced to one set of segments before its windows are compared singly.

Every word in a window that also starts earlier is removed.  "Earlier" goes by id, then
by place; of rows that repeat an id, those stored first come first, and rows
without an id come last.  Words are runs of other than ASCII white space and are
compared unchanged.  A null text has no words.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.llm.arrays import compress, expand, firsts, ranges
from dropwise.llm.scratch import write_table

WINDOW = 20
BLOCK_CHARS = 1 << 22
# Counters of a sketch row for each window of the corpus; 8 let one unique window in 70 pass.
COUNTERS = 8
DEPTH = 2
# Counted positions that one owner merges on average.
OWNER_ROWS = 1 << 21
# A segment ends before one window in this many, chosen by content.
SEGMENT_WINDOWS = 32
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
BLOCK = "words binary, vocabulary binary, lengths binary, n_windows long"


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class WordBlock:
    """The words of a block of documents, with digests of any run of them."""

    def __init__(self, row: dict):
        self.vocabulary = zstandard.decompress(row["vocabulary"]).split()
        self.words, self.lengths = expand(row["words"])[0], expand(row["lengths"])[0]
        self.starts = np.cumsum(self.lengths) - self.lengths
        digests = b"".join(xxhash.xxh3_128_digest(w) for w in self.vocabulary)
        digests = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        self._sums = []
        for side, base in enumerate(BASES):
            powers = np.repeat(np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64), len(self.words) + 1, axis=1)
            powers[:, 0] = 1
            forward, back = np.multiply.accumulate(powers, axis=1)
            self._sums.append((np.append(np.uint64(0), np.cumsum(digests[self.words, side] * forward[:-1])), back))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of each window, and the number of its document."""
        counts = np.maximum(self.lengths - size + 1, 0)
        return ranges(self.starts, counts), np.repeat(np.arange(len(counts)), counts)

    def digest(self, side: int, first: np.ndarray, n_words) -> np.ndarray:
        """Half ``side`` of the digests of runs of words."""
        sums, back = self._sums[side]
        return _mix((sums[first + n_words] - sums[first]) * back[first])


def _store(size: int, schema: pa.Schema):
    def row(ids: list[pa.Array], texts: list[bytes], block: int) -> pa.RecordBatch:
        index: defaultdict[bytes, int] = defaultdict()
        index.default_factory = index.__len__
        words = [np.array(list(map(index.__getitem__, t.split())), np.int64) for t in texts]
        lengths = np.array([len(w) for w in words])
        values = {"block": [block], "words": [compress(np.concatenate(words))],
                  "vocabulary": [zstandard.compress(b" ".join(index))], "lengths": [compress(lengths)],
                  "n_windows": [int(np.maximum(lengths - size + 1, 0).sum())]}
        all_ids = pa.concat_arrays(ids)
        values["ids"] = pa.ListArray.from_arrays(pa.array([0, len(all_ids)], pa.int32()), all_ids)
        return pa.RecordBatch.from_pydict({n: values[n] for n in schema.names}, schema)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, texts, chars = [], [], 0
        for batch in batches:
            start = 0
            for i, text in enumerate(batch["text"]):
                texts.append((text.as_py() or "").encode())
                chars += len(texts[-1])
                if chars >= BLOCK_CHARS:
                    yield row([*ids, batch["id"][start:i + 1]], texts, block)
                    ids, texts, chars, start, block = [], [], 0, i + 1, block + 1
            ids.append(batch["id"][start:])
        if texts:
            yield row(ids, texts, block)
    return store


def counter_positions(digests: np.ndarray, width: int) -> np.ndarray:
    """The counter of each digest in every row of the sketch."""
    rows = [_mix(digests + np.uint64(r)) % np.uint64(width) + np.uint64(r * width) for r in range(DEPTH)]
    return np.concatenate(rows).astype(np.int64)


def _sketch(size: int, width: int, per_owner: int):
    """Per block and owner: the positions that the block counts, ascending."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = WordBlock(row)
                at = np.sort(counter_positions(block.digest(0, block.windows(size)[0], size), width))
                owners = at // per_owner
                starts = np.flatnonzero(firsts(owners))
                parts = np.split(at, starts[1:]) if len(at) else []
                yield pa.RecordBatch.from_pydict({
                    "owner": pa.array(owners[starts]), "block": pa.array([row["block"]] * len(parts), pa.int64()),
                    "counted": pa.array([compress(np.diff(p, prepend=0)) for p in parts], pa.binary())})
    return sketch


def _merge(sketches: pa.Table) -> pa.Table:
    """Per block: which of its positions were counted more than once, by any blocks."""
    parts = [np.cumsum(expand(data)[0]) for data in sketches["counted"].to_pylist()]
    everything = np.sort(np.concatenate(parts))
    first = firsts(everything)
    repeated = np.unique(everything[~first])
    marks = []
    for part in parts:
        at = np.minimum(np.searchsorted(repeated, part), max(len(repeated) - 1, 0))
        marks.append(np.packbits(repeated[at] == part if len(repeated) else np.zeros(len(part), bool)).tobytes())
    return pa.table({"owner": sketches["owner"], "block": sketches["block"],
                     "n_counted": pa.array([len(p) for p in parts], pa.int64()), "marks": pa.array(marks, pa.binary())})


def _rows(block: dict, ids: pa.Array, doc: np.ndarray, word: np.ndarray, **columns) -> pa.Table:
    return pa.table({**{name: pa.array(values) for name, values in columns.items()},
                     "id": ids.take(pa.array(doc)), "block": pa.array([block["block"]] * len(word), pa.int64()),
                     "word": pa.array(word)})


def _opened(blocks: pa.Table) -> tuple[dict, WordBlock, pa.Array]:
    """The only row of a group of blocks, its words and ids."""
    row = blocks.drop_columns("ids").to_pylist()[0]
    return row, WordBlock(row), blocks["ids"].combine_chunks().flatten()


def _segments(size: int, width: int):
    """Runs of windows whose counters were all counted more than once, cut by content."""
    def segments(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row, block, ids = _opened(blocks)
        word, doc = block.windows(size)
        digests = block.digest(0, word, size)
        marks = np.zeros(len(word) * DEPTH, bool)
        answers = answers.sort_by("owner")
        marks[np.argsort(counter_positions(digests, width), kind="stable")] = np.concatenate(
            [np.unpackbits(np.frombuffer(m, np.uint8), count=n).astype(bool)
             for m, n in zip(answers["marks"].to_pylist(), answers["n_counted"].to_pylist())] or [marks])
        repeated = marks.reshape(DEPTH, -1).all(axis=0)
        word, doc, cut = word[repeated], doc[repeated], digests[repeated] % np.uint64(SEGMENT_WINDOWS) == 0
        starts = np.flatnonzero(cut | np.append(True, np.diff(word) != 1)[:len(word)] | firsts(doc))
        n = np.diff(starts, append=len(word))
        word, doc = word[starts], doc[starts]
        low, high = (block.digest(side, word, n + size - 1).view(np.int64) for side in range(2))
        return _rows(row, ids, doc, word, low=low, high=high, n=n)
    return segments


def _single_windows(size: int):
    """The windows of each given segment."""
    def windows(blocks: pa.Table, segments: pa.Table) -> pa.Table:
        row, block, ids = _opened(blocks)
        word = ranges(*(segments[c].to_numpy() for c in ("word", "n")))
        doc = np.searchsorted(block.starts, word, "right") - 1
        low, high = (block.digest(side, word, size).view(np.int64) for side in range(2))
        return _rows(row, ids, doc, word, low=low, high=high, n=np.ones(len(word), np.int64))
    return windows


def _without_repeats(size: int):
    """Documents of a block without the words that the given windows cover."""
    def kept(blocks: pa.Table, repeats: pa.Table) -> pa.Table:
        _, block, ids = _opened(blocks)
        first, n = (repeats[c].to_numpy() for c in ("word", "n"))
        change = np.zeros(len(block.words) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + n + size - 1, -1)
        keep = np.cumsum(change[:-1]) == 0
        texts, removed = [], []
        for start, length in zip(block.starts.tolist(), block.lengths.tolist()):
            own = keep[start:start + length]
            words = block.words[start:start + length][own].tolist()
            texts.append(b" ".join([block.vocabulary[w] for w in words]).decode())
            removed.append(length - len(words))
        return pa.table({"id": ids, "n_words": pa.array(block.lengths), "n_removed": pa.array(removed, pa.int64()),
                         "text": pa.array(texts, pa.string())})
    return kept


def _repeats(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first of each kind of run, and all runs that are not the first of their kind."""
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "block", "word")
    kinds = write_table(found.groupBy("low", "high", "n").agg(F.min(place).alias("first"), F.count("*").alias("runs")),
                        "kinds")
    later = found.join(kinds.where("runs > 1").select("low", "high", "n", "first"), ["low", "high", "n"]).where(
        place > F.col("first"))
    return kinds.select("first.block", "first.word", "n"), later.select("block", "word", "n")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed`` and ``text``, the words left, joined by one space."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    empty = docs.sparkSession.createDataFrame([], f"block long, ids array<{id_type}>, {BLOCK}")
    blocks = write_table(rows.mapInArrow(_store(window, empty.toArrow().schema), empty.schema), "word-blocks")
    n_windows = blocks.agg(F.sum("n_windows")).first()[0] or 0
    width = max(1, n_windows * COUNTERS)
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_windows * DEPTH // OWNER_ROWS)
    sketches = blocks.drop("ids").mapInArrow(_sketch(window, width, width * DEPTH // owners + 1),
                                             "owner long, block long, counted binary")
    answers = sketches.groupBy("owner").applyInArrow(_merge, "owner long, block long, n_counted long, marks binary")

    by_block = blocks.groupBy("block")
    runs = f"low long, high long, n long, id {id_type}, block long, word long"
    segments = write_table(by_block.cogroup(answers.groupBy("block")).applyInArrow(_segments(window, width), runs),
                           "segments")
    first_segments, later_segments = _repeats(segments)
    windows = write_table(by_block.cogroup(first_segments.groupBy("block")).applyInArrow(
        _single_windows(window), runs), "windows")
    _, later_windows = _repeats(windows)
    return by_block.cogroup(later_segments.unionByName(later_windows).groupBy("block")).applyInArrow(
        _without_repeats(window), f"id {id_type}, n_words long, n_removed long, text string").withColumnRenamed(
        "id", id_col)
