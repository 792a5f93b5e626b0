"""Compressed token-id files: range asymmetric numeral systems over 32-bit ids.

A store is a Parquet folder, so any storage works and lost tasks leave nothing
behind.  Its rows are segments: consecutive documents in ascending id order and
one frequency table that all blocks of the segment share.  A block is coded by
itself.  Its ids are dealt over interleaved lanes that advance together, which
turns each step into a few array operations.  Lane states are stored every
``CHECKPOINT_STEPS`` steps, so parts of a block can be decoded in parallel, and a
checksum guards each block.

A null text counts as empty; each document has at least its end id.  Documents
with a null id come first.  An empty table gives a store without segments.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.word_tokens import ID_BYTES, text_encoder

TABLE_BITS = 20
LOWEST = np.uint64(1 << 31)
MAX_LANES = 1024
CHECKPOINT_STEPS = 256
BLOCK_TOKENS = 1 << 20
SEGMENT_TOKENS = 1 << 22
HEADER = struct.Struct("<IIIII")  # ids, lanes, checkpoints, words, crc32 of the ids
SCHEMA = ("shard int, segment int, first_token long, doc_ids array<long>, n_tokens array<long>, "
          "symbols binary, frequencies binary, blocks array<binary>")


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols in ids, ascending, and frequencies that add up to ``1 << TABLE_BITS``."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    room = (1 << TABLE_BITS) - len(symbols)
    frequencies = 1 + counts.astype(np.int64) * room // counts.sum()
    frequencies[counts.argmax()] += (1 << TABLE_BITS) - frequencies.sum()
    return symbols, frequencies


def encode_block(ids: np.ndarray, symbols: np.ndarray, frequencies: np.ndarray) -> bytes:
    """Code one block; steps run backwards, as the decoder's run forwards."""
    lanes = int(np.clip(len(ids) // CHECKPOINT_STEPS, 1, MAX_LANES))
    freq = frequencies.astype(np.uint64)
    low = np.cumsum(freq) - freq
    at = np.zeros(int(symbols[-1]) + 1, np.int32)
    at[symbols] = np.arange(len(symbols))
    at = at[ids]
    freq, low = freq[at], low[at]
    # A state at or above this limit would overflow; its lower half goes out first.
    limit = freq << np.uint64(63 - TABLE_BITS)
    states = np.full(lanes, LOWEST)
    words, states_at, words_at, n_words = [], [], [], 0
    for step in range((len(ids) - 1) // lanes, -1, -1):
        part = slice(step * lanes, min(len(ids), (step + 1) * lanes))
        x = states[:part.stop - part.start]
        full = x >= limit[part]
        words.append(x[full].astype(np.uint32))
        n_words += len(words[-1])
        x = np.where(full, x >> np.uint64(32), x)
        f = freq[part]
        quotient = x // f
        states[:len(x)] = (quotient << np.uint64(TABLE_BITS)) + (x - quotient * f) + low[part]
        if step % CHECKPOINT_STEPS == 0:
            states_at.append(states.copy())
            words_at.append(n_words)
    head = HEADER.pack(len(ids), lanes, len(words_at), n_words, zlib.crc32(ids.astype("<u4").tobytes()))
    return b"".join([head, np.array(words_at[::-1], "<u4").tobytes(),
                     np.array(states_at[::-1], "<u8").tobytes(),
                     np.concatenate(words[::-1]).astype("<u4").tobytes()])


class BlockDecoder:
    """Decodes the blocks of one segment."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        freq = frequencies.astype(np.uint64)
        self._symbols, self._freq = symbols, freq
        self._low = np.cumsum(freq) - freq
        self._at = np.repeat(np.arange(len(symbols), dtype=np.int32), frequencies)

    def part(self, block: bytes, checkpoint: int) -> np.ndarray:
        """The ids from one checkpoint to the next."""
        n, lanes, parts, n_words, _ = HEADER.unpack_from(block)
        at = HEADER.size
        words_at = np.frombuffer(block, "<u4", parts, at)
        states = np.frombuffer(block, "<u8", parts * lanes, at + 4 * parts)
        states = states[checkpoint * lanes:(checkpoint + 1) * lanes].copy()
        words = np.frombuffer(block, "<u4", n_words, at + 4 * parts + 8 * parts * lanes).astype(np.uint64)
        word = n_words - int(words_at[checkpoint])
        first = checkpoint * CHECKPOINT_STEPS * lanes
        out = np.empty(min(n - first, CHECKPOINT_STEPS * lanes), np.int32)
        for start in range(0, len(out), lanes):
            x = states[:len(out) - start]
            slot = x & np.uint64((1 << TABLE_BITS) - 1)
            at = self._at[slot.astype(np.int64)]
            out[start:start + lanes] = at
            x = self._freq[at] * (x >> np.uint64(TABLE_BITS)) + slot - self._low[at]
            short = np.flatnonzero(x < LOWEST)
            x[short] = (x[short] << np.uint64(32)) | words[word:word + len(short)]
            word += len(short)
            states[:len(x)] = x
        return self._symbols[out]

    def decode(self, block: bytes) -> np.ndarray:
        """All ids of a block, checked against its checksum."""
        parts, crc = HEADER.unpack_from(block)[2::2]
        ids = np.concatenate([self.part(block, i) for i in range(parts)])
        if zlib.crc32(ids.astype("<u4").tobytes()) != crc:
            raise ValueError("the ids of a block do not match its checksum")
        return ids


def _segment(shard: int, number: int, first: int, doc_ids: list, pieces: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(pieces), "<u4")
    symbols, frequencies = frequency_table(ids)
    return {"shard": shard, "segment": number, "first_token": first, "doc_ids": doc_ids,
            "n_tokens": [len(p) // ID_BYTES for p in pieces],
            "symbols": symbols.astype("<u4").tobytes(), "frequencies": frequencies.astype("<u4").tobytes(),
            "blocks": [encode_block(ids[a:a + BLOCK_TOKENS], symbols, frequencies)
                       for a in range(0, len(ids), BLOCK_TOKENS)]}


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and store the ids in ascending document order."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = text_encoder(tokenizer_path), TaskContext.get().partitionId()
        number = first = size = 0
        doc_ids, pieces = [], []
        for pdf in batches:
            for doc_id, ids in zip(pdf["id"].astype("Int64"), encoder.encode(pdf["text"].tolist())):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                pieces.append(ids + end)
                size += len(pieces[-1]) // ID_BYTES
                if size >= SEGMENT_TOKENS:
                    yield pd.DataFrame([_segment(shard, number, first, doc_ids, pieces)])
                    number, first, size, doc_ids, pieces = number + 1, first + size, 0, [], []
        if pieces:
            yield pd.DataFrame([_segment(shard, number, first, doc_ids, pieces)])

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInPandas(encode, SCHEMA).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: id, ``start``, ``n_tokens`` and ``ids``, the little-endian 32-bit ids."""
    return _documents(spark, path, "ids binary", lambda ids: ids)


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with the ids' CRC-32 in place of the ids."""
    return _documents(spark, path, "ids_crc32 long", zlib.crc32)


def _documents(spark: SparkSession, path: str, column: str, digest) -> DataFrame:
    segments = spark.read.schema(SCHEMA).parquet(path)
    # One total per written partition places each partition's first id.
    totals = (segments.select("shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
              .groupBy("shard").agg(F.sum("n").alias("n")).toPandas().sort_values("shard"))
    bases = dict(zip(totals["shard"], totals["n"].cumsum() - totals["n"]))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                decoder = BlockDecoder(np.frombuffer(row.symbols, "<u4"), np.frombuffer(row.frequencies, "<u4"))
                ids = np.concatenate([decoder.decode(b) for b in row.blocks]).astype("<u4").tobytes()
                sizes = np.asarray(row.n_tokens, np.int64)
                ends = np.cumsum(sizes)
                cuts = [ids[ID_BYTES * (e - n):ID_BYTES * e] for n, e in zip(sizes, ends)]
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"),
                                    "start": bases[row.shard] + row.first_token + ends - sizes,
                                    "n_tokens": sizes, column.split()[0]: [digest(c) for c in cuts]})

    return segments.mapInPandas(decode, f"doc_id long, start long, n_tokens long, {column}")
