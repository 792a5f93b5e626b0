"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

Two tokens are linked where their bytes overlap in a document.  A pair of ids is
the more trustworthy, the more often the corpus links it, so each document also
learns how frequent its links are and how many of them are the best for their
second id.  Counting works like an external sort:

1. each block of documents is encoded and aligned, and its pair-document records
   are written as compressed runs, one per range of second ids (``b % buckets``),
   ordered by second id, then first id;
2. one task per bucket merges its runs with a heap.  All pairs of a second id
   arrive together, so they are summed up and their highest count is known before
   the next one begins.  The sums go back to the blocks that asked;
3. each block adds up the answers for its documents.

Only a block's pair totals are sent, not its records, so a pair that every document
has costs one entry per block.

Documents are cut at white space, where both tokenizers start anew, and each
different piece of a block is encoded once.  Texts with unusual white space are
encoded whole.  Texts that are null, empty, or that a tokenizer does not give back
byte for byte have no tokens: their numbers are 0 and their digest is ''.  Rows that
repeat an id, and rows without one, are separate documents.  An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.llm.arrays import compress, expand, firsts, ranges
from dropwise.llm.scratch import write_table

# Text of one block of documents.
BLOCK_CHARS = 1 << 23
# Text per bucket of the merge; pair totals are far smaller.
BUCKET_BYTES = 1 << 27
MIN_BUCKETS = 64
# Pieces that are encoded as one text, and texts in one call.
PIECES = 500
TEXTS = 32
BLANKS = " \n\t"
ODD_BLANK = re.compile(rf"[^\S{BLANKS}]")
PIECE = re.compile(rf"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")
ID_BITS = 32
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_level_alphabet() -> dict[str, int]:
    """Byte of each character that byte-level vocabularies use: printable Latin-1 stands for itself."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _lengths(token_bytes: dict[int, bytes]) -> np.ndarray:
    out = np.zeros(max(token_bytes) + 1, np.int64)
    out[list(token_bytes)] = [len(b) for b in token_bytes.values()]
    return out


class ByteTokens:
    """Byte-level tokenizer; encodes texts that start with a blank."""

    def __init__(self, path: str):
        # Tasks already use all cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items()
                            if all(c in alphabet for c in token)}
        self.n_bytes = _lengths(self.token_bytes)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokens:
    """Sentence-piece tokenizer, which puts a space before each text."""

    SPACE = "▁"

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._tokenizer = t = SentencePieceProcessor(model_file=path)
        self._space = t.piece_to_id(self.SPACE)
        self.token_bytes = {
            i: bytes([int(t.id_to_piece(i)[1:-1], 16)]) if t.is_byte(i)
            else t.id_to_piece(i).replace(self.SPACE, " ").encode()
            for i in range(t.vocab_size())}
        self.n_bytes = _lengths(self.token_bytes)

    def encode(self, texts: list[str]) -> list[list[int]]:
        found = self._tokenizer.encode([t.removeprefix(" ") for t in texts], num_threads=1)
        # Nothing is added to an empty text; before other blanks, the added space is a token of its own.
        return [[self._space] if t == " " else ids if t[0] == " " or ids[:1] != [self._space] else ids[1:]
                for t, ids in zip(texts, found)]


@lru_cache(maxsize=1)
def tokenizer_pair(byte_path: str, piece_path: str) -> tuple[ByteTokens, PieceTokens]:
    """Both tokenizers, kept for the next tasks of a Python worker."""
    return ByteTokens(byte_path), PieceTokens(piece_path)


def pieces(text: str) -> list[str]:
    """Parts of space + text at whose ends both tokenizers end a token; a leading space may be left out."""
    spaced = text.replace("\n", " \n")
    if "  " not in spaced and "\n \n" not in spaced and spaced[-1:] not in BLANKS and not ODD_BLANK.search(text) \
            and "\t" not in text and text[0] not in BLANKS:
        return spaced.split(" ")
    return [" " + text] if ODD_BLANK.search(text) else PIECE.findall(" " + text)


def _ends(tokens, ids: np.ndarray, text: bytes) -> np.ndarray | None:
    """Where each token ends, or None if the tokens do not give the text."""
    given = b"".join(map(tokens.token_bytes.__getitem__, ids.tolist())) == text
    return np.cumsum(tokens.n_bytes[ids]) if given else None


def _runs(parts: list[str]) -> Iterator[list[str]]:
    """Pieces to encode together; those with odd or trailing white space stay alone."""
    for start in range(0, len(parts), PIECES):
        run = parts[start:start + PIECES]
        if ODD_BLANK.search("".join(run)) or any(p[-1] in BLANKS for p in run):
            for plain, own in groupby(run, lambda p: p[-1] not in BLANKS and not ODD_BLANK.search(p)):
                yield from [list(own)] if plain else ([p] for p in own)
        else:
            yield run


def encode_pieces(parts: list[str], tokenizers) -> Iterator[tuple]:
    """For runs of pieces: their byte ends, and ids and ends of both sides (None if not given back)."""
    for runs in batched(_runs(parts), TEXTS):
        texts = ["".join(run) for run in runs]
        for run, text, *ids in zip(runs, texts, *(t.encode(texts) for t in tokenizers)):
            cuts = np.cumsum([len(p.encode()) for p in run])
            ids = [np.array(own, np.int64) for own in ids]
            ends = [_ends(t, own, text.encode()) for t, own in zip(tokenizers, ids)]
            if len(run) == 1 or all(e is not None and (e[np.searchsorted(e, cuts)] == cuts).all() for e in ends):
                yield cuts, ids, ends
            else:
                for part in run:
                    ids = [np.array(t.encode([part])[0], np.int64) for t in tokenizers]
                    yield np.array([len(part.encode())]), ids, [_ends(t, own, part.encode())
                                                                for t, own in zip(tokenizers, ids)]


class AlignedPieces:
    """Links, groups and their text for each piece of a list."""

    def __init__(self, parts: list[str], tokenizers):
        size, lost, sides = 0, [], ([], [])
        cuts = []
        for own_cuts, ids, ends in encode_pieces([p if p[:1] and p[0] in BLANKS else " " + p for p in parts], tokenizers):
            given = all(e is not None for e in ends)
            lost += [not given] * len(own_cuts)
            cuts.append(own_cuts + size)
            for side, i, e in zip(sides, ids, ends):
                # A piece that was not given back counts as one token; its documents are left out.
                side.append((i, e + size) if given else ([0], own_cuts[-1:] + size))
            size += int(own_cuts[-1])
        self.lost = np.array(lost, bool)
        cuts = np.concatenate([[0], *cuts])
        (a_ids, a_ends), (b_ids, b_ends) = (
            (np.concatenate([np.asarray(i, np.int64) for i, _ in side] or [np.zeros(0, np.int64)]),
             np.concatenate([e for _, e in side] or [np.zeros(0, np.int64)])) for side in sides)
        # Between two ends of either side lies the overlap of one token of each.
        overlaps = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        first = firsts(overlaps)
        overlaps, groups = overlaps[first], overlaps[~first]
        links = (b_ids[np.searchsorted(b_ends, overlaps)] << ID_BITS) | a_ids[np.searchsorted(a_ends, overlaps)]
        self.link_cuts = np.searchsorted(overlaps, cuts, "right")
        order = np.argsort(links)
        first = firsts(links[order])
        self.pairs, self.links = links[order][first], np.empty(len(links), np.int64)
        self.links[order] = np.cumsum(first) - 1
        self.counts = np.diff([np.searchsorted(e, cuts, "right") for e in (a_ends, b_ends, groups, overlaps)])
        self.texts = self._group_texts(a_ids, np.searchsorted(groups, a_ends), b_ids,
                                       np.searchsorted(groups, b_ends), cuts, groups)

    @staticmethod
    def _group_texts(a_ids, a_groups, b_ids, b_groups, cuts, groups) -> list[str]:
        """Each piece's groups as ``a1,a2|b1;``."""
        half = np.concatenate([a_groups * 2, b_groups * 2 + 1])
        order = np.argsort(half, kind="stable")
        half = half[order]
        last = firsts(half[::-1])[::-1]
        # What follows an id: the next one, the other side or the next group.
        n_ids = int(max(a_ids.max(initial=0), b_ids.max(initial=0))) + 1
        names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(n_ids)], object)
        words = names[np.concatenate([a_ids, b_ids])[order] + n_ids * np.where(last, half % 2 + 1, 0)].tolist()
        ends = np.searchsorted(half, 2 * np.searchsorted(groups, cuts, "right")).tolist()
        return ["".join(words[x:y]) for x, y in pairwise(ends)]


def _sum_by(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(firsts(keys))
    return keys[starts], np.add.reduceat(weights[order], starts) if len(starts) else weights[:0]


def align_block(texts: list[str | None], tokenizers, buckets: int) -> tuple[dict, list[tuple]]:
    """Columns with each document's numbers, and the block's runs (bucket, pairs, documents)."""
    index: defaultdict[str, int] = defaultdict()
    index.default_factory = index.__len__
    codes = [np.array(list(map(index.__getitem__, pieces(t))) if t else [], np.int64) for t in texts]
    aligned = AlignedPieces(list(index), tokenizers)
    codes = [c if not aligned.lost[c].any() else c[:0] for c in codes]
    found = {name: [int(per_piece[c].sum()) for c in codes] for name, per_piece in zip(COUNTS, aligned.counts)}
    found["groups_sha256"] = [
        hashlib.sha256("".join([aligned.texts[i] for i in c.tolist()])[:-1].encode()).hexdigest() if len(c) else ""
        for c in codes]

    # How often each document has each piece, then each link of these pieces.
    docs = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    keys, times = _sum_by(docs * max(len(index), 1) + np.concatenate([*codes, np.zeros(0, np.int64)]),
                          np.ones(len(docs), np.int64))
    docs, parts = np.divmod(keys, max(len(index), 1))
    n_links = np.diff(aligned.link_cuts)[parts]
    pair = aligned.links[ranges(aligned.link_cuts[parts], n_links)]
    keys, times = _sum_by(pair * max(len(texts), 1) + np.repeat(docs, n_links), np.repeat(times, n_links))
    pair, docs = np.divmod(keys, max(len(texts), 1))

    bucket = (aligned.pairs >> ID_BITS)[pair] % buckets
    runs = []
    for number in np.unique(bucket):
        own = bucket == number
        which, entries = np.unique(pair[own], return_counts=True)
        _, totals = _sum_by(pair[own], times[own])
        runs.append((int(number), compress(aligned.pairs[which], totals, entries), compress(docs[own], times[own])))
    return found, runs


def _align(tokenizer_paths: tuple[str, str], buckets: int, schema: pa.Schema):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list]]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for ident, text in zip(batch["id"], batch["text"].to_pylist()):
                ids.append(ident.as_py())
                texts.append(text)
                size += len(text or "")
                if size >= BLOCK_CHARS:
                    yield ids, texts
                    ids, texts, size = [], [], 0
        if ids:
            yield ids, texts

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(blocks(batches)):
            found, runs = align_block(texts, tokenizer_pair(*tokenizer_paths), buckets)
            nulls = [None] * len(runs)
            columns = {"block": [first + number] * (len(ids) + len(runs)), "doc": [*range(len(ids)), *nulls],
                       "id": ids + nulls, **{name: own + nulls for name, own in found.items()},
                       **{name: [None] * len(ids) + [r[i] for r in runs]
                          for i, name in enumerate(("bucket", "pairs", "documents"))}}
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in schema.names}, schema)
    return align


def merge_runs(runs: list[np.ndarray]) -> list[np.ndarray]:
    """For each run of (pairs, totals): the sums over all runs, and whether they are the highest of their second id."""
    def sides(number: int) -> Iterator[tuple[int, int, int, int]]:
        side = runs[number][0] >> ID_BITS
        starts = np.flatnonzero(firsts(side))
        for start, end in pairwise([*starts.tolist(), len(side)]):
            yield int(side[start]), number, start, end

    answers = [np.zeros((2, run.shape[1]), np.int64) for run in runs]
    for _, parts in groupby(heapq.merge(*map(sides, range(len(runs)))), key=lambda part: part[0]):
        parts = list(parts)
        pairs, at = np.unique(np.concatenate([runs[n][0, x:y] for _, n, x, y in parts]), return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, at, np.concatenate([runs[n][1, x:y] for _, n, x, y in parts]))
        found, start = np.stack([sums, sums == sums.max()])[:, at], 0
        for _, n, x, y in parts:
            answers[n][:, x:y] = found[:, start:start + y - x]
            start += y - x
    return answers


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    answers = merge_runs([expand(data, 3)[:2] for data in rows["pairs"]])
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "answers": [compress(*a) for a in answers]})


def _contribute(runs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Per document of a block: links that are the best of their second id, and the sum of all links' counts."""
    found = answers.set_index("bucket")["answers"]
    docs, best, counts = [], [], []
    for run in runs.itertuples():
        entries = expand(run.pairs, 3)[2]
        doc, times = expand(run.documents, 2)
        count, is_best = np.repeat(expand(found[run.bucket], 2), entries, axis=1)
        docs.append(doc)
        best.append(times * is_best)
        counts.append(times * count)
    doc = np.concatenate(docs)
    sums = np.zeros((2, int(doc.max()) + 1), np.int64)
    np.add.at(sums[0], doc, np.concatenate(best))
    np.add.at(sums[1], doc, np.concatenate(counts))
    return pd.DataFrame({"block": runs["block"].iloc[0], "doc": np.arange(sums.shape[1]), "n_best": sums[0],
                         "count_sum": sums[1]})


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its tokens, groups and links, ``n_best``, ``count_sum`` and ``groups_sha256``.

    ``byte_path`` names a byte-level tokenizer's JSON file, ``piece_path`` a
    sentence-piece model.  ``n_best`` counts the links whose pair the corpus has most
    often among all pairs of the second id; ``count_sum`` adds up how often it has each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(MIN_BUCKETS, size // BUCKET_BYTES)
    counts = ", ".join(f"{name} long" for name in COUNTS)
    empty = docs.sparkSession.createDataFrame([], (
        f"block long, doc long, id {rows.schema['id'].dataType.simpleString()}, {counts}, groups_sha256 string, "
        "bucket int, pairs binary, documents binary"))
    stored = write_table(rows.mapInArrow(_align((byte_path, piece_path), buckets, empty.toArrow().schema),
                                         empty.schema), "alignment")
    runs = stored.where("bucket is not null")
    answers = write_table(runs.select("block", "bucket", "pairs").groupBy("bucket").applyInPandas(
        _merge, "block long, bucket int, answers binary"), "pair-counts")
    sums = runs.select("block", "bucket", "pairs", "documents").groupBy("block").cogroup(
        answers.groupBy("block")).applyInPandas(_contribute, "block long, doc long, n_best long, count_sum long")
    return stored.where("bucket is null").join(sums, ["block", "doc"], "left").select(
        F.col("id").alias(id_col), *COUNTS, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
        "groups_sha256")
