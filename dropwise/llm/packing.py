"""Pack documents into as few fixed-size training sequences as possible.

How well pieces fit depends on their lengths alone, and there are at most
``capacity`` different lengths.  The search therefore runs on the table of
lengths and counts, however many pieces there are, and yields patterns: a
filling of one sequence and how often it is used.  Pieces are then numbered
within their length and take the places of the patterns in that order.

The search is a bin completion.  It takes the longest piece left, lists fillings
of the rest that no other filling dominates, and branches over them, tightest
first.  A branch ends when the room it has wasted already rules out fewer
sequences than the best solution known, which starts as best-fit decreasing.

A null text counts as empty, and an empty document still has its end id.
Documents repeated under one id are packed as often as they occur.  An empty
table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.llm.scratch import write_table
from dropwise.llm.word_tokens import ID_BYTES, text_encoder

# A pattern: the lengths in one sequence, longest first, and its number of uses.
Pattern = tuple[tuple[int, ...], int]
# Bounds of the search: nodes it visits, fillings it branches over at a node,
# and lengths it looks at to list the fillings of one room.
MAX_NODES = 20_000
MAX_BRANCHES = 4
MAX_LOOKS = 4_000


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Each length goes where it leaves the least room; equal sequences move together."""
    uses: Counter = Counter()
    open_: dict[int, list[tuple[int, ...]]] = {}
    rooms: list[int] = []

    def put(filling: tuple[int, ...], n: int) -> None:
        room = capacity - sum(filling)
        if filling not in uses:
            if room not in open_:
                insort(rooms, room)
            open_.setdefault(room, []).append(filling)
        uses[filling] += n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(left, capacity // length)
                put((length,) * each, left // each)
                left %= each
                continue
            room = rooms[at]
            filling = open_[room][-1]
            n = min(left, uses[filling])
            uses[filling] -= n
            if not uses[filling]:
                del uses[filling]
                open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            put((*filling, length), n)
            left -= n
    return list(uses.items())


def undominated_fillings(counts: dict[int, int], lengths: list[int], room: int) -> list[tuple[int, ...]]:
    """Fillings of ``room`` from the ascending ``lengths``, tightest first.

    One piece of exactly this size dominates all else.  Only fillings that no
    further piece fits into are listed, and of equally tight ones those with
    fewer, longer pieces come first, since short pieces are easier to place.
    """
    if counts.get(room):
        return [(room,)]
    found: set[tuple[int, ...]] = set()
    looks = 0
    stack: list[tuple[tuple[int, ...], int, int]] = [((), room, room)]
    while stack and looks < MAX_LOOKS:
        filling, left, longest = stack.pop()
        at = bisect_left(lengths, min(left, longest) + 1) - 1
        branches = []
        while at >= 0 and len(branches) < 64:
            length = lengths[at]
            looks += 1
            if counts[length] > filling.count(length):
                branches.append(((*filling, length), left - length, length))
                if left == length:
                    break
            at -= 1
        exact = [b for b in branches if b[1] == 0 or counts.get(b[1], 0) > b[0].count(b[1]) and b[1] <= b[2]]
        if exact:
            found.update(b[0] if b[1] == 0 else (*b[0], b[1]) for b in exact[:MAX_BRANCHES])
            if len(found) >= MAX_BRANCHES:
                break
        elif branches:
            stack.extend(reversed(branches))
        elif not lengths or left < lengths[0] or all(counts[n] <= filling.count(n)
                                                     for n in lengths[:bisect_left(lengths, left + 1)]):
            found.add(filling)
    return sorted(found, key=lambda f: (room - sum(f), len(f), [-n for n in f]))[:MAX_BRANCHES]


def complete_bins(counts: dict[int, int], capacity: int, max_nodes: int = MAX_NODES) -> list[Pattern]:
    """Patterns that hold all lengths in as few sequences as the search finds."""
    counts = {n: c for n, c in counts.items() if c}
    best = best_fit_decreasing(counts, capacity)
    fewest = sum(n for _, n in best)
    bound = -(-sum(n * c for n, c in counts.items()) // capacity)
    # A node: counts left, their total, sequences used, and the patterns so far as a linked list.
    stack = [(counts, sum(n * c for n, c in counts.items()), 0, None)]
    nodes = 0
    while stack and fewest > bound and nodes < max_nodes:
        counts, total, used, chosen = stack.pop()
        nodes += 1
        if not counts:
            if used < fewest:
                fewest, best = used, []
                while chosen:
                    best.append(chosen[0])
                    chosen = chosen[1]
            continue
        if used - (-total // capacity) >= fewest:
            continue
        lengths = sorted(counts)
        longest = lengths[-1]
        rest = counts | {longest: counts[longest] - 1}
        for filling in reversed(undominated_fillings(rest, lengths, capacity - longest)):
            pattern = (longest, *filling)
            needs = Counter(pattern)
            # The pattern repeats for as long as its pieces last.
            times = min(counts[n] // k for n, k in needs.items())
            left = dict(counts)
            for n, k in needs.items():
                left[n] -= k * times
                if not left[n]:
                    del left[n]
            stack.append((left, total - sum(pattern) * times, used + times, ((pattern, times), chosen)))
    return best


def _places(patterns: list[Pattern]) -> pd.DataFrame:
    """Runs of places: pieces ``rank .. rank + times`` of a length go to consecutive sequences."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Documents as token pieces; only those longer than ``capacity`` are cut."""
    end = np.array([end_id], "<u4").tobytes()
    step = capacity * ID_BYTES

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_path)
        for pdf in batches:
            rows = []
            for at, ids in enumerate(encoder.encode(pdf["text"].tolist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), step)):
                    part = ids[start:start + step]
                    rows.append((at, piece, start // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["at", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = pdf["id"].to_numpy()[out.pop("at")]
            yield out

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(cut, f"doc_id {rows.schema['id'].dataType.simpleString()}, piece int, start long, "
                                 "length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece with its ``sequence_id`` and its ``offset`` there."""
    spark = docs.sparkSession
    pieces = write_table(token_pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col), "pieces")
    # Pieces of one length are dealt over salts, so that a frequent length is numbered by many tasks.
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    groups = write_table(pieces.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    counts = {int(r["length"]): int(r["n"]) for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(complete_bins(counts, capacity)))

    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = groups.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(own) - 1)
              .join(firsts, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("first")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = places.value
        # Length and rank in one ascending key.
        starts = (runs["length"].to_numpy(np.int64) << 48) + runs["rank"].to_numpy(np.int64)
        for pdf in batches:
            keys = (pdf["length"].to_numpy(np.int64) << 48) + pdf["rank"].to_numpy(np.int64)
            at = np.searchsorted(starts, keys, side="right") - 1
            pdf["sequence_id"] = runs["sequence"].to_numpy()[at] + keys - starts[at]
            pdf["offset"] = runs["offset"].to_numpy()[at]
            yield pdf.drop(columns="rank")

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = ", ".join(f"{c} {t}" for c, t in pieces.select(columns).dtypes)
    packed = ranked.select(*columns, "rank").mapInPandas(place, f"{schema}, sequence_id long, offset long")
    return packed.withColumnRenamed("doc_id", id_col)
