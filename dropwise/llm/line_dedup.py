"""Remove lines that repeat an earlier line, word for word or with a few edits.

A line of at least ``MIN_CHARS`` characters goes when a line within ``MAX_EDITS``
edits of it stands in an earlier document or further up in the same one.  Documents
are ordered by id.  A shorter line of two words or more, such as
"Read more", goes when it repeats an earlier one word for word.  Single words,
brackets and list marks always stay.

Near-equal lines are found by a segment-partition join.  A line is split into
``MAX_EDITS + 1`` segments, so that a line within that many edits holds at least
one of them unchanged, shifted by no more than the edits around it.  Segments are
indexed with the line's length, and each line probes the few substrings that can
match them.  In each index entry, lines are first compared with the earliest one
only, which settles groups of many variants; the lines left are then compared with
the other earlier ones.  A banded, bit-parallel edit distance confirms each match:
one integer per number of edits holds all diagonals of the band.

Everything runs as built-in column functions.  A null text stays null and an empty
one empty.  Rows repeated under one id are one document at the same place, so they
keep the same lines.  Rows with a null id stay as they are.  An empty table gives
an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwise.llm.scratch import write_table

MIN_CHARS = 20
# Two words with letters; in scripts that set no spaces between words, two letters.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
TWO_WORDS = rf"(?s)\p{{L}}.*[\s\p{{Z}}].*\p{{L}}|{UNSPACED}.*{UNSPACED}"
MAX_EDITS = 2
# Bytes of a character in UTF-32.
CHAR_BYTES = 4
# Lines that are indexed once, not once per document: those repeated most.
HOT_LINES = 10_000
# Ids that may be broadcast, 16 MB at most; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def segments(length: Column, parts: int) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of each segment; later ones take the odd characters."""
    short = F.floor(length / parts).cast("int")
    first_long = parts - length % parts
    return [(i * short + F.greatest(i - first_long, F.lit(0)) + 1, short + (i >= first_long).cast("int"))
            for i in map(F.lit, range(parts))]


def _probes(edits: int) -> list[tuple[int, int, int]]:
    """What a line looks up: how much shorter the other line is, its segment, and how far that may have moved.

    Before segment ``i`` at most ``i`` edits are of use, else an earlier segment
    matches as well; the same holds for the segments after it.
    """
    return [(shorter, i, shift) for shorter in range(edits + 1) for i in range(edits + 1)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1)]


def line_keys(lines: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Keys of each line's own segments (``indexed``), and of the substrings that can equal a
    segment of a line not longer than this one.

    Substrings are cut from characters of equal width, where no cut has to count from the start.
    """
    wide = lines.select("line_id", F.encode("line", "UTF-32").alias("chars"))
    wide = wide.withColumn("n", F.expr(f"int(octet_length(chars) div {CHAR_BYTES})"))
    places = [F.array(*[F.struct(start.alias("start"), size.alias("size"))
                        for start, size in segments(F.col("n") - shorter, edits + 1)]).alias(f"segments{shorter}")
              for shorter in range(edits + 1)]
    wide = wide.select("line_id", "chars", "n", *places)

    def key(shorter: int, i: int, shift: int) -> Column:
        place = F.col(f"segments{shorter}")[i]
        part = F.substring("chars", (place["start"] + (shift - 1)) * CHAR_BYTES + 1, place["size"] * CHAR_BYTES)
        return F.xxhash64(F.col("n") - shorter, F.lit(i), part)

    keys = [key(0, i, 0) for i in range(edits + 1)] + [key(*probe) for probe in _probes(edits)]
    return (wide.select("line_id", F.posexplode(F.array(*keys)).alias("at", "key"))
            .select("key", (F.col("at") <= edits).alias("indexed"), "line_id"))


def shares_pieces(a: Column, b: Column, edits: int = MAX_EDITS) -> Column:
    """Whether ``b`` holds as many of ``a``'s pieces as ``edits`` edits must leave whole.

    A quick test that strings within that many edits always pass.
    """
    parts = 10 * (edits + 1)
    held = [b.contains(F.substring(a, start, size)).cast("int") for start, size in segments(F.char_length(a), parts)]
    return reduce(lambda x, y: x + y, held) >= parts - edits


def within_edits(a: Column, b: Column, edits: int = MAX_EDITS) -> Column:
    """Whether two strings, given as arrays of characters, are at most ``edits`` edits apart.

    After ``i`` characters of ``a``, bit ``edits + d`` of number ``e`` tells whether
    the first ``i + d`` characters of ``b`` can be reached with at most ``e`` edits.
    """
    band = (1 << (2 * edits + 1)) - 1

    def numbers(rows: list[Column]) -> Column:
        """The state, with the ways that skip a character of ``b`` added."""
        for e in range(1, len(rows)):
            rows[e] = rows[e].bitwiseOR(rows[e - 1]).bitwiseOR(F.shiftleft(rows[e - 1], 1)).bitwiseAND(F.lit(band))
        return F.struct(*[row.cast("int").alias(f"e{e}") for e, row in enumerate(rows)])

    def equal(i: Column) -> Column:
        """The band's diagonals on which the next characters are equal."""
        return reduce(lambda x, y: x + y, [
            F.when(F.get(a, i) == F.get(b, i + d), 1 << (edits + d)).otherwise(0) for d in range(-edits, edits + 1)])

    def step(state: Column, same: Column) -> Column:
        before = [state[f"e{e}"] for e in range(edits + 1)]
        after = [row.bitwiseAND(same) for row in before]
        for e in range(1, edits + 1):
            # Replace a character, or skip it in ``a``.
            after[e] = after[e].bitwiseOR(before[e - 1]).bitwiseOR(F.shiftright(before[e - 1], 1))
        return numbers(after)

    steps = F.when(F.size(a) > 0, F.sequence(F.lit(0), F.size(a) - 1)).otherwise(F.array().cast("array<int>"))
    last = F.aggregate(F.transform(steps, equal), numbers([F.lit(1 << edits)] + [F.lit(0)] * edits), step)[f"e{edits}"]
    longer = F.size(b) - F.size(a)
    return reduce(lambda x, y: x | y, [
        (longer == d) & (last.bitwiseAND(F.lit(1 << (edits + d))) != 0) for d in range(-edits, edits + 1)])


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines that may go, with their document, place and hash; ``long`` ones are also compared by edits."""
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.posexplode(F.split(F.col(text_col), "\n")).alias("at", "line"))
    long = F.char_length("line") >= MIN_CHARS
    return rows.where(long | F.col("line").rlike(TWO_WORDS)).select("*", F.xxhash64("line").alias("line_id"), long.alias("long"))


def _near(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The later lines of those pairs that are within ``MAX_EDITS`` edits."""
    pairs = write_table(pairs.distinct(), "line_pairs")
    ids = write_table(pairs.select("later").union(pairs.select("earlier")).distinct().toDF("line_id"), "line_ids")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = write_table(lines.join(ids, "line_id", "left_semi").select("line_id", "line").distinct(), "line_texts")
    likely = write_table(
        pairs.join(texts.toDF("later", "a"), "later").join(texts.toDF("earlier", "b"), "earlier")
        .where(shares_pieces(F.col("a"), F.col("b")))
        .select("later", F.split("a", "").alias("a"), F.split("b", "").alias("b")), "likely_pairs")
    return write_table(likely.where(within_edits(F.col("a"), F.col("b"))).select("later").distinct(), "near_lines")


def near_repeats(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Ids of lines within ``MAX_EDITS`` edits of an earlier one."""
    # The most repeated lines would crowd their keys, so they are indexed once each.
    hot = firsts.where("n > 1").orderBy(F.desc("n"), "line_id").limit(HOT_LINES).select("line_id")
    rare = lines.join(F.broadcast(hot), "line_id", "left_anti").select("line_id", "line")
    once = lines.join(F.broadcast(hot), "line_id", "left_semi").select("line_id", "line").distinct()
    key = Window.partitionBy("key")
    live = (line_keys(rare.union(once))
            .withColumn("low", F.min("line_id").over(key)).withColumn("high", F.max("line_id").over(key))
            .where("low < high").select("key", "indexed", "line_id"))
    live = write_table(live, "line_entries").distinct().join(firsts, "line_id")
    live = write_table(live.select("key", "indexed", F.struct("first", "line_id").alias("own")), "line_index")

    heads = write_table(live.groupBy("key", "indexed").agg(F.min("own").alias("head")), "line_heads")
    heads = heads.select("key", (~F.col("indexed")).alias("indexed"), "head")
    first = _near(live.join(heads, ["key", "indexed"]).where("head < own and head.line_id <> own.line_id")
                  .select(F.col("own.line_id").alias("later"), F.col("head.line_id").alias("earlier")), lines)
    left = live.join(first, F.col("own.line_id") == F.col("later"), "left_anti").alias("x")
    others = live.select("key", (~F.col("indexed")).alias("indexed"), F.col("own").alias("other"))
    more = _near(left.join(others, ["key", "indexed"]).where("other < own and other.line_id <> own.line_id")
                 .select(F.col("own.line_id").alias("later"), F.col("other.line_id").alias("earlier")), lines)
    return first.union(more).toDF("line_id")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines removed from the texts, and their number as ``lines_dropped``."""
    lines = _lines(docs, id_col, text_col)
    place = F.struct("doc", "at")
    firsts = write_table(lines.groupBy("line_id", "long").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")),
                         "line_firsts")
    near = near_repeats(lines.where("long"), firsts.where("long")).withColumn("near", F.lit(True))
    verdicts = write_table(firsts.join(near, "line_id", "left").where("near or n > 1")
                           .select("line_id", "first", F.coalesce("near", F.lit(False)).alias("near")), "verdicts")
    found = lines.select("doc", "at", "line_id").join(verdicts, "line_id")
    drops = write_table(found.where(F.col("near") | (place > F.col("first"))).groupBy("doc")
                        .agg(F.collect_set("at").alias("drop")), "line_drops")

    own = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("doc"))
    all_lines = F.split(F.col("row")[text_col], "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drop"))
    text = F.when(F.col("drop").isNull(), F.col("row")[text_col]).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n"))
    return (own.join(drops, "doc", "left").withColumn("lines", F.when(F.col("drop").isNotNull(), all_lines))
            .select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns],
                    F.coalesce(F.size("drop"), F.lit(0)).alias("lines_dropped")))
