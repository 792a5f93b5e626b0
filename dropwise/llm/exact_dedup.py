"""Exact duplicate texts, found by exchanging compressed fingerprints.

Texts are equal when they are identical after each run of white space became
one space.  Most texts of a corpus are unique, so moving them all just to learn
that is wasteful.  Instead

1. every sender (one input partition) sorts its fingerprints and sends each
   owner of a fingerprint range one Golomb-Rice coded list;
2. an owner merges its lists and answers each sender with a bitmap of the
   fingerprints that others sent as well;
3. only the marked documents are grouped by their bytes, which rules out
   fingerprint collisions.

A null text counts as empty and an empty text equals other empty ones.  Rows
repeated under one id are separate members of their group and share its fate:
all rows with the smallest id stay.  A null id sorts after all others; a group
with null ids only keeps all its rows.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.llm.scratch import write_table

FINGERPRINT_BITS = 48
# How many fingerprints one owner merges at most on average.
OWNER_ROWS = 1_000_000


def normalized_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space.

    The pattern skips single spaces, which are already right and by far the
    most frequent runs.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def rice_encode(sorted_values: np.ndarray) -> tuple[int, bytes]:
    """Golomb-Rice code of distinct ascending integers: the parameter and the bytes.

    The unary quotients and the fixed-width remainders of the gaps are kept in
    two separate streams, so that both can be decoded without a loop.
    """
    gaps = np.diff(sorted_values, prepend=0).astype(np.int64)
    k = max(0, int(np.log2(max(1.0, gaps.mean())))) if len(gaps) else 0
    ends = np.cumsum((gaps >> k) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(k)) & 1
    return k, np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8)).tobytes()


def rice_decode(n: int, k: int, data: bytes) -> np.ndarray:
    """The ``n`` integers that ``rice_encode`` wrote."""
    if n == 0:
        return np.zeros(0, np.int64)
    rest_bytes = (n * k + 7) // 8
    raw = np.frombuffer(data, np.uint8)
    unary = np.unpackbits(raw[: len(raw) - rest_bytes])
    ends = np.flatnonzero(unary)[:n]
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(raw[len(raw) - rest_bytes:], count=n * k).reshape(n, k).astype(np.int64)
    return np.cumsum((quotients << k) + bits @ (1 << np.arange(k, dtype=np.int64)))


def _send(width: int):
    """Per sender: one coded list of its fingerprints for each owner, a range of ``width`` values."""
    def send(pdf: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(pdf["fingerprint"].to_numpy(np.int64))
        owners, starts = np.unique(values // width, return_index=True)
        rows = []
        for owner, own in zip(owners, np.split(values, starts[1:])):
            k, data = rice_encode(own - owner * width)
            rows.append((int(pdf["sender"].iloc[0]), int(owner), len(own), k, data))
        return pd.DataFrame(rows, columns=["sender", "owner", "n", "k", "data"])
    return send


def _answer(pdf: pd.DataFrame) -> pd.DataFrame:
    lists = [rice_decode(n, k, data) for n, k, data in zip(pdf["n"], pdf["k"], pdf["data"])]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    repeated = values[counts > 1]
    marks = [np.packbits(np.isin(own, repeated, assume_unique=True)).tobytes() for own in lists]
    return pd.DataFrame({"sender": pdf["sender"], "owner": pdf["owner"], "marks": marks})


def _suspects(width: int):
    """Per sender: the ids whose fingerprint it holds twice or an owner has marked."""
    def suspects(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        fingerprints = own["fingerprint"].to_numpy(np.int64)
        values, counts = np.unique(fingerprints, return_counts=True)
        marked = counts > 1
        for owner, marks in zip(answers["owner"], answers["marks"]):
            first, last = np.searchsorted(values, [owner * width, (owner + 1) * width])
            marked[first:last] |= np.unpackbits(np.frombuffer(marks, np.uint8), count=last - first).astype(bool)
        return own.loc[np.isin(fingerprints, values[marked]), ["id"]]
    return suspects


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id among the documents of equal text.
    """
    text = normalized_text(F.col(text_col))
    digest = F.sha2(text, 256)
    prints = write_table(
        docs.select(F.col(id_col).alias("id"), digest.alias("digest"))
        .withColumn("fingerprint", F.conv(F.substring("digest", 1, FINGERPRINT_BITS // 4), 16, 10).cast("long"))
        .withColumn("sender", F.spark_partition_id()), "fingerprints")
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 prints.count() // OWNER_ROWS + 1)
    width = (1 << FINGERPRINT_BITS) // owners + 1
    light = prints.select("sender", "fingerprint", "id")
    sent = light.groupBy("sender").applyInPandas(
        _send(width), "sender int, owner int, n int, k int, data binary")
    answers = sent.groupBy("owner").applyInPandas(_answer, "sender int, owner int, marks binary")
    suspects = write_table(
        light.groupBy("sender").cogroup(answers.groupBy("sender"))
        .applyInPandas(_suspects(width), prints.select("id").schema), "suspects")

    bodies = docs.select(F.col(id_col).alias("doc"), text.alias("body"))
    bodies = bodies.join(suspects, F.col("doc").eqNullSafe(F.col("id")), "left_semi")
    groups = write_table(
        bodies.groupBy("body").agg(F.min("doc").alias("first_id"), F.count(F.lit(1)).alias("members"))
        .select(F.sha2("body", 256).alias("digest"), "first_id", "members"), "groups")
    keep = F.coalesce("first_id", "id")
    return prints.join(groups, "digest", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))
