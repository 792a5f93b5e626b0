"""Ordered quality rules, quarantine split and the load-once decision.

Semantics (per feed): drops are processed in drop-folder order.  A drop's
batch is the rows of its accepted files.  Rules run in order and a row gets
the first rule it fails.  Uniqueness rules count only rows that survived the
earlier rules, within the drop.  Survivors are clean; a clean row is loaded
unless a row equal in all feed columns (nulls equal) was loaded by an
earlier drop.

Instead of looping over drops on the driver, all drops are checked in one
plan: the earliest drop in which a row value is clean is the one that loads
it, which is exactly what drop-at-a-time processing does.  Stored history
from earlier runs joins the same plan as an extra, earliest pseudo-drop.

Plan shape: the row-level rules are one ``coalesce(when ...)`` expression.
Rows failing them skip the window stage and only lose their stored copies;
survivors take a single shuffle on the feed's shuffle columns, which every
later window (uniqueness per drop, exact duplicates, earliest clean drop) is
clustered on, so no further exchange is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwise.functions.text import (is_missing, is_negative, only_digits, only_letters,
                                     valid_email)
from dropwise.sources.feeds import FEEDS, FeedSpec
from dropwise.sources.manifest import accepted_files

# Drop label given to stored history rows; sorts before every real folder.
HISTORY_DROP = ""

# Rows that one task of a check sorts, so that its memory does not grow with the feed.  Spark
# would size tasks by compressed bytes, and feed rows are many times larger in memory.
TASK_ROWS = 200_000
# Fewer rows are better, while a shuffle has no more than so many tasks: up to this number Spark
# writes rows straight to files (spark.shuffle.sort.bypassMergeThreshold) and holds none in memory.
FEW_ROWS, FEW_TASKS = 50_000, 200
# Smaller feeds still use several tasks.
LEAST_ROWS = 25_000
# Most rows of a batch whose digests, 8 bytes each, are sent to every task.
BROADCAST_ROWS = 4_000_000


def check_partitions(n_rows: int, usual: int) -> int:
    """Tasks for the check of so many rows; ``usual`` is the session's number of shuffle partitions."""
    return max(2, -(-n_rows // TASK_ROWS), min(FEW_TASKS, -(-n_rows // FEW_ROWS)), min(usual, -(-n_rows // LEAST_ROWS)))


def rule_fails(rule, spec: FeedSpec) -> Column:
    """Two-valued failure test of a row-level rule."""
    if rule.kind == "missing":
        out = None
        for c in rule.columns:
            m = is_missing(F.col(c))
            out = m if out is None else (out | m)
        return out
    col = F.col(rule.columns[0])
    if rule.kind == "letters":
        return ~only_letters(col)
    if rule.kind == "digits":
        return ~only_digits(col)
    if rule.kind == "email":
        return ~valid_email(col)
    if rule.kind == "negative":
        return is_negative(col)
    raise ValueError(f"unknown rule kind {rule.kind!r} in {spec.feed}")


def feed_batches(feed_rows: DataFrame, manifest: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows of the accepted files of one feed, tagged with their drop.

    The manifest has one row per delivered file, so Spark's size-checked
    join selection broadcasts it; no feed row is shuffled here.
    """
    files = accepted_files(manifest, spec.feed)
    return feed_rows.join(files, "file_name", "inner")


def possible_matches(stored: DataFrame, batch: DataFrame, columns, batch_rows: int | None = None) -> DataFrame:
    """The stored rows that may equal a row of the batch in ``columns``, found by a digest of their values.

    If the batch is known to have few rows, its digests go to every task, and no stored row is shuffled.
    """
    digest = F.xxhash64(*columns).alias("_digest")
    wanted = batch.select(digest).distinct()
    if batch_rows is not None and batch_rows <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    return stored.select(*columns, digest).join(wanted, "_digest", "left_semi").drop("_digest")


def possible_repeats(history: DataFrame, batch: DataFrame, spec: FeedSpec, batch_rows: int | None = None) -> DataFrame:
    """The loaded rows that may equal a row of the batch.

    A check of a small batch then sorts few of the rows loaded so far.
    """
    return possible_matches(history, batch, spec.columns, batch_rows)


def check_feed(batch: DataFrame, spec: FeedSpec, history: DataFrame | None = None) -> DataFrame:
    """Apply the feed's rules and the load-once decision.

    ``batch``: drop_folder, file_name, line_no and the feed columns.
    ``history``: optional feed columns of rows loaded by earlier runs.
    Returns the batch (one row per file line) with ``reject_rule`` (null when
    clean) and ``loaded``.
    """
    early, decided = check_feed_parts(batch, spec, history)
    return decided if early is None else early.unionByName(decided)


def check_feed_parts(batch: DataFrame, spec: FeedSpec, history: DataFrame | None = None):
    """:func:`check_feed` as two frames: rows rejected by a row rule, and the
    rest.  The second keeps the shuffle partitioning, so loads that group by
    the feed's shuffle columns reuse it.

    Feeds shuffled on all their columns send every row through that one
    shuffle (a row's own values spread it, so rejected rows cannot pile up
    on one key) and the first frame is None.  Feeds shuffled on a narrower
    key split rejected rows off first: a missing key would otherwise send
    all of them to one task.
    """
    cols = list(spec.columns)
    row_rules = []
    window_rules = []
    for rule in spec.rules:
        if rule.kind == "unique":
            window_rules.append(rule)
        else:
            if window_rules:
                raise ValueError("row rules must precede uniqueness rules")
            row_rules.append(rule)

    first_failure = F.coalesce(*[F.when(rule_fails(r, spec), F.lit(r.name)) for r in row_rules]) \
        if row_rules else F.lit(None).cast("string")
    tagged = batch.select("drop_folder", "file_name", "line_no", *cols,
                          first_failure.alias("reject_rule"))

    single_pass = not spec.partition_columns
    if single_pass:
        early = None
        survivors = tagged.withColumn("_hist", F.lit(False))
    else:
        # Rows rejected by a row rule need no window: drop stored copies of
        # the same physical line and mark them quarantined.
        early = (tagged.where(F.col("reject_rule").isNotNull())
                 .dropDuplicates(["file_name", "line_no"])
                 .withColumn("loaded", F.lit(False)))
        survivors = tagged.where(F.col("reject_rule").isNull()).withColumn("_hist", F.lit(False))
    if history is not None:
        past = history.select(*cols).select(
            F.lit(HISTORY_DROP).alias("drop_folder"), F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("long").alias("line_no"), *cols,
            F.lit(None).cast("string").alias("reject_rule"), F.lit(True).alias("_hist"))
        survivors = survivors.unionByName(past)

    # Counting reads little more than the file names.
    n_rows = batch.count() + (0 if history is None else history.count())
    usual = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One shuffle; all windows below are clustered on a superset of it.
    survivors = survivors.repartition(check_partitions(n_rows, usual), *spec.shuffle_columns).dropDuplicates()

    live = ~F.col("_hist")
    for rule in window_rules:
        key = list(rule.columns) or cols
        w = Window.partitionBy("drop_folder", *key)
        still = F.col("reject_rule").isNull() & live
        count = F.sum(F.when(still, 1).otherwise(0)).over(w)
        survivors = survivors.withColumn(
            "reject_rule", F.when(still & (count > 1), F.lit(rule.name)).otherwise(F.col("reject_rule")))

    clean = F.col("reject_rule").isNull()
    first_clean_drop = F.min(F.when(clean, F.col("drop_folder"))).over(Window.partitionBy(*cols))
    decided = (survivors
               .withColumn("loaded", clean & (F.col("drop_folder") == first_clean_drop))
               .where(live).drop("_hist"))
    return early, decided


def check_all_feeds(inputs, manifest: DataFrame, history: dict | None = None) -> dict:
    """Checked frames of the four feeds, keyed by feed name."""
    out = {}
    for spec in FEEDS:
        batch = feed_batches(inputs.feeds[spec.feed], manifest, spec)
        out[spec.feed] = check_feed(batch, spec, (history or {}).get(spec.feed))
    return out


QA_COLUMNS = ("drop_folder", "file_name", "line_no", "reject_rule", "loaded")


def qa_result(checked: DataFrame) -> DataFrame:
    """The per-row decision table of a check."""
    return checked.select(*QA_COLUMNS)


def outcome(checked: DataFrame) -> Column:
    return F.coalesce(F.col("reject_rule"),
                      F.when(F.col("loaded"), F.lit("loaded")).otherwise(F.lit("already_loaded")))


def quality_metrics(checked_by_feed: dict) -> DataFrame:
    """Rows per (drop, feed, outcome); outcomes are rule names, loaded and
    already_loaded.  Partial aggregation keeps the shuffle to one row per
    group and task."""
    parts = [c.select("drop_folder", F.lit(feed).alias("feed"), outcome(c).alias("outcome"))
             for feed, c in checked_by_feed.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("drop_folder", "feed", "outcome").agg(F.count("*").alias("rows"))


def resent_file_report(checked_by_feed: dict) -> DataFrame:
    """Per accepted file with rows: how many rows were new, already loaded or
    quarantined, and whether the file added nothing new (a re-sent file)."""
    parts = [c.select("file_name", F.lit(feed).alias("feed"), "reject_rule", "loaded")
             for feed, c in checked_by_feed.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per_file = union.groupBy("file_name", "feed").agg(
        F.count("*").alias("rows"),
        F.sum(F.col("loaded").cast("long")).alias("loaded"),
        F.sum((F.col("reject_rule").isNull() & ~F.col("loaded")).cast("long")).alias("already_loaded"),
        F.sum(F.col("reject_rule").isNotNull().cast("long")).alias("quarantined"))
    status = (F.when((F.col("loaded") == 0) & (F.col("already_loaded") > 0), F.lit("no_new_rows"))
              .when((F.col("loaded") > 0) & (F.col("already_loaded") > 0), F.lit("partly_new"))
              .otherwise(F.lit("new")))
    return per_file.withColumn("status", status)
