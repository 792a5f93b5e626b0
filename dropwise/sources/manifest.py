"""Drop manifest: which delivered files are feed files, of which feed, and
whether their header matches.

A file counts when its base name ends with ``csv`` (case-sensitive, no dot
required), carries a feed token, and its first line, with trailing spaces,
tabs and carriage returns removed, equals the feed's header exactly.  Every
file gets a status, so rejected files are recorded and never silently lost.
The manifest holds one row per file; it is tiny next to the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.sources.feeds import FEEDS


def file_base_name(path_col):
    return F.regexp_extract(path_col, r"([^/]*)$", 1)


def drop_manifest(drop_files: DataFrame) -> DataFrame:
    """Classify each delivered file.

    Columns: file_name, drop_folder, received_at, feed, status, accepted.
    """
    base = file_base_name(F.col("file_name"))
    feed = None
    header = None
    for spec in FEEDS:
        hit = base.contains(spec.token)
        feed = F.when(hit, F.lit(spec.feed)) if feed is None else feed.when(hit, F.lit(spec.feed))
    for spec in FEEDS:
        hit = F.col("feed") == spec.feed
        header = F.when(hit, F.lit(spec.header)) if header is None else header.when(hit, F.lit(spec.header))
    trimmed = F.regexp_replace(F.col("header_line"), r"[ \t\r]+\z", "")
    status = (F.when(~base.endswith("csv"), F.lit("not_csv"))
              .when(F.col("feed").isNull(), F.lit("no_feed"))
              .when(F.col("header_line").isNull() | (trimmed != header), F.lit("bad_header"))
              .otherwise(F.lit("accepted")))
    return (drop_files
            .select("file_name", "drop_folder", "received_at", "header_line", feed.alias("feed"))
            .withColumn("status", status)
            .withColumn("accepted", F.col("status") == "accepted")
            .drop("header_line"))


def accepted_files(manifest: DataFrame, feed: str) -> DataFrame:
    """Accepted files of one feed with the drop they belong to."""
    return (manifest.where(F.col("accepted") & (F.col("feed") == feed))
            .select("file_name", "drop_folder"))


def run_log(manifest: DataFrame) -> DataFrame:
    """One marker per drop with at least one accepted file.

    run_ts is the latest arrival among all files of the drop; run_no numbers
    drops in folder order.  The table has one row per drop (weekly), so the
    numbering window runs over a handful of rows.
    """
    from pyspark.sql import Window

    per_drop = (manifest.groupBy("drop_folder")
                .agg(F.max("received_at").alias("run_ts"),
                     F.max(F.col("accepted").cast("int")).alias("_any")))
    numbered = per_drop.where(F.col("_any") == 1).select("drop_folder", "run_ts")
    return numbered.select(
        "drop_folder",
        F.row_number().over(Window.orderBy("drop_folder")).cast("long").alias("run_no"),
        "run_ts")


DROP_MANIFEST_SQL = """
WITH named AS (
  SELECT file_name, drop_folder, received_at, header_line,
         regexp_extract(file_name, '([^/]*)$', 1) AS base
  FROM drop_files
), routed AS (
  SELECT *,
    CASE WHEN contains(base, 'customerlogins') THEN 'logins'
         WHEN contains(base, 'customerregistration') THEN 'registrations'
         WHEN contains(base, 'instantgamespurchase') THEN 'instant_games'
         WHEN contains(base, 'lotterygamespurchase') THEN 'lottery' END AS feed
  FROM named
), classified AS (
  SELECT file_name, drop_folder, received_at, feed,
    CASE WHEN NOT ends_with(base, 'csv') THEN 'not_csv'
         WHEN feed IS NULL THEN 'no_feed'
         WHEN header_line IS NULL OR regexp_replace(header_line, '[ \\t\\r]+$', '') <>
           CASE feed
             WHEN 'logins' THEN 'timestamp;site;customernumber'
             WHEN 'registrations' THEN 'timestamp;site;customeremail;dateofbirth;familyname;givennames;primaryaddress_addressline;primaryaddress_city;primaryaddress_federalstate;primaryaddress_postalcode;primaryaddress_sovereignstate;primaryaddress_street;registrationdate;customernumber'
             WHEN 'instant_games' THEN 'timestamp;sitetid;customernumber;currency;aggregationkey;gamename;highfrequencygame;priceineur;feeineur;ticketexternalid;winningsineur'
             WHEN 'lottery' THEN 'timestampunix;site;customernumber;currency;amountincents;feeamountincents;game;orderidentifier;paymentamountincents;ticketid;betindex;discount'
           END THEN 'bad_header'
         ELSE 'accepted' END AS status
  FROM routed
)
SELECT file_name, drop_folder, feed, status, status = 'accepted' AS accepted FROM classified
"""

RUN_LOG_SQL = """
WITH manifest AS (""" + DROP_MANIFEST_SQL + """
)
SELECT m.drop_folder, row_number() OVER (ORDER BY m.drop_folder)::BIGINT AS run_no, max(d.received_at) AS run_ts
FROM drop_files d JOIN (SELECT DISTINCT drop_folder FROM manifest WHERE accepted) m USING (drop_folder)
GROUP BY m.drop_folder
"""


def relative_name(path, root: str):
    """Name of a file below the parent of ``root``, from the path in a row's file metadata.

    The metadata hold a URI, in which all but plus signs may be escaped.
    """
    import os

    plain = F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))
    return F.substring_index(F.regexp_replace(plain, r"^[a-z]+:/*", "/"),
                             os.path.dirname(root.rstrip("/")).rstrip("/") + "/", -1)


# Most that is read of a file to find its first line, and files read at a time.
HEADER_BYTES = 1 << 16
READERS = 16


def scan_drop_folder(spark, root: str):
    """Rows like ``drop_files`` for the files delivered under ``root``.

    file_name is the path relative to the parent of ``root``, so names read
    ``inbound/<date>/<file>``, drop_folder its folder, received_at the
    modification time, size_bytes the length, header_line the file's first line
    (null for an empty file) and path where it can be read.  The file system lists
    the files, and only the first bytes of each are read, so a byte-order mark
    stays visible and large files cost no more than small ones.
    """
    import datetime as dt
    import os
    from concurrent.futures import ThreadPoolExecutor

    root = root.rstrip("/")
    prefix = os.path.dirname(root).rstrip("/") + "/"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses, listing = [], fs.listFiles(folder, True)
    while listing.hasNext():
        statuses.append(listing.next())

    def describe(status):
        stream, line = fs.open(status.getPath()), jvm.org.apache.hadoop.io.Text()
        try:
            found = jvm.org.apache.hadoop.util.LineReader(stream, b"\n").readLine(line, HEADER_BYTES, HEADER_BYTES)
        finally:
            stream.close()
        received = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
        return (status.getPath().toString(), status.getLen(), received.replace(tzinfo=None),
                bytes(line.copyBytes()).decode("latin-1") if found else None)

    with ThreadPoolExecutor(READERS) as pool:
        rows = list(pool.map(describe, statuses))
    files = spark.createDataFrame(rows, "path string, size_bytes long, received_at timestamp_ntz, header_line string")
    files = files.withColumn("file_name", F.substring_index("path", prefix, -1))
    return files.select("file_name", F.regexp_extract("file_name", r"^(.*)/[^/]*$", 1).alias("drop_folder"),
                        "received_at", "size_bytes", "header_line", "path")
