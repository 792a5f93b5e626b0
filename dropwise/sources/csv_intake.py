"""Writing feed rows as delivered files: ';'-separated Latin-1 text with a header.

:mod:`dropwise.sources.delivered_files` reads such files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dropwise.sources.feeds import FeedSpec


def write_feed_files(rows: DataFrame, spec: FeedSpec, folder: str) -> None:
    """Write feed rows as one Latin-1 file per ``file_name`` partition, in
    ``line_no`` order, with the feed header; null and '' become empty fields
    and fields holding ';' or '"' are quoted with inner quotes doubled."""
    (rows.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", *spec.columns)
     .write.mode("overwrite").partitionBy("file_name")
     .options(sep=";", header=True, encoding="ISO-8859-1", quote='"', escape='"', emptyValue="", nullValue="",
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(folder))
