"""What the operators share with the executors: stored tables and this package."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from dropwise.session import scratch_path, write_table

__all__ = ["scratch_path", "ship_package", "write_table"]


# Per application: the folder with the package that its executors fetch, removed when Python ends.
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


# Rows that a Python worker receives at once.  Texts are long, so Spark's default
# of 10,000 would take much of a worker's memory.
BATCH_ROWS = 2_000


def ship_package(spark) -> None:
    """Send this library's source to the executors, once per application, and size their batches.

    Python workers import the operators' functions, and a cluster's machines
    need not have the library installed.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = Path(__file__).parent.parent
    folder = _shipped[sc.applicationId] = tempfile.TemporaryDirectory()
    source = Path(folder.name, "source")
    shutil.copytree(package, source / package.name, ignore=shutil.ignore_patterns("__pycache__"))
    sc.addPyFile(shutil.make_archive(str(Path(folder.name, package.name)), "zip", source))
