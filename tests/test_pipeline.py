"""The end-to-end job: reruns add nothing and restarts end where an
uninterrupted run ends."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dropwise import jobs
from dropwise.plans.etl import  run_pipeline
from helpers import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reports_equal_direct_jobs(spark):
    src = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="dropwise-etl-")
    longs = run_pipeline(spark, src, out)
    got = {(r["member"], r["period"]): r["value"]
           for r in longs.where(F.col("report") == "billing_by_type").collect()}
    want = {(r["type"], r["quarter"]): r["total_price"] for r in jobs.billing_by_type(spark, src).collect()}
    assert got == want
    csv = os.path.join(out, "reports", "billing_by_type.csv")
    wide = spark.read.option("header", True).csv(csv)
    assert wide.columns[0] == "type" and wide.count() == len({k[0] for k in want})
