"""Approximate measures for very large inputs.

* Distinct active customers per cell with HyperLogLog++ (a few KB of state
  per group); small cells, where an estimate would be noticeably off, are
  recounted exactly over just their rows.
* Spend quantiles with Spark's percentile sketch (rank error 1/accuracy).
* Heavy hitters: exact per-(quarter, id) counts with map-side combine,
  filtered by their share of the quarter; the counts never leave the
  cluster, only ids above the threshold are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.functions.timefmt import quarter_label

EXACT_BELOW = 1000


def approx_active_customers(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    cells = activity.select("website", quarter_label("login_year", "login_quarter").alias("quarter"),
                        "customer_id")
    approx = cells.groupBy("website", "quarter").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    small = approx.where(F.col("approx_customers") < EXACT_BELOW).select("website", "quarter")
    cond = [cells["website"].eqNullSafe(small["website"]), cells["quarter"].eqNullSafe(small["quarter"])]
    # Cells are website x quarter: a short list, safe to broadcast.
    exact = (cells.join(F.broadcast(small), cond, "left_semi")
             .groupBy("website", "quarter").agg(F.count_distinct("customer_id").alias("_exact")))
    cond2 = [approx["website"].eqNullSafe(exact["website"]), approx["quarter"].eqNullSafe(exact["quarter"])]
    return approx.join(exact, cond2, "left").select(
        approx["website"], approx["quarter"],
        F.coalesce(exact["_exact"], approx["approx_customers"]).cast("long").alias("approx_customers"))


def approx_spend_quantiles(checkout: DataFrame, accuracy: int = 10000) -> DataFrame:
    spend = (checkout.withColumn("quarter", quarter_label("booking_year", "booking_quarter"))
             .where(F.col("quarter").isNotNull())
             .groupBy("quarter", "customer_id").agg(F.sum("total_price").cast("double").alias("spend")))
    return spend.groupBy("quarter").agg(
        F.count("*").alias("customers"),
        F.percentile_approx("spend", 0.5, accuracy).alias("p50"),
        F.percentile_approx("spend", 0.9, accuracy).alias("p90"))


def heavy_hitter_customers(login: DataFrame, min_percent: int = 1) -> DataFrame:
    rows = (login.where(F.col("timestamp").isNotNull())
            .select(quarter_label(F.date_format("timestamp", "yyyy"), F.quarter("timestamp")).alias("quarter"),
                    "id"))
    per_id = rows.groupBy("quarter", "id").agg(F.count("*").alias("logins"))
    totals = rows.groupBy("quarter").agg(F.count("*").alias("_n"))
    # One row per quarter: broadcast.
    return (per_id.join(F.broadcast(totals), "quarter")
            .where(F.col("logins") * 100 >= F.lit(min_percent) * F.col("_n"))
            .select("quarter", "id", "logins", (F.col("logins") / F.col("_n")).alias("share")))
