"""Period reports: long-form aggregates, wide pivots and their read-backs.

Reports are computed in long form (one row per member and period) and kept
that way, nulls included.  Only the written CSV is wide: members as rows in
ascending order, period labels as sorted columns, absent cells 0.  The
period list is collected first (a few dozen labels at most), so the pivot
never has to discover its columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.functions.timefmt import (day_text, monday_week, month_label, month_name, month_text, quarter_label,
                                        year_text)
from dropwise.operators.keys import previous_in_order
from dropwise.session import write_table

BILLING_DIMENSIONS = ("type", "name", "website", "booking_month")
ACTIVITY_DIMENSIONS = ("login_month", "login_day", "login_week", "website")
# Column of a written report for values without a period.
NO_PERIOD = "no period"


def _check_dimension(dim, allowed):
    if dim not in allowed:
        raise ValueError(f"unknown report dimension {dim!r}; expected one of {allowed}")


def billing_by(billing: DataFrame, dim: str) -> DataFrame:
    """Revenue per dimension member and quarter (sum of line totals)."""
    _check_dimension(dim, BILLING_DIMENSIONS)
    quarter = quarter_label("booking_year", "booking_quarter")
    return (billing.groupBy(F.col(dim), quarter.alias("quarter"))
            .agg(F.sum("total_price").cast("double").alias("total_price")))


def active_customers_by(activity: DataFrame, dim: str) -> DataFrame:
    """Distinct customers, logins and the id sum per member and quarter.

    ``activity`` is the activity view, or its per-day reduction with a login
    count ``n`` (:func:`dropwise.operators.views.daily_activity`).
    """
    _check_dimension(dim, ACTIVITY_DIMENSIONS)
    quarter = quarter_label("login_year", "login_quarter")
    weight = F.col("n") if "n" in activity.columns else F.lit(1).cast("long")
    id_value = F.coalesce(F.col("customer_id").try_cast("long"), F.lit(0))
    return (activity.groupBy(F.col(dim), quarter.alias("quarter"))
            .agg(F.count_distinct("customer_id").alias("total_customers"),
                 F.sum(weight).cast("long").alias("logins"),
                 F.try_sum(id_value * weight).alias("customer_id_sum")))


def avg_customer_basket(checkout: DataFrame) -> DataFrame:
    """Average line value per customer and quarter."""
    quarter = quarter_label("booking_year", "booking_quarter")
    return (checkout.groupBy("customer_id", quarter.alias("quarter"))
            .agg((F.sum("total_price").cast("double") / F.count("total_price")).alias("total_price")))


def monthly_spend(checkout: DataFrame) -> DataFrame:
    """Spend per customer and year-month over bookings with a time."""
    ym = month_label("booking_year", "booking_month")
    return (checkout.where(F.col("booking_datetime").isNotNull())
            .groupBy("customer_id", ym.alias("year_month"))
            .agg(F.sum("total_price").cast("double").alias("monthly_price")))


def monthly_diff_customer(checkout: DataFrame) -> DataFrame:
    """Change against the same customer's previous month with a purchase.

    The window runs per customer over at most one row per month, so no
    task sees more than one customer's history.
    """
    from pyspark.sql import Window

    spend = monthly_spend(checkout)
    prev = F.lag("monthly_price").over(Window.partitionBy("customer_id").orderBy("year_month"))
    return spend.withColumn("monthly_diff", F.col("monthly_price") - prev)


def global_lag_diff(checkout: DataFrame) -> DataFrame:
    """Change against the previous row of one global (month, customer) order."""
    spend = monthly_spend(checkout)
    with_prev = previous_in_order(spend, ["year_month", "customer_id"], "monthly_price", "_prev")
    return with_prev.select("customer_id", "year_month", "monthly_price",
                            (F.col("monthly_price") - F.col("_prev")).alias("monthly_diff"))


def new_customers(registration: DataFrame) -> DataFrame:
    ts = F.col("dateofregistration")
    quarter = quarter_label(F.date_format(ts, "yyyy"), F.quarter(ts))
    return (registration.groupBy("website", quarter.alias("quarter"))
            .agg(F.count("*").alias("registrations"),
                 F.count_distinct("customer_id").alias("customers")))


def new_customers_by_period(registration: DataFrame) -> DataFrame:
    """Registrations per month, week and day of the month, within each quarter.

    Each customer's registrations are counted per day first, so only those counts
    are repeated for the three grains.
    """
    daily = (registration.groupBy("customer_id", F.to_date("dateofregistration").alias("day"))
             .agg(F.count("*").alias("n")))
    grains = {"month": month_text("day"), "week": monday_week("day"), "day": day_text("day")}
    cells = daily.select("customer_id", "n", quarter_label(year_text("day"), F.quarter("day")).alias("quarter"),
                         F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), label.alias("period"))
                                             for g, label in grains.items()])).alias("cell"))
    return (cells.groupBy("cell.grain", "cell.period", "quarter")
            .agg(F.sum("n").alias("registrations"), F.count_distinct("customer_id").alias("customers")))


def period_labels(long_df: DataFrame, period: str, include_null: bool = False) -> list:
    """Sorted distinct period labels (a short list) for pivots and grids."""
    rows = long_df.select(period).distinct().collect()
    labels = sorted(r[0] for r in rows if r[0] is not None)
    if include_null and any(r[0] is None for r in rows):
        labels.append(None)
    return labels


def zero_filled_grid(long_df: DataFrame, member: str, period: str, value: str,
                     periods: list | None = None, include_null_period: bool = True) -> DataFrame:
    """Every (member, period) of the report grid with the value or 0.

    Each member row is expanded with the short period list, then the values
    are joined back; no cross join is planned.  The report is computed once for its
    periods, members and values.
    """
    long_df = write_table(long_df.select(member, period, value), "report")
    if periods is None:
        periods = period_labels(long_df, period, include_null_period)
    members = long_df.select(member).distinct()
    labels = F.array(*[F.lit(p).cast("string") for p in periods]) if periods else \
        F.array().cast("array<string>")
    grid = members.select(member, F.explode(labels).alias(period))
    vals = long_df.select(F.col(member).alias("_m"), F.col(period).alias("_p"), F.col(value).alias("_v"))
    cond = F.col(member).eqNullSafe(F.col("_m")) & F.col(period).eqNullSafe(F.col("_p"))
    joined = grid.join(vals, cond, "left")
    return joined.select(member, period, F.coalesce(F.col("_v"), F.lit(0)).alias(value))


def wide_report(long_df: DataFrame, member: str, period: str, value: str) -> DataFrame:
    """Members as rows (ascending), non-null periods as sorted columns, 0 fill."""
    periods = period_labels(long_df, period)
    # Rows whose period is null still make their member a row (all zeros);
    # only the listed, non-null periods become columns.
    if periods:
        wide = long_df.groupBy(member).pivot(period, periods).agg(F.first(value))
    else:
        wide = long_df.select(member).distinct()
    fill = {p: 0 for p in periods}
    return wide.na.fill(fill).select(member, *[F.col(f"`{p}`") for p in periods]).orderBy(member)


def write_report_csv(long_df: DataFrame, member: str, period: str, value: str, folder: str,
                     name: str, one_file: bool = True) -> str:
    """Write the wide report as the folder ``<folder>/<name>.csv``.

    Reports with a row per customer are written by many tasks; the others have
    few members and go into one file.
    """
    path = os.path.join(folder, f"{name}.csv")
    wide = wide_report(long_df, member, period, value)
    (wide.coalesce(1) if one_file else wide).write.mode("overwrite").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return path


def with_named_period(long_df: DataFrame, period: str) -> DataFrame:
    """The report with null periods named, so that they get a column of the wide form."""
    return long_df.withColumn(period, F.coalesce(F.col(period), F.lit(NO_PERIOD)))


def member_series(spark, folder: str, report: str, member) -> DataFrame:
    """One member's row of a written billing report as (quarter, total_price) rows.

    Members compare exactly, but months as numbers.  A member that the report
    lacks gives no rows.
    """
    dim = report.removeprefix("billing_by_")
    _check_dimension(dim, BILLING_DIMENSIONS)
    wide = spark.read.option("header", True).csv(os.path.join(folder, f"{report}.csv"))
    name = F.col(dim)
    same = name.try_cast("int") == F.lit(member).try_cast("int") if dim == "booking_month" else name == F.lit(member)
    cells = unpivot_report(wide.where(same), dim, "quarter", "total_price")
    return cells.select(F.when(F.col("quarter") != NO_PERIOD, F.col("quarter")).alias("quarter"),
                        F.col("total_price").cast("double").alias("total_price"))


def read_report_csv(spark, path: str) -> DataFrame:
    """Read a written report back with inferred types, as analysts do."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def unpivot_report(wide: DataFrame, member: str, period: str = "quarter",
                   value: str = "value") -> DataFrame:
    """Turn a wide report back into (member, period, value) rows."""
    periods = [c for c in wide.columns if c != member]
    return wide.unpivot(member, periods, period, value) if periods else \
        wide.select(member).withColumn(period, F.lit(None).cast("string")).withColumn(value, F.lit(None))


def slice_equals(report: DataFrame, member: str, value) -> DataFrame:
    """Rows of one member (a product type, product, site or month)."""
    return report.where(F.col(member) == F.lit(value))


def slice_range(wide_long: DataFrame, member: str, lo: int, hi: int) -> DataFrame:
    """Rows whose member, read as an integer, lies in [lo, hi)."""
    m = F.col(member).try_cast("int")
    return wide_long.where(m.isNotNull() & (m >= lo) & (m < hi))


def first_member(df: DataFrame, member: str) -> DataFrame:
    """Rows of the smallest member (ascending text order)."""
    smallest = df.agg(F.min(member).alias("_min"))
    return df.join(F.broadcast(smallest), F.col(member) == F.col("_min")).drop("_min")


def preview_members(grid: DataFrame, member: str, n: int) -> DataFrame:
    """Grid rows of the first ``n`` members in code-point order."""
    first_n = grid.select(member).distinct().orderBy(member).limit(n)
    return grid.join(F.broadcast(first_n), member, "left_semi")


def with_month_name(df: DataFrame, month_col: str) -> DataFrame:
    return df.withColumn("month_name", month_name(month_col))
