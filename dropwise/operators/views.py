"""Analytic views over the warehouse: billing, activity and checkout.

Each view adds calendar parts (zero-padded year, month, day text and the
quarter number) to a join of facts and dimensions.

* billing: bookings x tickets x products; unknown customers are billed.
* activity: logins of known customers, with a Monday-based week number.
* checkout: bookings of known customers x tickets.

Joins to ``customer`` are semi-joins (its id is unique), so a customer row
is never duplicated into the facts.  Skewed customer numbers on the fact
side are split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.functions.timefmt import (day_text, monday_week, month_text, quarter_number,
                                        year_text)
from dropwise.operators.warehouse import join_dimension


def _calendar(ts_col: str, prefix: str):
    ts = F.col(ts_col)
    return [year_text(ts).alias(f"{prefix}_year"), month_text(ts).alias(f"{prefix}_month"),
            day_text(ts).alias(f"{prefix}_day"), quarter_number(ts).alias(f"{prefix}_quarter")]


def billing_view(booking: DataFrame, ticket: DataFrame, product: DataFrame) -> DataFrame:
    t = ticket.select(F.col("id").alias("ticket_id"), "product_id", "price", "fee", "currency")
    p = product.select(F.col("id").alias("product_id"), "name", "type")
    lines = booking.select("ticket_id", "website", F.col("timestamp").alias("booking_datetime"))
    joined = lines.join(t, "ticket_id", "inner")
    joined = join_dimension(joined, p, "product_id", "inner")
    return joined.select(
        "product_id", "name", "type", "website", "booking_datetime",
        *_calendar("booking_datetime", "booking"),
        (F.col("price") + F.col("fee")).alias("total_price"), "currency")


def billing_lines(lines: DataFrame) -> DataFrame:
    """``billing_view`` without product ids, from purchase lines that created their ticket.

    Such a line is both the ticket and its booking, so nothing is joined.
    """
    named = lines.where(F.col("name").isNotNull()).withColumnRenamed("timestamp", "booking_datetime")
    return named.select("name", "type", "website", "booking_datetime", *_calendar("booking_datetime", "booking"),
                        (F.col("price") + F.col("fee")).alias("total_price"), "currency")


BILLING_COLUMNS = ("product_id", "name", "type", "website", "booking_datetime", "booking_year",
                   "booking_month", "booking_day", "booking_quarter", "total_price", "currency")


def activity_view(login: DataFrame, customer: DataFrame) -> DataFrame:
    known = login.join(customer.select("id"), "id", "left_semi")
    ts = F.col("login_datetime")
    return known.select(F.col("id").alias("customer_id"), F.col("timestamp").alias("login_datetime"),
                        "website").select(
        "customer_id", "login_datetime", year_text(ts).alias("login_year"),
        month_text(ts).alias("login_month"), monday_week(ts).alias("login_week"),
        day_text(ts).alias("login_day"), quarter_number(ts).alias("login_quarter"), "website")


ACTIVITY_COLUMNS = ("customer_id", "login_datetime", "login_year", "login_month", "login_week",
                    "login_day", "login_quarter", "website")


def checkout_view(booking: DataFrame, ticket: DataFrame, customer: DataFrame) -> DataFrame:
    t = ticket.select(F.col("id").alias("ticket_id"), "price", "fee", "currency")
    lines = booking.select("customer_id", "order_id", "ticket_id", "website",
                           F.col("timestamp").alias("booking_datetime"))
    joined = lines.join(t, "ticket_id", "inner")
    known = joined.join(customer.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    return known.select(
        "customer_id", "order_id", "booking_datetime", *_calendar("booking_datetime", "booking"),
        (F.col("price") + F.col("fee")).alias("total_price"), "currency", "website")


def checkout_lines(lines: DataFrame, customer: DataFrame) -> DataFrame:
    """``checkout_view`` with product types, from purchase lines that created their ticket."""
    known = lines.join(customer.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    return known.withColumnRenamed("timestamp", "booking_datetime").select(
        "customer_id", "order_id", "booking_datetime", *_calendar("booking_datetime", "booking"),
        (F.col("price") + F.col("fee")).alias("total_price"), "currency", "website", "type")


CHECKOUT_COLUMNS = ("customer_id", "order_id", "booking_datetime", "booking_year", "booking_month",
                    "booking_day", "booking_quarter", "total_price", "currency", "website")


def daily_activity(login: DataFrame, customer: DataFrame) -> DataFrame:
    """activity_view reduced to one row per (customer, website, login day)
    with the number of logins ``n`` and the same calendar columns.

    Logins are counted per day before the join (map-side combine), so a
    customer with a large share of all logins contributes a few rows per day
    instead of all its logins; reports over it equal those over the view.
    """
    per_day = (login.groupBy(F.col("id").alias("customer_id"), "website",
                             F.to_date("timestamp").alias("login_date"))
               .agg(F.count("*").alias("n")))
    known = per_day.join(customer.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    d = F.col("login_date")
    return known.select(
        "customer_id", "website", "login_date", "n", year_text(d).alias("login_year"),
        month_text(d).alias("login_month"), monday_week(d).alias("login_week"),
        day_text(d).alias("login_day"), quarter_number(d).alias("login_quarter"))
