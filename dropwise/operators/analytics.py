"""Customer and revenue analytics over the warehouse views.

All measures are aggregations with partial (map-side) combine; rankings per
quarter use windows partitioned by quarter over already aggregated
customer-quarter rows; global orderings use range-partitioned numbering
(:mod:`dropwise.operators.keys`) instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.functions.timefmt import epoch_to_utc, parse_timestamp, quarter_label
from dropwise.operators.keys import assign_dense_ids
from dropwise.session import cut_lineage


def _bq():
    return quarter_label("booking_year", "booking_quarter")


def _lq():
    return quarter_label("login_year", "login_quarter")


def top_customers_by_spend(checkout: DataFrame, n: int = 100) -> DataFrame:
    spend = (checkout.where(F.col("total_price").isNotNull())
             .withColumn("quarter", _bq()).where(F.col("quarter").isNotNull())
             .groupBy("quarter", "customer_id")
             .agg(F.sum("total_price").cast("double").alias("spend")))
    rank = F.row_number().over(Window.partitionBy("quarter").orderBy(F.desc("spend"), "customer_id"))
    return (spend.withColumn("rank", rank).where(F.col("rank") <= n)
            .select("quarter", F.col("rank").cast("int"), "customer_id", "spend"))


def top_games_by_quarter(billing: DataFrame, n: int = 5) -> DataFrame:
    rev = (billing.where(F.col("total_price").isNotNull())
           .withColumn("quarter", _bq()).where(F.col("quarter").isNotNull())
           .groupBy("quarter", "name", "type")
           .agg(F.sum("total_price").cast("double").alias("revenue"), F.count("*").alias("tickets")))
    rank = F.row_number().over(Window.partitionBy("quarter").orderBy(F.desc("revenue"), "name", "type"))
    return (rev.withColumn("rank", rank).where(F.col("rank") <= n)
            .select("quarter", F.col("rank").cast("int"), "name", "type", "revenue", "tickets"))


def daily_active_customers(daily: DataFrame) -> DataFrame:
    """Distinct customers and logins per day and website, from the per-day
    activity reduction (:func:`dropwise.operators.views.daily_activity`)."""
    return (daily.where(F.col("login_date").isNotNull())
            .groupBy("login_date", "website")
            .agg(F.count_distinct("customer_id").alias("active_customers"),
                 F.sum("n").cast("long").alias("logins")))


def avg_order_value(checkout: DataFrame) -> DataFrame:
    orders = (checkout.groupBy("customer_id", "order_id")
              .agg(F.sum("total_price").alias("order_total"), F.min("booking_datetime").alias("order_time"))
              .where(F.col("order_time").isNotNull()))
    q = quarter_label(F.date_format("order_time", "yyyy"), F.quarter("order_time"))
    return (orders.groupBy("customer_id", q.alias("quarter"))
            .agg(F.count("*").alias("orders"),
                 (F.sum("order_total").cast("double") / F.count("order_total")).alias("avg_order_value")))


def discount_usage_by_quarter(booking: DataFrame, ticket: DataFrame, product: DataFrame,
                              discount: DataFrame) -> DataFrame:
    """Uses of each discount kind per quarter, with discounted minor units
    and billed totals, over billing rows whose ticket has a known discount."""
    t = (ticket.where(F.col("discount_id").isNotNull())
         .select(F.col("id").alias("ticket_id"), "product_id", "discount_id", "price", "fee"))
    d = discount.select(F.col("id").alias("discount_id"), "category", "value", F.col("type").alias("dtype"))
    rows = (booking.join(t, "ticket_id")
            .join(product.select(F.col("id").alias("product_id")), "product_id", "left_semi")
            .join(d, "discount_id"))
    q = quarter_label(F.date_format("timestamp", "yyyy"), F.quarter("timestamp"))
    return (rows.groupBy("category", F.col("dtype").alias("type"), q.alias("quarter"))
            .agg(F.count("*").alias("tickets"),
                 F.sum("value").cast("decimal(28,4)").alias("discount_minor"),
                 F.sum(F.col("price") + F.col("fee")).cast("double").alias("billed")))


def unknown_customer_activity(booking: DataFrame, ticket: DataFrame, product: DataFrame,
                              customer: DataFrame) -> DataFrame:
    t = ticket.select(F.col("id").alias("ticket_id"), "product_id", "price", "fee")
    rows = (booking.join(t, "ticket_id")
            .join(product.select(F.col("id").alias("product_id")), "product_id", "left_semi")
            .join(customer.select(F.col("id").alias("customer_id")), "customer_id", "left_anti"))
    q = quarter_label(F.date_format("timestamp", "yyyy"), F.quarter("timestamp"))
    return (rows.groupBy(q.alias("quarter"))
            .agg(F.count("*").alias("bookings"), F.count_distinct("customer_id").alias("unknown_customers"),
                 F.sum(F.col("price") + F.col("fee")).cast("double").alias("revenue")))


def site_funnel_by_quarter(registration: DataFrame, activity: DataFrame, checkout: DataFrame,
                           billing: DataFrame) -> DataFrame:
    """Registrations, active and buying customers and revenue per website
    and quarter.  Each measure is aggregated on its own rows, the partial
    results are stacked and combined by one more aggregation (no joins)."""
    rq = quarter_label(F.date_format("dateofregistration", "yyyy"), F.quarter("dateofregistration"))
    zero = F.lit(None).cast("long")
    none = F.lit(None).cast("double")
    regs = registration.groupBy("website", rq.alias("quarter")).agg(
        F.count("*").alias("registrations"), zero.alias("active_customers"),
        zero.alias("buying_customers"), none.alias("revenue"))
    act = activity.groupBy("website", _lq().alias("quarter")).agg(
        zero.alias("registrations"), F.count_distinct("customer_id").alias("active_customers"),
        zero.alias("buying_customers"), none.alias("revenue"))
    buy = checkout.groupBy("website", _bq().alias("quarter")).agg(
        zero.alias("registrations"), zero.alias("active_customers"),
        F.count_distinct("customer_id").alias("buying_customers"), none.alias("revenue"))
    rev = billing.groupBy("website", _bq().alias("quarter")).agg(
        zero.alias("registrations"), zero.alias("active_customers"), zero.alias("buying_customers"),
        F.sum("total_price").cast("double").alias("revenue"))
    stacked = regs.unionByName(act).unionByName(buy).unionByName(rev)
    return stacked.groupBy("website", "quarter").agg(
        F.coalesce(F.sum("registrations"), F.lit(0)).cast("long").alias("registrations"),
        F.coalesce(F.sum("active_customers"), F.lit(0)).cast("long").alias("active_customers"),
        F.coalesce(F.sum("buying_customers"), F.lit(0)).cast("long").alias("buying_customers"),
        F.sum("revenue").alias("revenue"))


def _five_buckets(rank_col: str, n_col: str) -> F.Column:
    """ntile(5) from a 1-based rank and the row count: sizes differ by at
    most one, larger buckets first."""
    r, n = F.col(rank_col), F.col(n_col)
    q = F.floor(n / 5)
    rem = n - q * 5
    big = rem * (q + 1)
    return F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((r - big - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")


def customer_rfm_scores(checkout: DataFrame, as_of: str = "2020-01-01") -> DataFrame:
    base = (checkout.where(F.col("booking_datetime").isNotNull())
            .groupBy("customer_id")
            .agg(F.datediff(F.lit(as_of).cast("date"), F.to_date(F.max("booking_datetime"))).alias("recency_days"),
                 F.count_distinct("order_id").alias("frequency"),
                 F.sum(F.coalesce(F.col("total_price"), F.lit(0))).cast("double").alias("monetary")))
    scored = cut_lineage(base)
    n = scored.count()
    for name, order in (("r_score", [F.desc("recency_days"), "customer_id"]),
                        ("f_score", ["frequency", "customer_id"]),
                        ("m_score", ["monetary", "customer_id"])):
        ranked = assign_dense_ids(scored, order, "_rank")
        scored = ranked.withColumn("_n", F.lit(n)).withColumn(name, _five_buckets("_rank", "_n")) \
            .drop("_rank", "_n")
    return scored.select("customer_id", F.col("recency_days").cast("int"), "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def customer_360(customer: DataFrame, registration: DataFrame, activity: DataFrame,
                 checkout: DataFrame) -> DataFrame:
    first_reg = (registration.groupBy("customer_id")
                 .agg(F.min_by(F.struct("dateofregistration", "website"), "id").alias("r"))
                 .select("customer_id", F.col("r.dateofregistration").alias("registered_at"),
                         F.col("r.website").alias("registration_website")))
    logins = activity.groupBy("customer_id").agg(
        F.count("*").alias("logins"), F.min("login_datetime").alias("first_login"),
        F.max("login_datetime").alias("last_login"))
    spend = checkout.groupBy("customer_id").agg(
        F.count("*").alias("bookings"), F.count_distinct("order_id").alias("orders"),
        F.sum("total_price").cast("double").alias("total_spend"),
        F.max("booking_datetime").alias("last_booking"))
    base = customer.select(F.col("id").alias("customer_id"))
    out = (base.join(first_reg, "customer_id", "left").join(logins, "customer_id", "left")
           .join(spend, "customer_id", "left"))
    return out.select(
        "customer_id", "registered_at", "registration_website",
        F.coalesce("logins", F.lit(0)).cast("long").alias("logins"), "first_login", "last_login",
        F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("total_spend", F.lit(0.0)).alias("total_spend"), "last_booking")


def registration_cohort_retention(customer: DataFrame, registration: DataFrame,
                                  activity: DataFrame) -> DataFrame:
    first = (registration.where(F.col("dateofregistration").isNotNull())
             .groupBy("customer_id").agg(F.min("dateofregistration").alias("reg"))
             .join(customer.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"))
    cohorts = first.select("customer_id", F.date_format("reg", "yyyy-MM").alias("cohort"),
                           (F.year("reg") * 12 + F.month("reg")).alias("_cm"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    # Pre-aggregate logins to one row per customer and month before joining.
    ts = "login_date" if "login_date" in activity.columns else "login_datetime"
    months = (activity.where(F.col(ts).isNotNull())
              .select("customer_id", (F.year(ts) * 12 + F.month(ts)).alias("_lm"))
              .distinct())
    joined = months.join(cohorts, "customer_id").withColumn("months_since", (F.col("_lm") - F.col("_cm")).cast("int"))
    active = (joined.where(F.col("months_since") >= 0)
              .groupBy("cohort", "months_since").agg(F.count_distinct("customer_id").alias("active_customers")))
    return active.join(sizes, "cohort").select("cohort", "months_since", "cohort_size", "active_customers")


def late_row_profile(loaded_by_feed: dict) -> DataFrame:
    """Per drop and feed: loaded rows, rows older than the drop's covered
    week, the largest lateness and rows without a readable event time."""
    event = {
        "logins": parse_timestamp("timestamp"),
        "registrations": parse_timestamp("timestamp"),
        "instant_games": parse_timestamp("timestamp"),
        "lottery": epoch_to_utc("timestampunix"),
    }
    parts = []
    for feed, rows in loaded_by_feed.items():
        parts.append(rows.select("drop_folder", F.lit(feed).alias("feed"), event[feed].alias("event_time")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    drop_date = F.to_date(F.regexp_extract("drop_folder", r"([^/]*)$", 1))
    week_start = F.date_sub(drop_date, 7).cast("timestamp_ntz")
    late = F.col("event_time") < week_start
    lateness = F.floor(F.timestamp_diff("SECOND", F.col("event_time"), week_start) / 86400)
    return (union.groupBy("drop_folder", "feed")
            .agg(F.count("*").alias("loaded"),
                 F.sum(F.coalesce(late, F.lit(False)).cast("long")).alias("late"),
                 F.max(F.when(late, lateness)).cast("int").alias("max_lateness_days"),
                 F.sum(F.col("event_time").isNull().cast("long")).alias("unparsed")))


def late_arrival_restatement(billing_with_drop: DataFrame) -> DataFrame:
    """Billing-by-type cells changed by each drop.

    Each drop's new bookings are summed per (type, quarter); a running sum
    per cell over drops gives the state after each drop.  The window runs
    per cell over one row per drop.
    """
    q = _bq()
    per_drop = (billing_with_drop.groupBy("type", q.alias("quarter"), "drop_folder")
                .agg(F.sum("total_price").alias("_s"), F.count("*").alias("_n")))
    w = Window.partitionBy("type", "quarter").orderBy("drop_folder")
    running = (per_drop
               .withColumn("_cum", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_prev", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("_prev_n", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0))))
    prev_total = F.when(F.col("_prev_n") > 0, F.col("_prev").cast("double"))
    new_total = F.col("_cum").cast("double")
    changed = (F.col("_prev_n") == 0) | ~prev_total.eqNullSafe(new_total)
    return running.where(changed).select("drop_folder", "type", "quarter",
                                         prev_total.alias("previous_total"), new_total.alias("new_total"))
