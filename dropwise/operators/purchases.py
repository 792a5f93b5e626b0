"""Questions on purchases: game margins, the login before a purchase, games bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.functions.timefmt import quarter_label, year_text
from dropwise.session import cut_lineage


def _quarter(time: str):
    return quarter_label(year_text(time), F.quarter(time)).alias("quarter")


def instant_game_margin(lines: DataFrame) -> DataFrame:
    """Stakes, winnings and margin per instant game and quarter, from lines that created their ticket.

    Values that are null or could not be read count as 0.
    """
    def total(column):
        return F.sum(F.coalesce(F.col(column), F.lit(0).cast("decimal(18,4)")))

    sums = (lines.where(F.col("type") == "instant_game").groupBy("name", _quarter("timestamp"))
            .agg(F.count("*").alias("tickets"), total("price").alias("stakes"), total("winnings").alias("winnings")))
    stakes, winnings = F.col("stakes").cast("double"), F.col("winnings").cast("double")
    return sums.select("name", "quarter", "tickets", stakes.alias("stakes"), winnings.alias("winnings"),
                       (F.col("stakes") - F.col("winnings")).cast("double").alias("margin"),
                       F.try_divide(winnings, stakes).alias("payout_ratio"))


def purchase_login_attribution(checkout: DataFrame, activity: DataFrame) -> DataFrame:
    """Bookings and revenue by the website of the customer's latest login up to the purchase.

    Logins and purchases are merged in time order per customer and day, so no task
    holds the whole history of a busy customer.  A purchase before the day's first
    login takes the last login of an earlier day, of which there is one row a day.
    """
    logins = (activity.where(F.col("login_datetime").isNotNull())
              .groupBy("customer_id", F.col("login_datetime").alias("at")).agg(F.min("website").alias("website"))
              .select("customer_id", "at", F.struct("at", "website").alias("login"), F.lit(0).alias("bought")))
    bought = checkout.where(F.col("booking_datetime").isNotNull()).select(
        "customer_id", F.col("booking_datetime").alias("at"), F.lit(1).alias("bought"),
        F.col("website").alias("purchase_website"), "total_price")
    events = cut_lineage(logins.unionByName(bought, allowMissingColumns=True).withColumn("day", F.to_date("at")))

    so_far = Window.partitionBy("customer_id", "day").orderBy("at", "bought").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_day = (events.withColumn("login", F.last("login", ignorenulls=True).over(so_far)).where("bought = 1")
                .groupBy("customer_id", "day", _quarter("at"), "login.website", "purchase_website",
                         F.col("login").isNotNull().alias("found"))
                .agg(F.count("*").alias("bookings"), F.sum("total_price").alias("revenue")))
    earlier_days = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (events.groupBy("customer_id", "day").agg(F.max("login").alias("login"))
              .select("customer_id", "day", F.last("login", ignorenulls=True).over(earlier_days).alias("earlier")))
    site = F.when(F.col("found"), F.col("website")).otherwise(F.col("earlier.website"))
    return (same_day.join(before, ["customer_id", "day"])
            .groupBy("quarter", site.alias("login_website"), "purchase_website")
            .agg(F.sum("bookings").alias("bookings"), F.sum("revenue").cast("double").alias("revenue")))


def game_affinity(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Customers who bought both games of a pair, and how that compares with chance (``lift``).

    Customers with the same set of games are counted together before pairs are
    formed, and a set is no longer than the list of products.
    """
    bought = (lines.select("customer_id", "name", "type").distinct()
              .join(product.select(F.col("id").alias("product_id"), "name", "type"), ["name", "type"]))
    baskets = cut_lineage(bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("games"))
                          .groupBy("games").agg(F.count("*").alias("n")))
    buyers = baskets.select(F.explode("games").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("customers"))
    games = buyers.join(product.select("id", "name"), "id")
    pairs = (baskets.select("games", "n", F.explode("games").alias("product_a"))
             .select("product_a", "n", F.explode(F.filter("games", lambda g: g > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("customers_both")))
    everyone = baskets.agg(F.sum("n")).first()[0] or 0
    return (pairs.join(games.toDF("product_a", "customers_a", "name_a"), "product_a")
            .join(games.toDF("product_b", "customers_b", "name_b"), "product_b")
            .select("product_a", "product_b", "name_a", "name_b", "customers_a", "customers_b", "customers_both",
                    (F.col("customers_both").cast("double") * everyone
                     / (F.col("customers_a").cast("double") * F.col("customers_b"))).alias("lift")))
