"""Loads from clean feed rows into the seven warehouse tables.

Each function takes the *loaded* rows of a feed (with their ``drop_folder``)
and returns the table, plus the rows set aside where the load refuses them.
All loads are declarative over every drop at once and reproduce
drop-by-drop loading:

* a dimension member belongs to the first drop that loaded it, and ids are
  numbered in (first drop, natural key) order, so ids never change when
  later drops arrive;
* a customer keeps the row of the first drop that loaded its number;
* a ticket is created by the first drop in which exactly one row carries its
  key; other rows with that key are set aside together with their bookings.

Whether a dimension is broadcast is left to Spark, which knows its bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwise.functions.discount import discount_parts
from dropwise.functions.text import (concat_key, present_or_null, read_integer, to_money)
from dropwise.functions.timefmt import DEFAULT_ZONE, epoch_to_local, parse_timestamp
from dropwise.operators.keys import assign_dense_ids
from dropwise.session import cut_lineage


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a dimension; Spark broadcasts it if its bytes are few enough."""
    return fact.join(dim, on, how)


CUSTOMER_COLUMNS = ("id", "email", "dateofbirth", "familyname", "givennames", "addressline",
                    "city", "federalstate", "postalcode", "sovereignstate", "street")


def build_customer(loaded_registrations: DataFrame):
    """Customer dimension: one row per customer number from the first drop
    that loaded it.  Returns (customer, set_aside_rows)."""
    first = F.min("drop_folder").over(Window.partitionBy("customernumber"))
    ranked = loaded_registrations.withColumn("_first_drop", first)
    customer = ranked.where(F.col("drop_folder") == F.col("_first_drop")).select(
        F.col("customernumber").alias("id"),
        present_or_null("customeremail").alias("email"),
        parse_timestamp(present_or_null("dateofbirth")).alias("dateofbirth"),
        present_or_null("familyname").alias("familyname"),
        present_or_null("givennames").alias("givennames"),
        present_or_null("primaryaddress_addressline").alias("addressline"),
        present_or_null("primaryaddress_city").alias("city"),
        present_or_null("primaryaddress_federalstate").alias("federalstate"),
        present_or_null("primaryaddress_postalcode").alias("postalcode"),
        present_or_null("primaryaddress_sovereignstate").alias("sovereignstate"),
        present_or_null("primaryaddress_street").alias("street"),
        "drop_folder")
    set_aside = ranked.where(F.col("drop_folder") != F.col("_first_drop")).select(
        "drop_folder", "file_name", "line_no", F.col("customernumber").alias("key"),
        F.lit("existing_customer").alias("reason"))
    return customer, set_aside


def build_login(loaded_logins: DataFrame) -> DataFrame:
    """Login facts: every loaded login row, unknown customers included."""
    return loaded_logins.select(
        F.col("customernumber").alias("id"),
        F.col("site").alias("website"),
        parse_timestamp("timestamp").alias("timestamp"),
        "drop_folder")


def registration_rows(loaded_registrations: DataFrame) -> DataFrame:
    return loaded_registrations.select(
        "drop_folder", "customernumber",
        F.col("site").alias("website"),
        parse_timestamp("timestamp").alias("dateofregistration"))


def build_registration(loaded_registrations: DataFrame, offset=0) -> DataFrame:
    """Registration facts with ids in (drop, customer number) order."""
    numbered = assign_dense_ids(registration_rows(loaded_registrations), ["drop_folder", "customernumber"], "id", offset)
    return numbered.select("id", "website", "dateofregistration",
                           F.col("customernumber").alias("customer_id"), "drop_folder")


def dimension_members(loaded_lottery: DataFrame, loaded_instant: DataFrame) -> DataFrame:
    """Products and discount texts seen in loaded rows, with their first drop.

    One aggregation over both purchase feeds serves both dimensions; its
    result (a few rows per product or discount) is checkpointed, so numbering
    samples and re-reads only this small table, never the feeds.
    """
    lot = loaded_lottery.select(F.lit("product").alias("kind"), F.lower("game").alias("name"),
                                F.lit("lottery_game").alias("type"), "drop_folder")
    ins = loaded_instant.select(F.lit("product").alias("kind"), F.lower("gamename").alias("name"),
                                F.lit("instant_game").alias("type"), "drop_folder")
    disc = loaded_lottery.select(F.lit("discount").alias("kind"), present_or_null("discount").alias("name"),
                                 F.lit(None).cast("string").alias("type"), "drop_folder")
    members = (lot.unionByName(ins).unionByName(disc).where(F.col("name").isNotNull())
               .groupBy("kind", "name", "type").agg(F.min("drop_folder").alias("drop_folder")))
    return cut_lineage(members)


def build_product(members: DataFrame, offset=0) -> DataFrame:
    """Product dimension with ids in (first drop, name, type) order."""
    products = members.where(F.col("kind") == "product").select("name", "type", "drop_folder")
    return assign_dense_ids(products, ["drop_folder", "name", "type"], "id", offset).select(
        "id", "name", "type", "drop_folder")


def build_discount(members: DataFrame, offset=0) -> DataFrame:
    """Discount dimension: distinct discount texts with ids in (first drop,
    text) order and the parsed category, value and type."""
    texts = members.where(F.col("kind") == "discount").select(F.col("name").alias("discount"), "drop_folder")
    numbered = assign_dense_ids(texts, ["drop_folder", "discount"], "id", offset)
    category, value, kind = discount_parts(F.col("discount"))
    return numbered.select("id", "discount", category.alias("category"), value.alias("value"),
                           kind.alias("type"), "drop_folder")


def purchase_lines(loaded_lottery: DataFrame, loaded_instant: DataFrame,
                   zone: str = DEFAULT_ZONE) -> DataFrame:
    """Both purchase feeds in one shape: ticket key, product, prices and the
    booking fields."""
    lot = loaded_lottery.select(
        "drop_folder", "file_name", "line_no",
        concat_key("ticketid", "orderidentifier", "customernumber").alias("key"),
        F.lower("game").alias("name"), F.lit("lottery_game").alias("type"),
        read_integer("betindex").alias("betindex"),
        present_or_null("currency").alias("currency"),
        to_money("amountincents", 100).alias("price"),
        to_money("feeamountincents", 100).alias("fee"),
        present_or_null("discount").alias("discount"),
        F.col("orderidentifier").alias("order_id"),
        F.col("customernumber").alias("customer_id"),
        epoch_to_local("timestampunix", zone).alias("timestamp"),
        F.col("site").alias("website"),
        F.lit(None).cast("decimal(18,4)").alias("winnings"))
    ins = loaded_instant.select(
        "drop_folder", "file_name", "line_no",
        concat_key("aggregationkey", "customernumber", "ticketexternalid", "timestamp").alias("key"),
        F.lower("gamename").alias("name"), F.lit("instant_game").alias("type"),
        F.lit(None).cast("long").alias("betindex"),
        present_or_null("currency").alias("currency"),
        to_money("priceineur").alias("price"),
        to_money("feeineur").alias("fee"),
        F.lit(None).cast("string").alias("discount"),
        F.col("ticketexternalid").alias("order_id"),
        F.col("customernumber").alias("customer_id"),
        parse_timestamp("timestamp").alias("timestamp"),
        F.col("sitetid").alias("website"),
        to_money("winningsineur").alias("winnings"))
    return lot.unionByName(ins)


def split_ticket_lines(lines: DataFrame):
    """Decide which purchase line creates each ticket.

    Returns (creating_lines, set_aside).  ``creating_lines`` is partitioned
    on the ticket key.
    """
    keyed = lines.where(F.col("key").isNotNull()).repartition("key")
    per_drop = F.count("*").over(Window.partitionBy("key", "drop_folder"))
    keyed = keyed.withColumn("_n", per_drop)
    creating = F.min(F.when(F.col("_n") == 1, F.col("drop_folder"))).over(Window.partitionBy("key"))
    keyed = keyed.withColumn("_creating", creating)
    is_ticket = (F.col("_n") == 1) & (F.col("drop_folder") == F.col("_creating"))
    creating_lines = keyed.where(is_ticket).drop("_n", "_creating")
    reason = (F.when(F.col("_creating").isNull() | (F.col("drop_folder") < F.col("_creating")),
                     F.lit("repeated_key_in_drop"))
              .otherwise(F.lit("existing_ticket")))
    set_aside = (keyed.where(~is_ticket).select("drop_folder", "file_name", "line_no", "key",
                                                reason.alias("reason"))
                 .unionByName(lines.where(F.col("key").isNull()).select(
                     "drop_folder", "file_name", "line_no", "key", F.lit("missing_key").alias("reason"))))
    return creating_lines, set_aside


TICKET_COLUMNS = ("id", "product_id", "betindex", "currency", "price", "fee", "discount_id")
TICKET_DEFAULTS = {"price": 0, "fee": 0}
BOOKING_COLUMNS = ("order_id", "customer_id", "ticket_id", "timestamp", "website")


def build_ticket(creating_lines: DataFrame, product: DataFrame, discount: DataFrame) -> DataFrame:
    """Ticket table: product and discount ids looked up by natural key."""
    prod = product.select(F.col("id").alias("product_id"), "name", "type")
    disc = discount.select(F.col("id").alias("discount_id"), "discount")
    with_product = join_dimension(creating_lines, prod, ["name", "type"])
    with_discount = join_dimension(with_product, disc, "discount")
    return with_discount.select(F.col("key").alias("id"), "product_id", "betindex", "currency",
                                "price", "fee", "discount_id", "drop_folder")


def append_tickets(batches: list[DataFrame]) -> DataFrame:
    """Ticket batches as one ticket table.

    A batch may leave out the price or the fee column, which is then 0 in all its
    rows.  A null in a delivered column stays null; the order of columns is free.
    """
    out = None
    for batch in batches:
        for column in TICKET_DEFAULTS:
            if column not in batch.columns:
                batch = batch.withColumn(column, F.lit(TICKET_DEFAULTS[column]).cast("decimal(18,4)"))
        batch = batch.select(*TICKET_COLUMNS)
        out = batch if out is None else out.unionByName(batch)
    return out


def build_booking(creating_lines: DataFrame) -> DataFrame:
    """Booking table: one row per purchase line that created its ticket."""
    return creating_lines.select("order_id", "customer_id", F.col("key").alias("ticket_id"),
                                 "timestamp", "website", "drop_folder")


def public(df: DataFrame, columns) -> DataFrame:
    """Select a table's published columns (dropping load bookkeeping)."""
    return df.select(*columns)


def total_price(price: Column, fee: Column) -> Column:
    return price + fee
