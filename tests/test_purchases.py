"""Purchase questions and reviewed rows, on rows made up for the test."""

import datetime as dt

from dropwise.operators import purchases, warehouse


def _at(day, hour=12):
    return dt.datetime(2019, 5, day, hour)


def test_purchase_takes_latest_login_of_any_earlier_day(spark):
    activity = spark.createDataFrame(
        [("7", _at(1), "siteB"), ("7", _at(1), "siteA"), ("7", _at(1), "siteA"), ("7", _at(9), "siteC"),
         ("7", None, "siteD")], "customer_id string, login_datetime timestamp_ntz, website string")
    checkout = spark.createDataFrame(
        [("7", _at(1, 11), "x", 1.0),    # before any login
         ("7", _at(1), "x", 2.0),        # at the time of two logins
         ("7", _at(9, 8), "x", 4.0),     # days later, before that day's login
         ("7", _at(9, 13), "x", None),
         ("8", _at(9), "x", 8.0),        # never logged in
         ("7", None, "x", 16.0)],
        "customer_id string, booking_datetime timestamp_ntz, website string, total_price double")
    got = {tuple(r) for r in purchases.purchase_login_attribution(checkout, activity).collect()}
    assert got == {("2019-Q2", None, "x", 2, 9.0), ("2019-Q2", "siteA", "x", 2, 6.0), ("2019-Q2", "siteC", "x", 1, None)}


def test_affinity_counts_each_customer_once(spark):
    product = spark.createDataFrame([(1, "a", "t"), (2, "b", "t"), (3, "a", "u")], "id long, name string, type string")
    lines = spark.createDataFrame([("1", "a", "t"), ("1", "a", "t"), ("1", "b", "t"), ("2", "a", "t"), ("3", "a", "u"),
                                   ("4", "b", "t"), ("4", "a", "t")], "customer_id string, name string, type string")
    got = [tuple(r) for r in purchases.game_affinity(lines, product).collect()]
    assert got == [(1, 2, "a", "b", 3, 2, 2, 2 * 4 / (3 * 2))]
    assert purchases.game_affinity(lines.limit(0), product).count() == 0


def test_absent_ticket_columns_get_their_default(spark):
    schema = "id string, product_id long, betindex long, currency string, price decimal(18,4), discount_id long"
    batch = spark.createDataFrame([("k", 1, None, "EUR", None, None)], schema)
    row = warehouse.append_tickets([batch]).first()
    assert row["fee"] == 0 and row["price"] is None
