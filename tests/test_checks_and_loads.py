"""Checks and loads on small hand-made feeds (all rows made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from dropwise.operators import quality, warehouse
from dropwise.sources.feeds import INSTANT_GAMES, LOGINS, LOTTERY, REGISTRATIONS
from dropwise.sources.manifest import drop_manifest


def _batch(spark, spec, rows, drop="inbound/2019-01-07", file_name=None):
    fname = file_name or f"{drop}/{spec.token}_x.csv"
    data = [(drop, fname, i + 2, *r) for i, r in enumerate(rows)]
    schema = "drop_folder string, file_name string, line_no long, " + ", ".join(f"{c} string" for c in spec.columns)
    return spark.createDataFrame(data, schema)


def _rules(df):
    return sorted((r["line_no"], r["reject_rule"], r["loaded"]) for r in df.collect())


def test_login_rules_in_order(spark):
    rows = [("2018-12-01 10:00:00.0000000", "websiteA", "66115"),
            ("2018-12-01 11:00:00.0000000", "", "66115"),
            ("2018-12-01 12:00:00.0000000", "website1", "66115"),
            ("2018-12-01 13:00:00.0000000", "websiteB", "661a5"),
            ("2018-12-01 14:00:00.0000000", "websiteB", "0716"),
            ("  2018-12-02", "websiteC", "65588"),
            ("2018-12-03 10:00:00", "websiteC", "65588"),
            ("2018-12-03 10:00:00", "websiteC", "65588")]
    got = _rules(quality.check_feed(_batch(spark, LOGINS, rows), LOGINS))
    assert got == [(2, None, True), (3, "missing_value", False), (4, "site_not_alphabetic", False),
                   (5, "customernumber_not_digits", False), (6, None, True), (7, None, True),
                   (8, "exact_duplicate", False), (9, "exact_duplicate", False)]


def test_replayed_drop_adds_nothing(spark):
    rows = [("2018-12-01 10:00:00", "websiteA", "1"), ("2018-12-01 11:00:00", "websiteA", "2")]
    first = _batch(spark, LOGINS, rows, "inbound/2019-01-07")
    again = _batch(spark, LOGINS, rows + [("2018-12-01 12:00:00", "websiteA", "3")], "inbound/2019-01-14")
    both = quality.check_feed(first.unionByName(again), LOGINS)
    loaded = both.where(F.col("loaded")).groupBy("drop_folder").count().collect()
    assert {r[0]: r[1] for r in loaded} == {"inbound/2019-01-07": 2, "inbound/2019-01-14": 1}
    # The same decision with the first drop given as stored history.
    history = first.select(*LOGINS.columns)
    later = quality.check_feed(again, LOGINS, history=history)
    assert later.where(F.col("loaded")).count() == 1
    assert later.count() == 3


def test_registration_uniqueness_counts_survivors_only(spark):
    base = ["2018-01-01 00:00:00", "websiteA", "ab@example.de", "1990-01-01", "Fam", "Giv",
            "", "", "", "", "", "", "2018-01-01"]
    rows = [tuple(base[:2]) + ("ab@example.de",) + tuple(base[3:]) + ("100",),
            tuple(base[:2]) + ("cd@example.de",) + tuple(base[3:]) + ("100",),
            tuple(base[:2]) + ("Bad@example.de",) + tuple(base[3:]) + ("200",),
            tuple(base[:2]) + ("ef@example.de",) + tuple(base[3:]) + ("200",)]
    got = _rules(quality.check_feed(_batch(spark, REGISTRATIONS, rows), REGISTRATIONS))
    assert got == [(2, "duplicate_customernumber", False), (3, "duplicate_customernumber", False),
                   (4, "invalid_email", False), (5, None, True)]


def test_purchase_money_rules(spark):
    inst = [("2019-05-01 10:00:00", "websiteA", "1", "eur", "01", "Game", "False", "2.0", "0.4", "G1", "0"),
            ("2019-05-01 10:00:00", "websiteA", "", "eur", "01", "Game", "False", "2.0", "0.4", "G2", "0"),
            ("2019-05-01 10:00:00", "websiteA", "1", "eur", "01", "Game", "False", "-0.00001", "0.4", "G3", "0"),
            ("2019-05-01 10:00:00", "websiteA", "1", "eur", "01", "Game", "False", "abc", "1,5", "G4", "-1")]
    got = _rules(quality.check_feed(_batch(spark, INSTANT_GAMES, inst), INSTANT_GAMES))
    assert got == [(2, None, True), (3, "missing_customernumber", False), (4, "negative_priceineur", False),
                   (5, "negative_winningsineur", False)]


def _loaded(spark, spec, rows, drop):
    checked = quality.check_feed(_batch(spark, spec, rows, drop), spec)
    return checked.where(F.col("loaded"))


def test_dimension_ids_follow_text_order_and_stay_stable(spark):
    lot = [("1546297200", "websiteA", "1", "eur", "750", "75", "Lotto", "O1", "825", "T1", "1",
            '{"discountInMinor":10,"type":"local"}'),
           ("1546297200", "websiteA", "1", "eur", "600", "60", "lotto", "O1", "660", "T2", "2",
            '{"discountInMinor":120,"type":"local"}'),
           ("1546297200", "websiteA", "1", "eur", "600", "60", "Cash_4_Life", "O2", "660", "T3", "",
            '{"discountInMinor":80,"type":"local"}')]
    later = [("1546297200", "websiteA", "1", "eur", "600", "60", "Aardvark", "O3", "660", "T4", "",
              '{"discountInMinor":5,"type":"local"}')]
    inst = [("2019-05-01 10:00:00", "websiteA", "1", "eur", "01", "Lotto", "False", "2.0", "0.4", "G1", "0")]
    l1 = _loaded(spark, LOTTERY, lot, "inbound/2019-01-07").unionByName(
        _loaded(spark, LOTTERY, later, "inbound/2019-01-14"))
    i1 = _loaded(spark, INSTANT_GAMES, inst, "inbound/2019-01-07")
    members = warehouse.dimension_members(l1, i1)
    disc = {r["discount"]: r["id"] for r in warehouse.build_discount(members).collect()}
    assert [disc[k] for k in ('{"discountInMinor":10,"type":"local"}', '{"discountInMinor":120,"type":"local"}',
                              '{"discountInMinor":80,"type":"local"}', '{"discountInMinor":5,"type":"local"}')] == [1, 2, 3, 4]
    prod = sorted((r["id"], r["name"], r["type"]) for r in warehouse.build_product(members).collect())
    assert prod == [(1, "cash_4_life", "lottery_game"), (2, "lotto", "instant_game"),
                    (3, "lotto", "lottery_game"), (4, "aardvark", "lottery_game")]


def test_registration_ids_in_text_order(spark):
    base = ("2018-01-01 00:00:00", "websiteA", "ab@example.de", "1990-01-01", "F", "G", "", "", "", "", "", "",
            "2018-01-01")
    rows = [base + ("97135",), base[:2] + ("cd@example.de",) + base[3:] + ("477952",)]
    loaded = _loaded(spark, REGISTRATIONS, rows, "inbound/2019-01-07")
    got = sorted((r["customer_id"], r["id"]) for r in warehouse.build_registration(loaded).collect())
    assert got == [("477952", 1), ("97135", 2)]


def test_colliding_ticket_keys_are_set_aside(spark):
    lot = [("1558931809", "websiteA", "3", "eur", "600", "60", "lotto", "2", "660", "1", "", None),
           ("1558931809", "websiteA", "3", "eur", "600", "60", "lotto", "", "660", "12", "", None),
           ("1544542681", "websiteA", "3", "eur", "750", "75", "lotto", "23", "825", "1", "", None),
           ("1544542681", "websiteA", "3", "eur", "750", "75", "lotto", "3", "825", "12", "", None)]
    inst = [("2019-05-01 10:00:00", "websiteA", "1", "eur", "", "Game", "False", "2.0", "0.4", "G1", "0")]
    lines = warehouse.purchase_lines(_loaded(spark, LOTTERY, lot, "inbound/2019-06-03"),
                                     _loaded(spark, INSTANT_GAMES, inst, "inbound/2019-06-03"))
    creating, aside = warehouse.split_ticket_lines(lines)
    # Line 3 lacks its order id and is quarantined; '1'+'23'+'3' and
    # '12'+'3'+'3' collide; the instant row has no aggregation key.
    assert [r["key"] for r in creating.collect()] == ["123"]
    reasons = sorted(r["reason"] for r in aside.collect())
    assert reasons == ["missing_key", "repeated_key_in_drop", "repeated_key_in_drop"]


def test_booking_time_is_berlin_wall_clock(spark):
    lot = [("1558931809", "websiteA", "132197", "eur", "600", "60", "lotto", "O1", "660", "T1", "", None),
           ("1544542681", "websiteA", "132197", "eur", "750", "75", "lotto", "O2", "825", "T2", "", None)]
    lines = warehouse.purchase_lines(_loaded(spark, LOTTERY, lot, "inbound/2019-06-03"),
                                     _loaded(spark, INSTANT_GAMES, [], "inbound/2019-06-03"))
    got = sorted((r["order_id"], r["timestamp"], float(r["price"]), float(r["fee"])) for r in lines.collect())
    assert got == [("O1", dt.datetime(2019, 5, 27, 6, 36, 49), 6.0, 0.6),
                   ("O2", dt.datetime(2018, 12, 11, 16, 38, 1), 7.5, 0.75)]


def test_manifest_statuses(spark):
    files = [("inbound/2019-01-07/customerlogins_a.csv", "inbound/2019-01-07", dt.datetime(2019, 1, 7, 1), 10,
              "timestamp;site;customernumber\r"),
             ("inbound/2019-01-07/customerlogins_b.CSV", "inbound/2019-01-07", dt.datetime(2019, 1, 7, 1), 10,
              "timestamp;site;customernumber"),
             ("inbound/2019-01-07/customerlogins_c_csv", "inbound/2019-01-07", dt.datetime(2019, 1, 7, 1), 10,
              "TIMESTAMP;SITE;CUSTOMERNUMBER"),
             ("inbound/customerlogins/other.csv", "inbound/customerlogins", dt.datetime(2019, 1, 7, 1), 10,
              "timestamp;site;customernumber"),
             ("inbound/2019-01-07/customerlogins_d.csv", "inbound/2019-01-07", dt.datetime(2019, 1, 7, 1), 0, None)]
    df = spark.createDataFrame(files, "file_name string, drop_folder string, received_at timestamp_ntz, "
                                      "size_bytes long, header_line string")
    got = sorted((r["file_name"].split("/")[-1], r["status"]) for r in drop_manifest(df).collect())
    assert got == [("customerlogins_a.csv", "accepted"), ("customerlogins_b.CSV", "not_csv"),
                   ("customerlogins_c_csv", "bad_header"), ("customerlogins_d.csv", "bad_header"),
                   ("other.csv", "no_feed")]


def test_report_slices(spark):
    from dropwise.operators import reports
    # Made-up report cells.
    grid = spark.createDataFrame([("06", "2019-Q2", 3), ("07", "2019-Q3", 5), ("08", "2019-Q3", 2),
                                  ("10", "2019-Q4", 1), ("09", "2019-Q3", 0)],
                                 "login_month string, quarter string, total_customers long")
    months = sorted(r[0] for r in reports.slice_range(grid, "login_month", 7, 10).collect())
    assert months == ["07", "08", "09"]
    assert [r[0] for r in reports.first_member(reports.slice_range(grid, "login_month", 7, 10),
                                               "login_month").collect()] == ["07"]
    assert reports.slice_equals(grid, "quarter", "2019-Q3").count() == 3
    assert [r[0] for r in reports.with_month_name(grid.where("login_month = '07'"), "login_month")
            .select("month_name").collect()] == ["July"]
