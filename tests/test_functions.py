"""Column functions on small hand-made values (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from dropwise.functions import discount, text, timefmt


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


def test_missing_tokens(spark):
    for v in [None, "", "NA", "n/a", "NaN", "#N/A", "<NA>", "None"]:
        assert _one(spark, text.is_missing, v) is True
    for v in [" ", "0", "na ", "website"]:
        assert _one(spark, text.is_missing, v) is False


def test_letters_and_digits(spark):
    assert _one(spark, text.only_letters, "websiteÄ") is True
    for v in ["website1", "web site", "web.site", None]:
        assert _one(spark, text.only_letters, v) is False
    assert _one(spark, text.only_digits, "0123") is True
    for v in [" 123", "12a", "", None]:
        assert _one(spark, text.only_digits, v) is False


def test_email_form(spark):
    good = ["ab@example.de", "a.b@mail.com", "a_b9@x.co", "kunde2658@kivimail.zq", "ab@mäil.de"]
    bad = ["Ab@example.de", "a+b@example.de", "a-b@example.de", "ab@mail.example.de", "ab@example.info",
           " ab@example.de", "tolädülo@postrand.qx", "a@example.de", "@example.de", "ab.example.de", "a..b@example.de"]
    for v in good:
        assert _one(spark, text.valid_email, v) is True, v
    for v in bad:
        assert _one(spark, text.valid_email, v) is False, v


def test_negative_numbers(spark):
    for v in ["-1", "-0.00001", " -2.5 ", "-2.5e1"]:
        assert _one(spark, text.is_negative, v) is True, v
    for v in ["abc", "1,5", "-1,5", None, "", "0", "-0", "2.5e1", "NaN"]:
        assert _one(spark, text.is_negative, v) is False, v


def test_money_rounds_half_up(spark):
    assert float(_one(spark, lambda c: text.to_money(c, 100), "600")) == 6.0
    assert float(_one(spark, lambda c: text.to_money(c, 100), "12345")) == 123.45
    assert float(_one(spark, lambda c: text.to_money(c, 100), "0.005")) == 0.0001
    assert float(_one(spark, text.to_money, "2.5e1")) == 25.0
    assert _one(spark, text.to_money, "1,5") is None


def test_concat_key_missing_part(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), (None, "3"), ("NA", "3")], "a string, b string")
    keys = [r[0] for r in df.select(text.concat_key("a", "b")).collect()]
    assert keys == ["123", "123", None, None]


def test_parse_timestamp(spark):
    cases = {
        "2019-05-27 06:36:49.1234567": dt.datetime(2019, 5, 27, 6, 36, 49, 123456),
        "  2019-05-27": dt.datetime(2019, 5, 27),
        "2019-05-27T06:36:49": dt.datetime(2019, 5, 27, 6, 36, 49),
        "2019-02-30 00:00:00": None,
        "964-01-01": None,
        "27.05.2019": None,
        "2019-03-31 02:30:00": dt.datetime(2019, 3, 31, 2, 30),
    }
    for v, want in cases.items():
        assert _one(spark, timefmt.parse_timestamp, v) == want, v


def test_epoch_to_berlin_ignores_session_zone(spark):
    assert _one(spark, timefmt.epoch_to_local, "1558931809") == dt.datetime(2019, 5, 27, 6, 36, 49)
    assert _one(spark, timefmt.epoch_to_local, "1544542681") == dt.datetime(2018, 12, 11, 16, 38, 1)
    assert _one(spark, timefmt.epoch_to_local, "1546297200.0") == dt.datetime(2019, 1, 1, 0, 0)
    assert _one(spark, timefmt.epoch_to_local, "2019-01-01") is None


def test_monday_week(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 1),), (dt.datetime(2018, 12, 31),),
                                (dt.datetime(2019, 1, 7),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(timefmt.monday_week("t")).collect()]
    assert got == ["00", "53", "01"]


def test_month_name(spark):
    assert _one(spark, timefmt.month_name, "07") == "July"
    assert _one(spark, timefmt.month_name, "13") is None


def test_discount_parts(spark):
    rows = [('{"discountInMinor":80,"type":"local"}', "discountInMinor", 80.0, "local"),
            ('{"type":"sale", "discountInMinor" : 120}', "discountInMinor", 120.0, "sale"),
            ('{"discountInMinor":"abc","type":"local"}', "discountInMinor", None, "local"),
            ('{"discountInMinor":80,"type":"local"', None, None, None),
            ('{"discountInMinor":80,"extra":1,"type":"local"}', "discountInMinor", 80.0, "local"),
            ("", None, None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "d string")
    c, v, t = discount.discount_parts(F.col("d"))
    got = df.select(c, v.cast("double"), t).collect()
    for (_, *want), row in zip(rows, got):
        assert list(row) == want


def test_odd_values_give_nulls_instead_of_errors(spark):
    from dropwise.functions.discount import discount_parts
    from dropwise.functions.text import to_money

    rows = spark.createDataFrame([("{}", "999999999999999999"), ('{"type":"local"}', "5")], "discount string, amount string")
    category, value, kind = discount_parts("discount")
    got = rows.select(category, value, kind, to_money("amount")).collect()
    assert [tuple(r) for r in got] == [(None, None, None, None), (None, None, "local", 5)]
