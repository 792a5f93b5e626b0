"""Identity groups and customer key changes on made-up rows."""

import datetime as dt

from dropwise.operators import identity


def _customers(spark, rows):
    return spark.createDataFrame(rows, "id string, email string, dateofbirth timestamp_ntz, "
                                       "familyname string, givennames string")


def test_identity_groups_follow_chains(spark):
    dob = dt.datetime(1990, 1, 1)
    rows = [("30", "a@x.de", None, "Muster", "Max"),
            ("10", " A@X.DE", dob, "Roth", "Eva"),
            ("20", "b@x.de", dob, " roth", "eva "),
            ("40", "c@x.de", dob, "Roth", None),
            ("50", None, None, None, None)]
    got = sorted(tuple(r) for r in identity.customer_identity_groups(_customers(spark, rows)).collect())
    assert got == [("10", "10", 3), ("20", "10", 3), ("30", "10", 3)]


def _changes(spark, rows):
    return spark.createDataFrame(
        [(i, e, o, n, None, a, dt.datetime(2019, 1, 1) + dt.timedelta(days=i)) for i, (e, o, n, a) in enumerate(rows)],
        "change_id long, entity string, old_key string, new_key string, product_type string, "
        "action string, changed_at timestamp_ntz")


def _map(df):
    return {r["value"]: (r["final"], r["deleted"]) for r in df.collect()}
