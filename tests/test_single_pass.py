"""Steps that read their input several times compute it once."""

import datetime as dt

import pytest

from dropwise.operators import models, reports
from dropwise.operators.quality import TASK_ROWS, check_partitions


@pytest.fixture
def counted(spark):
    """Wraps a frame so that ``seen.value`` counts the rows computed."""
    seen = spark.sparkContext.accumulator(0)

    def wrap(df):
        def count(batches):
            for pdf in batches:
                seen.add(len(pdf))
                yield pdf
        return df.mapInPandas(count, df.schema)
    return wrap, seen


def test_churn_features_are_computed_once(spark, counted):
    wrap, seen = counted
    rows = [(f"c{i}", 2019 * 4 + q, *[float((i * k + q) % 7) for k in range(1, 10)], 2019 * 4 + q + 1 if i % 2 else None)
            for i in range(40) for q in (0, 1, 2)]
    names = ", ".join(f"{c} double" for c in models.CHURN_FEATURES)
    features = wrap(spark.createDataFrame(rows, f"customer_id string, qi int, {names}, next_qi int"))
    assert models.churn_risk_model(features).count() == 40
    assert seen.value == len(rows)


def test_features_read_purchases_and_logins_once(spark, counted):
    wrap, seen = counted
    may = dt.datetime(2019, 5, 1)
    lines = spark.createDataFrame([("c", "o1", may, 30.0, "lottery_game"), ("c", "o1", may, 10.0, "instant_game")],
                                  "customer_id string, order_id string, booking_datetime timestamp_ntz, "
                                  "total_price double, type string")
    days = spark.createDataFrame([("c", may.date(), 3), ("c", None, 5)], "customer_id string, login_date date, n long")
    registered = spark.createDataFrame([("c", may)], "customer_id string, dateofregistration timestamp_ntz")
    got = models.customer_quarters(wrap(lines), wrap(days), registered).collect()
    assert [(r["bookings"], r["orders"], r["spend"], r["lottery_share"], r["logins"]) for r in got] == [(2, 1, 40.0, 0.75, 3)]
    assert seen.value == 4


def test_segments_compute_customers_once(spark, counted):
    wrap, seen = counted
    rows = [(f"c{i}", f"o{i}", dt.datetime(2019, 1 + i % 12, 1), float(i), "lottery_game") for i in range(60)]
    lines = wrap(spark.createDataFrame(rows, "customer_id string, order_id string, booking_datetime timestamp_ntz, "
                                             "total_price double, type string"))
    assert models.customer_segments(lines).count() == 60
    assert seen.value == len(rows)


def test_report_grid_computes_its_report_once(spark, counted):
    wrap, seen = counted
    report = wrap(spark.createDataFrame([("a", "Q1", 1), ("b", "Q2", 2)], "member string, period string, value int"))
    grid = reports.zero_filled_grid(report, "member", "period", "value")
    assert sorted(map(tuple, grid.collect())) == [("a", "Q1", 1), ("a", "Q2", 0), ("b", "Q1", 0), ("b", "Q2", 2)]
    assert seen.value == 2


def test_tasks_of_a_check_do_not_grow_with_the_feed():
    assert check_partitions(0, 200) == 2
    assert check_partitions(100_000, 200) == 4
    for n_rows in (10**6, 10**8, 10**9):
        assert n_rows / check_partitions(n_rows, 200) <= TASK_ROWS


def test_a_task_of_a_larger_feed_sorts_hardly_more_rows():
    small, large = (n_rows / check_partitions(n_rows, 24) for n_rows in (1_000_000, 10_000_000))
    assert large < 1.5 * small
