from dropwise.operators.quality import check_feed, possible_repeats
from dropwise.sources.feeds import FEEDS_BY_NAME


def test_only_loaded_rows_that_a_batch_repeats_are_checked_again(spark):
    spec = FEEDS_BY_NAME["logins"]
    columns = "timestamp string, site string, customernumber string"
    loaded = spark.createDataFrame([(f"t{i}", "a", "1") for i in range(100)] + [("t200", None, "1")], columns)
    batch = spark.createDataFrame([("d", "f", i, f"t{i}", "a", "1") for i in range(98, 103)],
                                  f"drop_folder string, file_name string, line_no long, {columns}")
    repeats = possible_repeats(loaded, batch, spec)
    assert sorted(r["timestamp"] for r in repeats.collect()) == ["t98", "t99"]
    got = {r["line_no"]: r["loaded"] for r in check_feed(batch, spec, repeats).collect()}
    assert got == {98: False, 99: False, 100: True, 101: True, 102: True}


def test_a_small_batch_leaves_the_loaded_rows_where_they_are(spark, tmp_path):
    spec = FEEDS_BY_NAME["logins"]
    columns = "timestamp string, site string, customernumber string"
    spark.createDataFrame([("t1", "a", "1"), ("t2", "a", "1")], columns).write.parquet(str(tmp_path / "loaded"))
    loaded = spark.read.parquet(str(tmp_path / "loaded"))
    batch = spark.createDataFrame([("t2", "a", "1"), ("t3", "a", "1")], columns)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeats = possible_repeats(loaded, batch, spec, batch.count())
        assert [r["timestamp"] for r in repeats.collect()] == ["t2"]
        plan = repeats._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
