"""Jobs of one session see files that changed between them."""

import shutil
from pathlib import Path

from helpers import data_dir

from dropwise import jobs


def test_jobs_read_replaced_tables(spark, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for path in Path(data_dir("sf0.001")).glob("*.parquet"):
        shutil.copyfile(path, folder / path.name)
    before = jobs.quality_metrics(spark, str(folder)).count()
    files = spark.read.parquet(str(folder / "drop_files.parquet")).orderBy("file_name").limit(20).toPandas()
    (folder / "drop_files.parquet").unlink()
    files.astype({"received_at": "datetime64[us]"}).to_parquet(folder / "drop_files.parquet")
    assert jobs.drop_manifest(spark, str(folder)).count() == 20
    assert jobs.quality_metrics(spark, str(folder)).count() < before


def test_deletes_store_the_tables_without_unknown_keys(spark, tmp_path):
    folder, out = data_dir("sf0.001"), str(tmp_path / "snapshot")
    jobs.delete_cascade(spark, folder, out)
    changes = spark.read.parquet(f"{folder}/master_changes.parquet").where("action = 'delete' and entity = 'customer'")
    customers = jobs.build_customer(spark, folder)
    gone = customers.join(changes, customers["id"] == changes["old_key"], "left_semi").select("id")
    left = spark.read.parquet(f"{out}/booking")
    assert left.join(gone, left["customer_id"] == gone["id"], "left_semi").count() == 0
    assert spark.read.parquet(f"{out}/customer").count() == customers.count() - gone.count()
