"""Where jobs keep their folders: under the shared checkpoint folder the session names."""

from changeflow.session import checkpoint_root, table_path, work_dir


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == named.rstrip("/")
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second and first.startswith(f"{root}/changeflow/job/")
    assert work_dir(spark, "job", fresh=False) == f"{root}/changeflow/job"
    assert spark.sparkContext.getCheckpointDir() is not None


def test_table_paths():
    assert table_path("/data/tables/", "topic_records") == "/data/tables/topic_records.parquet"
