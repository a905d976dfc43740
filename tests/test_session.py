"""Session helpers."""

from __future__ import annotations

from retail_spark import session


def test_materialize_reads_back_what_it_wrote(spark):
    df = spark.range(5).selectExpr("id", "cast(null as string) as note")
    written = session.materialize(df)
    assert written.dtypes == df.dtypes
    assert sorted(written.collect()) == sorted(df.collect())
    assert all("intermediate" in f for f in written.inputFiles())


def test_a_read_is_cut_into_small_tasks(spark, scratch_dir):
    """Each of forty small files counts as 4 MB, so they need at least five reads of 32 MB."""
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        session.configure(spark)
        spark.range(4000).repartition(40).write.parquet(f"{scratch_dir}/rows")
        assert spark.read.parquet(f"{scratch_dir}/rows").rdd.getNumPartitions() >= 5
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        if before is not None:
            spark.conf.set("spark.sql.files.minPartitionNum", before)
