"""Rows of one source file stay together when tables are written, however many tasks write."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerspark.sources.layout import together


def test_each_folder_gets_one_file_when_the_rows_exceed_the_size_of_a_task(spark, tmp_path):
    """A small target size stands in for a large table."""
    sizes = {"spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000", "spark.sql.shuffle.partitions": "2"}
    before = {name: spark.conf.get(name) for name in sizes}
    rows = spark.range(0, 40_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), (F.col("id") % 400).alias("name"))
    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        together(rows, "name").write.partitionBy("name").parquet(str(tmp_path / "table"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert spark.read.parquet(str(tmp_path / "table")).count() == 40_000
    assert len(list((tmp_path / "table").rglob("*.parquet"))) == 400
