"""The size check before a broadcast."""

from switchyard.operators.joins import is_small


def test_a_table_that_grows_is_counted_again(spark, tmp_path):
    path = str(tmp_path / "lookup")
    spark.range(10).write.parquet(path)
    assert is_small(spark.read.parquet(path), 100)
    spark.range(5000).write.mode("append").parquet(path)
    assert not is_small(spark.read.parquet(path), 100)
