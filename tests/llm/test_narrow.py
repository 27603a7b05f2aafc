from pyspark.sql import functions as F

from softcluster.llm.narrow import ROWS_PER_TASK, keep, tasks_for


def test_partitions_follow_the_rows(spark):
    assert [tasks_for(n) for n in (0, 1, ROWS_PER_TASK, ROWS_PER_TASK + 1)] == [1, 1, 1, 2]
    groups = spark.range(1_000).groupBy((F.col("id") % 97).alias("k")).count()
    table, rows = keep(groups)
    assert (rows, table.rdd.getNumPartitions()) == (97, 1)
    assert sorted(table.collect()) == sorted(groups.collect())
    table, rows = keep(groups.where("k < 0"), most_rows=10)
    assert rows == table.count() == 0
