"""Test how blocks of synthetic training data are partitioned across the tasks of a tree level."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from againcast.model import levels


@pytest.mark.parametrize(("rows_per_task", "tasks"), [(10_000, 3), (1500, 6)])
def test_rows_are_balanced_across_partitions(spark, monkeypatch, rows_per_task, tasks):
    monkeypatch.setattr(levels, "ROWS_PER_TASK", rows_per_task)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    df = session.range(6000).selectExpr(
        "xxhash64(id) AS _key", "id % 2 AS label", "double(id) AS spend"
    )
    blocks_df = levels._stage_balanced_blocks(
        levels._build_binned_blocks(df, [np.array([9.5])], 12, 1, 0), 12, 6000
    )
    sizes_df = blocks_df.groupBy(F.spark_partition_id()).agg(
        F.expr("sum(length(cells) / width) AS size")
    )
    sizes = [row.size for row in sizes_df.collect()]
    assert sum(sizes) == 6000 and sizes == pytest.approx(
        [6000 / tasks] * tasks, rel=0.1
    )
