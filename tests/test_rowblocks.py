"""How packed training rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from harborcast.operators import rowblocks


def test_blocks_are_dealt_evenly_to_tasks(spark, monkeypatch):
    """Every pass waits for its fullest task, so none may hold most of the blocks."""
    monkeypatch.setattr(rowblocks, "BLOCK_BYTES", 400)
    monkeypatch.setattr(rowblocks, "TASK_BLOCKS", 4)
    train = spark.range(1000).selectExpr("cast(id as string) as join_key", "2020 as year", "id % 2 as label", "1.0 as weight", "array(cast(id as double)) as features")
    with rowblocks.RowBlocks(train) as blocks:
        held = [r["count"] for r in blocks.table.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(held) == blocks.count == 20
        assert len(held) >= 5 and max(held) <= 4
        assert blocks.combine(lambda rows: rows.x.sum(keepdims=True).ravel())[0] == 499500
