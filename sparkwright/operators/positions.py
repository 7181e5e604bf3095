"""Row positions in a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the rows are
range-partitioned on the order, sorted inside each partition and numbered locally; the per-partition
row counts (one number per partition) give each partition's offset, joined back by partition id
through a broadcast of that one-row-per-partition table. The numbered rows are
checkpointed to the shared checkpoint folder first, so the counts and the numbering see the same
partitioning even if a stage is recomputed after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.workspace import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the lower 33 bits


def with_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    out: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row when sorted by ``order`` (ascending).

    The order should be unique; rows that tie get distinct but arbitrary positions.
    """
    return positions_and_count(df, order, out, num_partitions)[0]


def positions_and_count(
    df: DataFrame,
    order: Sequence[str | Column],
    out: str = "pos",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """``with_positions`` plus the row count, which the offsets give for free."""
    spark = df.sparkSession
    checkpoint_root(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = (
        df.repartitionByRange(max(1, num_partitions), *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS),
        )
        .checkpoint(eager=True)
    )
    counts = {r["_part"]: r["n"] for r in numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for part in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(part, 0)
    # One offset per partition: its size is the partition count, so broadcasting it is bounded.
    # An Arrow table becomes rows without Python workers, which a list would start and leave on every executor.
    table = spark.createDataFrame(
        pa.table({"_part": pa.array(range(len(offsets)), pa.int32()), "_offset": pa.array(offsets, pa.int64())})
    )
    positioned = numbered.join(F.broadcast(table), on="_part", how="inner")
    return positioned.withColumn(out, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset"), running
