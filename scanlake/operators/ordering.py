"""Numbering rows in a global order without moving them into one partition.

``with_position`` range-sorts the rows, tags each with its partition and its
index inside the partition, and checkpoints that (so the counting pass and
the numbering pass see exactly the same partitions, and lineage is cut). It
then counts each partition (one small row per partition reaches the driver)
and adds the partition's offset to each row's index.

``top_k`` is for short results: Spark plans ``orderBy(...).limit(k)`` as a
top-k per partition, and only the k survivors are numbered.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.session import work_root

_PID = "__scanlake_pid"
_MID = "__scanlake_mid"


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """All rows of ``df`` with ``name`` = 1..N in the order of ``order``.

    ``order`` should make the order total up to identical rows (append every
    column as a final tie-break when there is no key) so that the numbering
    is reproducible.
    """
    work_root(df.sparkSession)  # makes sure a shared checkpoint folder is set
    tagged = (
        df.orderBy(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    counts = tagged.groupBy(_PID).count().collect()
    sizes = dict((r[_PID], r["count"]) for r in counts)
    # Rows before each partition, looked up by its number; partitions may be empty.
    offsets = [0, *accumulate(sizes.get(p, 0) for p in range(max(sizes, default=0)))]
    offset = F.get(F.lit(offsets).cast("array<bigint>"), F.col(_PID))
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return tagged.withColumn(name, (offset + index + 1).cast("bigint")).drop(_PID, _MID)


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k (a top-k report)."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
