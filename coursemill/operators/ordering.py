"""Dense positions within groups that may be very large.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts each group in
one task, so a course holding a tenth of all rows is numbered by one task.
``number_within`` gives the same numbers while spreading every group over many
tasks: rows are range-partitioned on the group and order columns, each task
numbers its own slice of a group, and the count of rows each earlier slice
holds (one row per group and slice) becomes the slice's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.session import materialize


def number_within(df: DataFrame, group_cols: list[str], order: list[Column], name: str,
                  slices: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group, in ``order``.

    ``order`` must break ties (end it with a unique column), as for ``row_number``.
    The slice assignment is written to the checkpoint folder before use, so a
    recomputed task can never see a different split.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(c) for c in group_cols]
    sliced = materialize(df.repartitionByRange(n, *groups, *order)
                         .withColumn("_slice", F.spark_partition_id()))
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group_cols, "_slice").orderBy(*order)) - 1)
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(*group_cols, "_slice").agg(F.count(F.lit(1)).alias("_n"))
               .select(*group_cols, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (local.join(offsets, [*group_cols, "_slice"])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_slice", "_local", "_offset"))
