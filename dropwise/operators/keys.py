"""Dense surrogate ids and global row order without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY k)`` makes Spark move every row into one task.
Here rows are range-partitioned on the order columns and sorted within each
partition; a row's position inside its partition comes from
``monotonically_increasing_id`` and the rows before its partition from a
table with one row per partition.  The partitioned data is checkpointed
first, because sampled range bounds may differ between two evaluations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.session import cut_lineage


def assign_dense_ids(df: DataFrame, order_cols: list, id_col: str = "id", offset=0) -> DataFrame:
    """Add ``id_col`` = offset + 1..n in the order of ``order_cols``.

    ``order_cols`` should be a total order (ties get an arbitrary but fixed
    order).  ``offset`` may be an int or a one-value Column expression.
    """
    ranged = (df.repartitionByRange(*order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    # One row per partition: bounded by the partition count, safe to broadcast.
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("_part", "_first", before.alias("_before"))
    base = offset if not isinstance(offset, int) else F.lit(offset)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (base + F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long"))
            .drop("_part", "_pos", "_first", "_before"))


def previous_in_order(df: DataFrame, order_cols: list, value_col: str, prev_col: str) -> DataFrame:
    """Add ``prev_col`` = ``value_col`` of the row before in one global order.

    Rows are numbered with :func:`assign_dense_ids` and joined with their
    predecessor on the number, so the work spreads over all tasks.
    """
    numbered = assign_dense_ids(df, order_cols, "_rowno")
    prev = numbered.select((F.col("_rowno") + 1).alias("_rowno"), F.col(value_col).alias(prev_col))
    return numbered.join(prev, "_rowno", "left").drop("_rowno")
