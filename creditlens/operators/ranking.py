"""Exact position of each row within its group, without gathering a group into one task.

A window ``row_number() over (partition by group order by ...)`` sends every
row of a group to one task, so one hot group (say a third of all rows) would
stall the job. Instead the rows are range-partitioned on (group, order), which
cuts a hot group into several partitions; each row is numbered within its
(partition, group) piece, and the counts of the earlier pieces of the same
group are added as an offset. Only the small table of piece counts is ever
ordered per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import cut_lineage


def rank_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str], name: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row within its group in ``order_cols`` order.

    ``order_cols`` must make the order total within a group (ties would be
    numbered arbitrarily, as with ``row_number``).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # the piece a row lands in must not change between the two uses below
    keyed = cut_lineage(df.repartitionByRange(n, *group_cols, *order_cols)
                        .withColumn("_piece", F.spark_partition_id()))
    local = keyed.withColumn("_local", F.row_number().over(
        Window.partitionBy("_piece", *group_cols).orderBy(*order_cols)))
    pieces = keyed.groupBy(*group_cols, "_piece").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(*group_cols, "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, [*group_cols, "_piece"], "inner")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_piece", "_local", "_off"))
