"""Exact row numbering that never puts a whole group into one task.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key to one task, so a
key holding a large share of the data becomes one huge task. ``row_number_within`` gives the same
numbers in three steps:

1. range-partition by (key, order) and number rows inside each (partition, key) piece; a hot key
   is spread over several range partitions, so its pieces are numbered in parallel; the result
   is checkpointed, since range bounds are sampled and must not change between uses;
2. count each piece (one row per piece, combined map-side);
3. offset each piece by the rows of the same key in earlier partitions (a window over at most
   as many pieces per key as there are partitions) and join the offsets back on (key, piece).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.sources.tables import checkpointed


def row_number_within(df: DataFrame, key: str, order: Sequence[Column], out: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``key`` in ``order``; ``order`` must be a total order within
    a key for the numbers to be deterministic."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = df.repartitionByRange(n, F.col(key).asc_nulls_last(), *order).withColumn("_piece", F.spark_partition_id())
    # Range bounds come from a sample, so two evaluations of ``pieces`` may disagree; the numbered
    # pieces are checkpointed once and both the counts and the final join read that copy.
    local = checkpointed(pieces.withColumn("_local", F.row_number().over(Window.partitionBy("_piece", key).orderBy(*order))))
    sizes = local.groupBy(key, "_piece").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(key).alias("_offset_key"),
        F.col("_piece").alias("_offset_piece"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
    )
    joined = local.join(
        offsets,
        F.col(key).eqNullSafe(F.col("_offset_key")) & (F.col("_piece") == F.col("_offset_piece")),
        "inner",
    )
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(out))
