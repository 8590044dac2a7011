"""Access to the source tables of one data set: a folder holding ``<name>.parquet`` per table."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parcelflow.schemas import BILLING, SCAN_EVENTS_RAW, SHIPMENTS_RAW


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table; Parquet gives column pruning and filter pushdown for free."""
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Sources:
    """The three raw inputs of the batch pipeline, read lazily."""

    shipments: DataFrame
    billing: DataFrame
    scan_events: DataFrame


def load_sources(spark: SparkSession, base_dir: str) -> Sources:
    """The three raw sources, read with their declared schemas (raw text kept as text)."""
    return Sources(
        shipments=spark.read.schema(SHIPMENTS_RAW).parquet(table_path(base_dir, "shipments")),
        billing=spark.read.schema(BILLING).parquet(table_path(base_dir, "billing")),
        scan_events=spark.read.schema(SCAN_EVENTS_RAW).parquet(table_path(base_dir, "scan_events")),
    )


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder for this application's intermediate and output files.

    It is the checkpoint folder the cluster names (``spark.checkpoint.dir``), read from the
    session. Only a local session without one gets a private folder, as in tests.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared work root, unique to this call."""
    path = f"{shared_work_root(spark)}/parcelflow/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(os.path.dirname(path[len("file:"):]), exist_ok=True)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage.

    Reliable checkpoints survive the loss of the executors that computed them.
    """
    shared_work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and return what it holds.

    This cuts the lineage as a checkpoint does, but takes less space, and later plans know the size.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
