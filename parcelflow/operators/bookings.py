"""Constrained append of live booking runs.

A run (one ``batch_id``) is appended to shipments and billing only if every row keeps the
NOT NULL, primary-key and foreign-key rules; one violating row rejects the whole run. Whether a
run collides with an *earlier accepted* run depends on the fate of earlier runs, so acceptance
is resolved in rounds: per shipment id, the earliest accepted run and the earliest still
undecided run are aggregated; a run is rejected as soon as an earlier accepted run holds one of
its ids, and accepted once no earlier undecided run shares an id with it. The earliest
undecided run is always decided, so the rounds end; each round is two small aggregations over
(run, id) pairs, checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.sources.tables import checkpointed

REQUIRED = ("shipment_id", "booking_timestamp", "promised_delivery_date", "invoice_date")


def _order() -> F.Column:
    return F.struct(F.col("run_ts"), F.col("batch_id"))


def static_violations(batches: DataFrame, shipments: DataFrame) -> DataFrame:
    """Rows with ``_static_bad``: a NULL required field, an id repeated inside the run, or an id
    that already exists in shipments."""
    existing = shipments.select("shipment_id").where(F.col("shipment_id").isNotNull()).distinct().withColumn("_exists", F.lit(True))
    in_run = (
        batches.where(F.col("shipment_id").isNotNull())
        .groupBy("batch_id", "shipment_id")
        .agg(F.count(F.lit(1)).alias("_in_run"))
    )
    nulls = F.lit(False)
    for c in REQUIRED:
        nulls = nulls | F.col(c).isNull()
    return (
        batches.join(in_run, ["batch_id", "shipment_id"], "left")
        .join(existing, "shipment_id", "left")
        .withColumn("_static_bad", nulls | (F.col("_in_run") > 1) | F.col("_exists").isNotNull())
        .drop("_in_run", "_exists")
    )


def resolve_runs(flagged: DataFrame) -> DataFrame:
    """Per run: ``batch_id``, ``run_ts``, ``accepted``, ``rows`` and the id-conflict rounds'
    outcome, applying runs in order of (run_ts, batch_id)."""
    runs = flagged.groupBy("batch_id").agg(
        F.min("run_ts").alias("run_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_static_bad")).alias("_static_rows"),
    )
    ids = flagged.where(F.col("shipment_id").isNotNull()).select("batch_id", "shipment_id").distinct()
    ids = checkpointed(ids.join(runs.select("batch_id", "run_ts"), "batch_id"))
    state = checkpointed(
        runs.withColumn("state", F.when(F.col("_static_rows") > 0, F.lit("rejected")).otherwise(F.lit("undecided")))
    )
    while not state.where(F.col("state") == "undecided").isEmpty():
        occ = ids.join(state.select("batch_id", "state"), "batch_id")
        per_id = occ.groupBy("shipment_id").agg(
            F.min(F.when(F.col("state") == "accepted", _order())).alias("_first_acc"),
            F.min(F.when(F.col("state") == "undecided", _order())).alias("_first_und"),
        )
        verdict = (
            ids.join(per_id, "shipment_id")
            .groupBy("batch_id")
            .agg(
                F.max(F.coalesce(F.col("_first_acc") < _order(), F.lit(False))).alias("_hit"),
                F.max(F.coalesce(F.col("_first_und") < _order(), F.lit(False))).alias("_blocked"),
            )
        )
        state = checkpointed(
            state.join(verdict, "batch_id", "left").select(
                "batch_id",
                "run_ts",
                "rows",
                "_static_rows",
                F.when(F.col("state") != "undecided", F.col("state"))
                .when(F.coalesce(F.col("_hit"), F.lit(False)), F.lit("rejected"))
                .when(~F.coalesce(F.col("_blocked"), F.lit(False)), F.lit("accepted"))
                .otherwise(F.lit("undecided"))
                .alias("state"),
            )
        )
    return state


def validate_booking_runs(batches: DataFrame, shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (per-run report, rows of accepted runs). Nothing is written here."""
    flagged = checkpointed(static_violations(batches, shipments))
    state = resolve_runs(flagged)
    accepted_ids = (
        flagged.where(F.col("shipment_id").isNotNull())
        .select("batch_id", "shipment_id", "run_ts")
        .join(state.where(F.col("state") == "accepted").select("batch_id"), "batch_id", "left_semi")
        .groupBy("shipment_id")
        .agg(F.min(_order()).alias("_first_acc"))
    )
    rows = flagged.join(accepted_ids, "shipment_id", "left").withColumn(
        "_bad", F.col("_static_bad") | F.coalesce(F.col("_first_acc") < _order(), F.lit(False))
    )
    report = (
        rows.groupBy("batch_id")
        .agg(F.count_if(F.col("_bad")).alias("_bad_rows"))
        .join(state, "batch_id")
        .select(
            "batch_id",
            (F.col("state") == "accepted").alias("accepted"),
            "rows",
            F.when(F.col("state") == "accepted", F.lit(0)).otherwise(F.col("_bad_rows")).cast("long").alias("violating_rows"),
        )
    )
    accepted = batches.join(state.where(F.col("state") == "accepted").select("batch_id"), "batch_id", "left_semi")
    return report, accepted
