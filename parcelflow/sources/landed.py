"""Landed stream objects: JSON records written back to back with no delimiter.

The JSON-lines reader keeps only the first object of such a line. Here the payload is cut into braces and
what lies between them, complete strings included, and a running depth tells where each record ends. So
records may nest to any depth, and braces inside strings end none. ``from_json`` then parses each
record with the declared schema. Everything runs as built-in SQL functions, on batch and streaming
DataFrames alike.

An object that broke off in transfer still gives its complete records; ``damaged_objects`` sets the
rest aside, so that one bad object never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.schemas import SCAN_EVENTS_RAW

# A brace, the text up to the next one, or a string that never ends. Possessive quantifiers keep the
# matcher from backtracking on long payloads.
_PIECE = r'[{}]|(?:[^{}"]++|"(?:[^"\\]++|\\(?s:.))*+")++|"(?s:.*+)'


def record_ends(payload: Column) -> Column:
    """Where each complete record ends, in characters. The first record starts the payload, and only white
    space may stand between records."""

    def step(state: Column, piece: Column) -> Column:
        opens, closes = piece == "{", piece == "}"
        at = state["at"] + F.char_length(piece)
        broken = state["broken"] | ((state["depth"] == 0) & ~opens & piece.rlike(r"\S"))
        return F.struct(
            (state["depth"] + opens.cast("int") - closes.cast("int")).alias("depth"), at.alias("at"), broken.alias("broken"),
            F.when(closes & (state["depth"] == 1) & ~broken, F.concat(state["ends"], F.array(at))).otherwise(state["ends"]).alias("ends"),
        )

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("at"), F.lit(False).alias("broken"), F.array().cast("array<int>").alias("ends"))
    return F.aggregate(F.regexp_extract_all(payload, F.lit(_PIECE), F.lit(0)), start, step, lambda state: state["ends"])


def split_records(payload: Column) -> Column:
    """Array of the complete top-level JSON objects in a payload, in order."""

    def cut(ends: Column) -> Column:
        start = lambda k: F.when(k == 0, 0).otherwise(F.get(ends, k - 1))
        return F.transform(ends, lambda end, k: F.substr(payload, start(k) + 1, end - start(k)))

    # In an array of one, the ends are found once and not again for each record.
    return F.get(F.transform(F.array(record_ends(payload)), cut), F.lit(0))


def damaged_objects(objects: DataFrame) -> DataFrame:
    """The objects with anything but complete records: how many of these they have, and the ``rest``
    after the last one, unchanged."""
    ended = objects.where(F.col("payload").isNotNull()).withColumn("_ends", record_ends(F.col("payload")))
    rest = F.substr("payload", F.coalesce(F.try_element_at("_ends", F.lit(-1)), F.lit(0)) + 1, F.char_length("payload"))
    return ended.select("object_key", "arrival_ts", F.size("_ends").alias("complete_records"), rest.alias("rest")).where(F.col("rest").rlike(r"\S"))


def parse_landed_objects(objects: DataFrame) -> DataFrame:
    """One row per record occurrence: object key, arrival time, 1-based position and the eight
    event fields (text, ``attempt_number`` as int); absent fields are NULL."""
    records = objects.select(
        "object_key",
        "arrival_ts",
        F.posexplode(split_records(F.col("payload"))).alias("_pos", "_json"),
    )
    return records.select(
        "object_key",
        "arrival_ts",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.from_json("_json", SCAN_EVENTS_RAW).alias("_r"),
    ).select("object_key", "arrival_ts", "position", *[F.col(f"_r.{f.name}").alias(f.name) for f in SCAN_EVENTS_RAW])
