"""Published tables: replaced, extended and patched, while old readers keep their version."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from parcelflow.plans.outputs import content, written, written_csv
from parcelflow.sources import published as P


def _name():
    return f"test-{uuid.uuid4().hex[:8]}"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_second_write_replaces_the_first_and_old_readers_finish(spark):
    name = _name()
    old = written(spark.createDataFrame([(1, "a"), (2, None)], "k int, v string"), name)
    new = written(spark.createDataFrame([(3, "c")], "k int, v string"), name)
    assert _rows(old) == [(1, "a"), (2, None)]
    assert _rows(new) == _rows(P.published(spark, name)) == [(3, "c")]


def test_appended_and_patched_parts(spark):
    name, view = _name(), f"view_{uuid.uuid4().hex[:8]}"
    P.publish(spark.createDataFrame([("x", 1), ("y", 2)], "p string, v int"), name, F.col("p"))
    P.append(spark.createDataFrame([("z", 3)], "p string, v int"), name)
    P.register(spark, name, view)
    assert _rows(spark.table(view)) == [("x", 1), ("y", 2), ("z", 3)]
    P.patch(spark.createDataFrame([("y", 20)], "p string, v int"), name, F.col("p"), ["y"])
    P.register(spark, name, view)
    assert _rows(spark.table(view)) == [("x", 1), ("y", 20), ("z", 3)]
    P.publish(spark.createDataFrame([], "p string, v int"), name, F.col("p"))
    assert _rows(P.published(spark, name)) == []


def test_csv_exports_keep_odd_text(spark):
    rows = [(None,), ("",), (" a, \"b\" ",), ("one\ntwo\r\nthree\rfour",), ("é{}\\",), ("\\N",)]
    source = spark.createDataFrame(rows, "v string").withColumn("n", F.lit(1))
    back = written_csv(source, _name())
    assert sorted(map(str, back.collect())) == sorted(map(str, source.collect()))
    assert content(back).first() == content(source).first() != content(source.limit(5)).first()


def test_unknown_table(spark):
    with pytest.raises(LookupError):
        P.published(spark, _name())
