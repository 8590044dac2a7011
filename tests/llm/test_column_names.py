"""Columns of a table survive an operator whatever they are called."""

from pyspark.sql import functions as F

from parcelflow.llm import near_duplicates, secrets


def _docs(spark, names):
    texts = [(1, "one two three four five six", "a"), (2, "one two three four five six", "b"), (3, None, None), (3, "", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    return docs.select("*", *(F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names))


def test_near_duplicates_keep_all_columns(spark):
    names = ["_rows", "_row", "_stays", "_key", "_text", "fp", "key", "component_id", "n_shingles"]
    docs = _docs(spark, names)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "", r._rows, r.component_id) for r in kept.collect()) == [
        (1, "one two three four five six", "_rows1", "component_id1"), (3, "", "_rows3", "component_id3"), (3, "", "_rows3", "component_id3")
    ]


def test_secrets_keep_all_columns(spark):
    # a made-up password
    docs = _docs(spark, ["_found", "_row", "_owner", "_repository", "_list", "_holders", "hash"]).withColumn("text", F.when(F.col("doc_id") == 2, "password=made-up-1").otherwise(F.col("text")))
    rows = secrets.find_secrets(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r._found, r.hash, len(r.secrets)) for r in rows] == [(1, "_found1", "hash1", 0), (2, "_found2", "hash2", 1), (3, "_found3", "hash3", 0), (3, "_found3", "hash3", 0)]
