"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near duplicates stays, documents with benchmark
passages go, personal data is replaced by its kind, and the texts are encoded. Each stage works on
what the one before it kept, which is written as Parquet in between. Apart from the last stage,
which adds ``token_ids``, all return the columns of the documents.

Empty tables pass through, NULL and empty texts are kept, and columns that a stage doesn't know stay
as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.bpe import encoded
from parcelflow.llm.decontamination import without_contaminated
from parcelflow.llm.near_duplicates import without_near_duplicates
from parcelflow.llm.personal_data import redact_personal_data
from parcelflow.llm.queries import tokenizer_file
from parcelflow.llm.stored import stored
from parcelflow.llm.toxicity import THRESHOLD, learn_toxicity, with_toxicity
from parcelflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the model learnt from ``labels`` doesn't find toxic."""
    field = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    # The row is kept in one column, so that columns of the same names as the scores survive.
    scored = with_toxicity(docs.select(F.struct("*").alias("_row"), F.col("text").alias("_text")), field, "_text")
    return scored.where(F.col("toxicity") < THRESHOLD).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages of ``benchmark``."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    return redact_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their byte-pair tokens."""
    return encoded(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("byte_pairs", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
