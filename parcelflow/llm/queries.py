"""Jobs over the ``documents`` table: each applies one operator to all of it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelflow.llm.bpe import read_tokenizer, round_trip_report
from parcelflow.llm.decontamination import contamination_report
from parcelflow.llm.language_id import language_report
from parcelflow.llm.near_duplicates import near_duplicates
from parcelflow.llm.personal_data import personal_data_report
from parcelflow.llm.quality_classifier import classifier_report
from parcelflow.llm.quality_rules import quality_report
from parcelflow.llm.repeats import repeats_report
from parcelflow.llm.secrets import secrets_report
from parcelflow.llm.token_store import shard_report, write_shards
from parcelflow.llm.toxicity import toxicity_report
from parcelflow.llm.whitening import whitening_report
from parcelflow.sources.tables import read_table


def tokenizer_file() -> str:
    """The content of the tokenizer in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card, phone and account numbers per document."""
    return personal_data_report(read_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens and keys per document, and whether they look live or copied."""
    return secrets_report(read_table(spark, data_dir, "documents"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing at least 80% of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie inside ten-word windows of the benchmark."""
    return contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents to keep by rules whose cutoffs spare good documents, as labels prove."""
    return quality_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, and which documents the model was not trained on."""
    return language_report(read_table(spark, data_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    return round_trip_report(read_table(spark, data_dir, "documents"), tokenizer_file())


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' tokens as wavelet matrices and return what the files hold."""
    return shard_report(write_shards(read_table(spark, data_dir, "documents"), tokenizer_file()))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, and which labels the model was not trained on."""
    return toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document by a scorer trained without labels."""
    return classifier_report(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that an earlier place holds."""
    return repeats_report(read_table(spark, data_dir, "documents"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings turned into uncorrelated components of equal variance."""
    return whitening_report(read_table(spark, data_dir, "embeddings"))
