"""Turn raw documents into a training mixture, one written stage after another.

Each stage takes the documents that the one before it kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersnap.llm import decontamination, jaccard, language, mixing, pseudonyms
from countersnap.llm.common import table, written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays unclear."""
    return language.keep_identified(docs, language.train(docs, language.vocabulary_path()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return jaccard.drop_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def hide_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal numbers, dates, addresses and secrets by pseudonyms."""
    hidden = pseudonyms.pseudonymize(docs, key="corpus")
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight: a row each time a document is taken, with its slot in the
    mixture and the number of its words that count."""
    mixed = mixing.mix(docs, mixing.cyclic_weights(docs), cut=False).where("words > 0")
    kept = [c for c in docs.columns if c.lower() not in mixing.ADDED]
    return mixed.select(*kept, "slot", "words")


STAGES = [
    ("language identification", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("private values", hide_private_values),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
