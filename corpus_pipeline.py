"""From raw documents to a training corpus, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, with their
columns unchanged; the last one returns the mix to train on.  `run` writes the result of each
stage to the session's shared work folder and reads it again, so that a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankfit.llm import decontamination, language_id, simhash_dedup, source_mixing, toxicity
from rankfit.session import table, work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.5, learned from the labelled ones; NULL and empty texts stay."""
    grammar = toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity("text", grammar) < 0.5)


def drop_without_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has a language; those without a letter, NULL included, go.

    Where no document names its language there is nothing to learn, and all stay.
    """
    model = language_id.fit_language_model(docs)
    if not model.families:
        return docs
    return docs.where(language_id.language("text", model)["lang"] != language_id.UNKNOWN)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits at most."""
    return simhash_dedup.drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix: documents as often as their source's weight asks for, numbered by ``mix_copy``."""
    return source_mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        done, path = stage(spark, docs, tables_dir), work_path(spark, f"corpus-{name}")
        done.write.parquet(path)
        docs = spark.read.schema(done.schema).parquet(path)
    return docs
