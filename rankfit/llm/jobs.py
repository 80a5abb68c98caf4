"""The training-data jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfit.llm import (
    chat_rotation,
    decontamination,
    embedding_dedup,
    html_extraction,
    language_id,
    lexical_search,
    license_scan,
    quality,
    simhash_dedup,
    source_mixing,
    toxicity,
    web_archive,
)
from rankfit.session import table, work_path


def _remainder(count: int):
    """A fixed part of the documents: CRC-32 of the id as text, modulo ``count``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(count))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    found = language_id.identify_languages(docs, docs.where(_remainder(3) != 1))
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to select."""
    return quality.grade_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, by SimHash of their 3-word shingles."""
    return simhash_dedup.simhash_components(table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a benchmark item inside a document."""
    return decontamination.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = toxicity.score_toxicity(docs, docs, labels.where(_remainder(5) != 0))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences every document names, and where the three most common names stand."""
    found = license_scan.scan_licenses(table(spark, tables_dir, "documents"))
    words = F.transform(F.filter("findings", lambda f: f["base"]), lambda f: f["word"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(words).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        "base_labels",
        "labels",
        "score",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2, 1 in turn."""
    mixed = source_mixing.mix_sources(table(spark, tables_dir, "documents"), (5, 2, 1), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a training text, once for each of its participants."""
    return chat_rotation.rotate_perspectives(table(spark, tables_dir, "conversations"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings that are near copies of others, by a cosine of 0.95 or more."""
    return embedding_dedup.link_embeddings(table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page written to WARC archives and read back: its size, digest and the page it revisits."""
    pages, path = table(spark, tables_dir, "pages"), work_path(spark, "archives")
    uri = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")))
    web_archive.write_archives(pages.select(uri.alias("record_id"), F.col("page_id").alias("order"), "url", "html"), path)
    found = web_archive.read_archives(spark, path, payloads=False)

    def page(record: str):
        return F.expr(f"try_cast(substring({record}, 10) AS BIGINT)")

    return found.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to see where it may come from."""
    return lexical_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
