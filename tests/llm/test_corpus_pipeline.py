
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rankfit.llm import jobs
from rankfit.session import table

JOBS = [f for f in vars(jobs).values() if callable(f) and getattr(f, "__module__", "") == jobs.__name__ and not f.__name__.startswith("_")]
KEYS = {"near_embeddings": "embeddings", "chat_perspectives": "conversations", "page_texts": "pages", "page_archives": "pages", "benchmark_passages": None, "benchmark_sources": None}


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_jobs_return_a_row_for_every_odd_one(spark, odd, job):
    rows = job(spark, odd).count()
    source = KEYS.get(job.__name__, "documents")
    assert rows > 0
    if source and source != "conversations":
        assert rows == table(spark, odd, source).count()


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = table(spark, sf001, "documents").withColumn("fp", F.lit("own")).withColumn("score", F.lit(1))
    docs = docs.unionAll(docs.limit(3)).unionAll(docs.limit(1).withColumn("text", F.lit(None)).withColumn("lang", F.lit(None)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        assert kept.count() >= 0.7 * docs.count(), name
        assert stage(spark, docs.where(F.lit(False)), sf001).count() == 0


def test_whole_pipeline(spark, sf001):
    mix = corpus_pipeline.run(spark, sf001)
    docs = table(spark, sf001, "documents")
    assert mix.columns == [*docs.columns, "mix_copy"]
    assert mix.join(docs, "doc_id", "left_anti").count() == 0
    assert jobs.decontamination.find_passages(mix, table(spark, sf001, "benchmark")).count() == 0
