"""The corpus pipeline from start to end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import jobs
from rillflow.llm import decontaminate, near_dedup, quality
from tests.llm.rows import empty


@pytest.fixture(scope="module")
def result(spark, sf001):
    return corpus_pipeline.run(spark, sf001)


def test_result_is_sharded_documents(spark, sf001, result):
    docs = jobs.table(spark, sf001, "documents")
    assert result.columns == [*docs.columns, "slot", "shard"]
    counts = [r["count"] for r in result.groupBy("shard").count().collect()]
    assert len(counts) == jobs.SHARDS and max(counts) - min(counts) <= 1
    assert result.select(docs.columns).distinct().exceptAll(docs).count() == 0


def test_each_stage_removed_what_it_should(spark, sf001, result):
    docs = jobs.table(spark, sf001, "documents")
    left = result.select(docs.columns).distinct()
    model = corpus_pipeline.jobs.quality_model(docs, jobs.table(spark, sf001, "labels"))
    scored = quality.score_quality(docs, model)
    assert scored.where(F.col("score") < jobs.GOOD).count() > 0
    assert quality.score_quality(left, model).where(F.col("score") < jobs.GOOD).count() == 0
    assert near_dedup.near_duplicates(left).where("not kept").count() == 0
    assert decontaminate.contamination(left, jobs.table(spark, sf001, "benchmark")).where("contaminated").count() == 0
    assert left.count() > 0.5 * docs.count()


def test_empty_documents_give_an_empty_result(spark, sf001, tmp_path):
    for name in ("labels", "benchmark"):
        jobs.table(spark, sf001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    empty(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
