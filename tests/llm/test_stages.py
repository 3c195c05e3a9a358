"""Test checkpointing and resuming pipeline stages, using simulated failures."""

import logging

import pytest
from pyspark.sql.functions import assert_true, col

from daybook.llm.stages import run_stages
from tests.comparing import collect_sorted_rows

DOCUMENTS = [(doc_id, "some text") for doc_id in range(10)]


def make_filter_stage(condition):
    return lambda spark, docs, corpus_dir: docs.filter(condition)


def never_run(spark, docs, corpus_dir):
    pytest.fail("a finished stage ran again")


def test_failed_run_resumes_after_last_completed_stage(
    spark, write_corpus, tmp_path, caplog
):
    corpus_dir = write_corpus(documents=DOCUMENTS)
    work_dir = str(tmp_path / "work")
    failing_stage = make_filter_stage(
        assert_true(col("doc_id") < 8, "the machine went down").isNull()
    )
    with pytest.raises(Exception, match="the machine went down"):
        run_stages(
            spark,
            [("even", make_filter_stage("doc_id % 2 = 0")), ("late", failing_stage)],
            corpus_dir,
            work_dir,
        )

    with caplog.at_level(logging.INFO, "daybook"):
        result_df = run_stages(
            spark,
            [("even", never_run), ("late", make_filter_stage("doc_id > 4"))],
            corpus_dir,
            work_dir,
        )

    assert collect_sorted_rows(result_df, "doc_id") == [(6,), (8,)]
    assert caplog.messages[-2:] == ["even kept 5 rows", "late kept 2 rows"]


def test_rejects_checkpoints_from_different_stages_or_input(
    spark, write_corpus, tmp_path
):
    corpus_dir = write_corpus(documents=DOCUMENTS)
    work_dir = str(tmp_path / "work")
    assert run_stages(
        spark,
        [("all", make_filter_stage("true")), ("none", make_filter_stage("false"))],
        corpus_dir,
        work_dir,
    ).isEmpty()

    with pytest.raises(ValueError, match="2-none"):
        run_stages(
            spark,
            [("other", make_filter_stage("true")), ("none", never_run)],
            corpus_dir,
            work_dir,
        )
    with pytest.raises(ValueError, match="1-all"):
        run_stages(
            spark,
            [("all", never_run)],
            write_corpus(documents=DOCUMENTS, labels=[(1, 1)]),
            work_dir,
        )
