"""Test each query on typical, edge-case and empty corpora against SQL or reference implementations."""

import os
import zlib

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from daybook.llm import __main__ as command_line
from daybook.llm import queries
from daybook.llm.corpus import SCHEMAS, read_table, repartition_small_input
from daybook.llm.vocabulary import DEFAULT_MODEL
from tests.brute_force import records
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.test_repetition import compute_reference_metrics
from tests.llm.test_simhash import expected_groups
from tests.test_lost_executors import simulate_executor_loss

SQL_BY_QUERY = {
    queries.benchmark_leaks: queries.BENCHMARK_LEAKS_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
}


def load_document_texts(corpus_dir):
    return sorted(
        (row["doc_id"], row["text"] or "") for row in records(corpus_dir, "documents")
    )


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        actual = query(spark, corpus_dir)
        expected = connection.sql(SQL_BY_QUERY[query])
        assert actual.columns == expected.columns
        assert_same_rows(collect_sorted_rows(actual), expected.fetchall())


def test_near_duplicates_match_pairwise_comparison(spark, corpus_dir):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in expected_groups(
            load_document_texts(corpus_dir)
        )
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, corpus_dir)) == expected


def test_token_counts_and_pieces_match_sentencepiece(spark, corpus_dir):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in load_document_texts(corpus_dir)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, corpus_dir)) == [
        (*row, row[-1] > 4096) for row in counts
    ]

    pieces = collect_sorted_rows(
        queries.sampled_pieces(spark, corpus_dir).filter("lossless"),
        "doc_id",
        "piece_ids",
    )
    assert [
        (doc_id, tokenizer.decode(ids)) for doc_id, ids in pieces
    ] == load_document_texts(corpus_dir)


def test_repetition_verdicts_match_reference_implementation(spark, corpus_dir):
    actual = queries.repetition_verdicts(spark, corpus_dir)
    expected = [
        (doc_id, *map(compute_reference_metrics(text).get, actual.columns[1:]))
        for doc_id, text in load_document_texts(corpus_dir)
    ]
    assert collect_sorted_rows(actual) == expected


def test_every_document_is_in_one_shard(spark, corpus_dir):
    actual = collect_sorted_rows(
        queries.document_shards(spark, corpus_dir), "doc_id", "n_bytes"
    )
    assert actual == [
        (doc_id, len(text.encode())) for doc_id, text in load_document_texts(corpus_dir)
    ]


@pytest.mark.parametrize(
    ("query", "folds", "held"),
    [(queries.quality_scores, 4, 2), (queries.document_languages, 3, 1)],
)
def test_every_document_is_scored_and_flagged_if_held_out(
    spark, corpus_dir, query, folds, held
):
    actual = collect_sorted_rows(
        query(spark, corpus_dir).filter("score BETWEEN 0 AND 1"), "doc_id", "held_out"
    )
    assert actual == [
        (doc_id, assign_fold(doc_id, folds) == held)
        for doc_id, _ in load_document_texts(corpus_dir)
    ]


def test_held_out_documents_are_classified_accurately(spark, large_dir):
    quality_df = queries.quality_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        collect_sorted_rows(
            quality_df.filter("held_out").groupBy("quality").avg("predicted")
        )
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05

    language_df = queries.document_languages(spark, large_dir).join(
        read_table(spark, large_dir, "documents"), "doc_id"
    )
    assert (
        language_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.99
    )


def test_held_out_labels_have_no_effect(spark, small_dir, write_corpus):
    docs = [
        (row["doc_id"], row["text"], row["lang"])
        for row in records(small_dir, "documents")
    ]
    labels = [(row["doc_id"], row["quality"]) for row in records(small_dir, "labels")]
    relabelled_dir = write_corpus(
        documents=[
            (doc_id, text, "xx" if assign_fold(doc_id, 3) == 1 else lang)
            for doc_id, text, lang in docs
        ],
        labels=[
            (doc_id, 1 - quality if assign_fold(doc_id, 4) == 2 else quality)
            for doc_id, quality in labels
        ],
    )
    for query in queries.quality_scores, queries.document_languages:
        assert_same_rows(
            collect_sorted_rows(query(spark, relabelled_dir)),
            collect_sorted_rows(query(spark, small_dir)),
        )


def test_repartitions_only_inputs_large_enough_to_benefit(spark, small_dir, large_dir):
    small_df, large_df = (
        read_table(spark, corpus_dir, "documents")
        for corpus_dir in (small_dir, large_dir)
    )
    assert repartition_small_input(small_df) is small_df
    assert (repartition_small_input(large_df) is large_df) == (
        spark.sparkContext.defaultParallelism == 1
    )


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.document_languages])
def test_result_is_recomputed_identically_after_executor_loss(spark, small_dir, query):
    result_df = query(spark, small_dir)
    before = collect_sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result_df) == before


def test_cli_writes_results_and_archive_files(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)

    command_line.main(
        ["archives", small_dir, str(tmp_path / "records"), str(tmp_path / "archives")]
    )
    command_line.main(["token-counts", small_dir, str(tmp_path / "counts")])

    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("records", "counts")
    ] == [50, 200]
    assert [file.name for file in (tmp_path / "archives").iterdir()] == [
        "part-00000.warc.gz"
    ]
