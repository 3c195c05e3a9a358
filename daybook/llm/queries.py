"""Queries that apply the operators to the tables in a corpus directory, with equivalent DuckDB SQL where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
)

from daybook.llm.corpus import read_table, repartition_small_input
from daybook.llm.decontamination import with_contamination
from daybook.llm.language import fit_language_model, with_language
from daybook.llm.pieces import with_piece_ids
from daybook.llm.quality import fit_quality_model, with_quality
from daybook.llm.repetition import with_repetition_verdict
from daybook.llm.sharding import write_shards
from daybook.llm.simhash import near_duplicate_groups
from daybook.llm.text_features import with_text_features
from daybook.llm.token_counts import with_token_count
from daybook.llm.vocabulary import load_vocabulary
from daybook.llm.warc import parse_page_id, read_archives, write_archives
from daybook.scratch import scratch_folder, stage

CONTEXT_TOKENS = 4096


def trusted_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the ``doc_id`` of every document labelled as high quality."""
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for quality. A quarter is held out: neither their labels nor texts are used in training."""
    features_df = with_text_features(_read_documents(spark, corpus_dir))
    features_df = stage(
        features_df.select("doc_id", _is_held_out(folds=4, fold=2), "features")
    )
    train_df = features_df.filter(~col("held_out"))
    model = fit_quality_model(
        train_df.join(trusted_ids(spark, corpus_dir), "doc_id", "left_semi"), train_df
    )
    return with_quality(features_df, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def document_shards(
    spark: SparkSession, corpus_dir: str, shard_dir: str | None = None
) -> DataFrame:
    """Write the documents to size-bounded shards and return the shard assignments read back from the files."""
    sharded_df = write_shards(
        read_table(spark, corpus_dir, "documents"),
        shard_dir or f"{scratch_folder(spark)}/shards",
    )
    return sharded_df.select("doc_id", "n_bytes", "shard", "local_depth", "shard_bytes")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every document. A third is held out from training."""
    docs = _read_documents(spark, corpus_dir).select("*", _is_held_out(folds=3, fold=1))
    model = fit_language_model(docs.filter(~col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id among its near duplicates."""
    groups_df = near_duplicate_groups(_read_documents(spark, corpus_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: the size of the overlap and the items it matches."""
    contamination_df = with_contamination(
        _read_documents(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, words, unnest(range(1, len(words) + 1)) AS place FROM worded
), windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 10) AS width,
        array_to_string(words[place:place + 9], ' ') AS phrase
    FROM placed WHERE is_item AND (place = 1 OR place + 9 <= len(words))
), phrases AS (
    SELECT id, place, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM placed, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM phrases JOIN windows USING (width, phrase)
)
SELECT id AS doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id
"""


def sampled_pieces(
    spark: SparkSession, corpus_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document as piece ids with BPE-dropout, and report whether they decode to the original text."""
    encoded_df = with_piece_ids(
        _read_documents(spark, corpus_dir), load_vocabulary(model_file)
    )
    return encoded_df.select("doc_id", "piece_ids", "n_pieces", "lossless")


def token_counts(
    spark: SparkSession, corpus_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = with_token_count(
        _read_documents(spark, corpus_dir), load_vocabulary(model_file)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, and return the metadata of the records read back."""
    archive_dir = archive_dir or scratch_folder(spark)
    write_archives(
        repartition_small_input(read_table(spark, corpus_dir, "pages")), archive_dir
    )
    return read_archives(spark, archive_dir, keep_content=False).records.select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[place:place + 4])::INT] FOR place IN range(1, 160, 5)
    ], '') AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""


def repetition_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filter."""
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    repetition_df = with_repetition_verdict(_read_documents(spark, corpus_dir))
    return repetition_df.select(
        "doc_id", *base_columns, "kept", "repeat_chars", "longest_repeat"
    )


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, corpus_dir, "documents"))


def _is_held_out(folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )
