"""Five-stage pipeline that filters raw documents and encodes them as token IDs for training.

Each stage takes the session, the previous stage's output and the corpus directory, which also contains ``labels``
and ``benchmark``. All but the last stage only filter rows and preserve every column, regardless of its name. Texts
are evaluated without truncation, and empty input produces empty output. Before ``deduplicate``, duplicate rows are
kept or dropped together.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from daybook.llm.corpus import read_table, repartition_small_input
from daybook.llm.decontamination import with_contamination
from daybook.llm.language import fit_language_model, with_language
from daybook.llm.pieces import with_piece_ids
from daybook.llm.quality import fit_quality_model, with_quality
from daybook.llm.queries import trusted_ids
from daybook.llm.simhash import drop_near_duplicates
from daybook.llm.stages import run_stages
from daybook.llm.text_features import with_text_features
from daybook.llm.vocabulary import load_vocabulary
from daybook.scratch import scratch_folder, stage
from daybook.session import build_session

MIN_LANGUAGE_SCORE = 0.5
MIN_FAMILIARITY = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and keep texts with a language probability above 0.5.

    Rows with a null ``lang`` are classified by their text like any other. Texts that are null, have no letters or
    consist mostly of words unfamiliar to every trained language are dropped. If no row has a language label, only
    null texts and texts without letters are dropped.
    """
    docs = repartition_small_input(docs)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known_language = (col("score") > MIN_LANGUAGE_SCORE) & (
        col("familiarity") >= MIN_FAMILIARITY
    )
    return (
        with_language(_wrap_rows_in_struct(docs), model)
        .filter(is_known_language)
        .select("row.*")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier with documents labelled good as positive examples, and keep predicted positives.

    Null texts and texts without words are always dropped. If no document is labelled good, all others are kept.
    Text features are recomputed for scoring, which is cheaper than shuffling the texts to join them to predictions.
    """
    docs = repartition_small_input(docs)
    features_df = stage(with_text_features(docs).select("doc_id", "features"))
    model = fit_quality_model(
        features_df.join(trusted_ids(spark, sf_dir), "doc_id", "left_semi"), features_df
    )
    return (
        with_quality(with_text_features(_wrap_rows_in_struct(docs)), model)
        .filter(col("predicted") == 1)
        .select("row.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash of 3-word shingles, keeping the smallest ID in each cluster.

    Clusters are connected components of hashes within Hamming distance 3. Null texts and texts without words form
    one cluster. Rows that share an ID are reduced to one; rows with a null ID are all kept.
    """
    return drop_near_duplicates(
        repartition_small_input(docs), shingle_words=3, distance=3
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts never match and are kept.
    """
    flagged_df = with_contamination(
        _wrap_rows_in_struct(repartition_small_input(docs)),
        read_table(spark, sf_dir, "benchmark"),
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``piece_ids``, ``n_pieces`` and ``lossless``, overwriting columns with those names.

    IDs are sampled with merge dropout and verified by a round-trip decode. Null or empty text produces no IDs.
    """
    return with_piece_ids(repartition_small_input(docs), load_vocabulary()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in a shared directory.

    If ``work_dir`` is set, results persist there and an interrupted run resumes after its last completed stage.
    """
    return run_stages(spark, STAGES, sf_dir, work_dir or scratch_folder(spark))


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a struct of the full row, so that operators cannot overwrite the original columns."""
    return docs.select("text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir",
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--work-dir",
        help="shared folder that keeps each stage's result, to carry on from there",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    run(build_session(), args.corpus_dir, args.work_dir).write.parquet(args.output)
