"""Test the pipeline on a synthetic corpus with rows for each stage to filter out."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from daybook.llm.corpus import read_table
from daybook.llm.pieces import with_decoded_text
from daybook.llm.vocabulary import load_vocabulary
from daybook.scratch import stage
from tests.comparing import collect_sorted_rows
from tests.llm.texts import SYLLABLES, junk, prose, make_long_text

CONFLICTING_COLUMNS = [
    "row",
    "score",
    "lang_pred",
    "features",
    "predicted",
    "fingerprint",
    "leads",
    "contaminated",
    "spans",
]


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, write_corpus):
    rng = random.Random(0)
    clean_rows = [
        (prose(rng, 300, language), language)
        for language in SYLLABLES
        for _ in range(60)
    ]
    clean_rows += [(make_long_text(), "north"), (prose(rng, 80), None)]
    question = prose(rng, 15)
    bad_rows_by_stage = [
        [(None, None), ("", "north"), ("1 2 3", "north"), ("漢字", None)],
        [(junk(rng, 80), "north") for _ in range(40)],
        [clean_rows[0]] * 30 + [(make_long_text() + " Kva.", "north")],
        [(f"{prose(rng, 90)} {question} {prose(rng, 90)}", "north")],
        [],
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(clean_rows + sum(reversed(bad_rows_by_stage), []))
    ]
    positive_labels = [
        (doc_id, 1)
        for doc_id in range(
            len(rows) - len(bad_rows_by_stage[0]) - len(bad_rows_by_stage[1])
        )
    ]
    corpus_dir = write_corpus(
        documents=rows, labels=positive_labels[::2], benchmark=[(1, question)]
    )
    docs = read_table(spark, corpus_dir, "documents").withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )

    for (name, stage_fn), bad_rows in zip(
        corpus_pipeline.STAGES[:-1], bad_rows_by_stage
    ):
        filtered_df = stage(stage_fn(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert (
            collect_sorted_rows(filtered_df)
            == collect_sorted_rows(docs)[: -len(bad_rows)]
        ), name
        docs = filtered_df

    decoded_df = with_decoded_text(
        corpus_pipeline.run(spark, corpus_dir), load_vocabulary()
    )
    assert (
        collect_sorted_rows(decoded_df, "doc_id", "decoded", "lang")
        == rows[: len(clean_rows)]
    )


@pytest.mark.parametrize(
    "learned",
    [["north"], ["north", "east"]],
    ids=["one language", "one language per script"],
)
def test_drops_texts_in_languages_unseen_in_training(spark, frame, learned):
    rng = random.Random(0)
    rows = [
        (language, prose(rng, 200, language), language)
        for language in learned
        for _ in range(20)
    ]
    rows += [
        (language, prose(rng, n_words, language), None)
        for language in SYLLABLES
        for n_words in (5, 50, 500)
    ]

    filtered_df = corpus_pipeline.keep_known_languages(
        spark, frame("truth string, text string, lang string", *rows), ""
    )

    assert collect_sorted_rows(filtered_df, "text") == sorted(
        (text,) for true_language, text, _ in rows if true_language in learned
    )


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], []),
        ([(None,), (1,), (2, "")], []),
        (
            [(1, "Some words."), (1, "Some words."), (None, "Other things."), (2, "?")],
            [(1,), (None,)],
        ),
    ],
    ids=["no rows", "only nulls", "repeats without languages or labels"],
)
def test_pipeline_handles_empty_and_minimal_corpora(spark, write_corpus, rows, kept):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(documents=rows)), "doc_id"
        )
        == kept
    )
