"""Test every column-adding operator on name collisions, duplicate rows, invalid UTF-8 and empty input."""

import pytest
from pyspark.sql.functions import col, lit

from daybook.llm.decontamination import with_contamination
from daybook.llm.language import fit_language_model, with_language
from daybook.llm.pieces import with_piece_ids
from daybook.llm.quality import QualityModel, with_quality
from daybook.llm.repetition import with_repetition_verdict
from daybook.llm.sharding import with_shard
from daybook.llm.simhash import with_fingerprint
from daybook.llm.text_features import FEATURES, with_text_features
from daybook.llm.token_counts import with_token_count
from daybook.llm.vocabulary import load_vocabulary
from tests.comparing import collect_sorted_rows
from tests.test_plans import get_query_plan


def single_row_df(docs):
    return docs.sparkSession.sql(
        "SELECT 1 AS item_id, 'some words' AS text, 'en' AS lang"
    )


OPERATORS = {
    "quality": lambda docs: with_quality(
        with_text_features(docs), QualityModel((-1.0,) * (len(FEATURES) + 1), 0.5)
    ),
    "sharding": with_shard,
    "language": lambda docs: with_language(
        docs, fit_language_model(single_row_df(docs))
    ),
    "fingerprint": with_fingerprint,
    "contamination": lambda docs: with_contamination(docs, single_row_df(docs)),
    "pieces": lambda docs: with_piece_ids(docs, load_vocabulary()),
    "token count": lambda docs: with_token_count(docs, load_vocabulary()),
    "repetition": with_repetition_verdict,
}


@pytest.fixture(params=OPERATORS)
def operator(request):
    return OPERATORS[request.param]


def test_empty_input_returns_no_rows_with_same_schema(documents, operator):
    empty_df = operator(documents([]))
    assert (empty_df.collect(), empty_df.dtypes) == (
        [],
        operator(documents(["a"])).dtypes,
    )


def test_overwrites_conflicting_columns_and_preserves_others(frame, operator):
    docs = frame(
        "doc_id bigint, text string",
        (1, "some words here"),
        (1, "some words here"),
        (None, None),
    )
    baseline_df = operator(docs)
    added_cols = baseline_df.columns[2:]
    passthrough_cols = [
        "row",
        "address",
        "slot",
        "depth",
        "size",
        "bucket",
        "_salt",
        "col",
        "input_0",
        "a.b `c`",
        "_" * 7,
    ]
    conflicting_df = docs.select(
        "*",
        *(
            lit(name).alias(name)
            for name in (*passthrough_cols, *map(str.upper, added_cols))
        )
    )

    result_df = operator(
        conflicting_df.withColumn("nothing", lit(None).cast("map<string, int>"))
    )

    assert result_df.columns == [
        "doc_id",
        "text",
        *passthrough_cols,
        "nothing",
        *added_cols,
    ]
    assert collect_sorted_rows(result_df, *baseline_df.columns) == collect_sorted_rows(
        baseline_df
    )
    assert [row[2 : 3 + len(passthrough_cols)] for row in result_df.collect()] == [
        (*passthrough_cols, None)
    ] * 3
    assert collect_sorted_rows(baseline_df)[0] == collect_sorted_rows(baseline_df)[1]


def test_handles_invalid_utf8(spark, operator):
    # The invalid byte sequence is synthetic.
    result_df = operator(
        spark.sql("SELECT 1L AS doc_id, CAST(X'61FF20C3' AS STRING) AS text")
    )
    assert None not in result_df.drop("text").first()


@pytest.mark.parametrize("name", [name for name in OPERATORS if name != "sharding"])
def test_filter_on_output_column_adds_no_udf_pass_or_shuffle(frame, name):
    result_df = OPERATORS[name](frame("doc_id bigint, text string", (1, "a")))
    plan = get_query_plan(
        result_df.filter(col(result_df.columns[-1]).cast("string") != "0")
    )
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
