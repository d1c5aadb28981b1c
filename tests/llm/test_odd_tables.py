"""Test that every operator handles nulls, duplicate rows, column name collisions and empty DataFrames."""

import pytest
from pyspark.sql.functions import lit

from shelfrank.llm.boilerplate import remove_boilerplate
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.language_id import fit_language_model, identify_languages
from shelfrank.llm.layout import create_local_dataframe
from shelfrank.llm.licenses import find_licenses
from shelfrank.llm.mixing import mix_sources, round_robin_weights
from shelfrank.llm.near_duplicates import cluster_near_duplicates
from shelfrank.llm.personal_data import find_personal_data
from shelfrank.llm.secret_scan import find_secrets
from shelfrank.llm.spot_signatures import cluster_fingerprints, with_fingerprints
from shelfrank.llm.token_counts import tokenizer_path, with_token_counts
from shelfrank.llm.words import with_word_counts
from tests.compare import collect_rows
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text

ROWS = [
    *[(doc_id, text, "en", "a", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    *[(10, generate_text(0, 30), "en", None, 1)] * 3,
    *[(None, None, None, None, None), (None, generate_text(1, 40_000), None, "b", 0)],
]
# Names that collide with the operators' intermediate and output columns, respectively.
PASSTHROUGH_COLUMNS = "found _found id size row_key removed earlier candidates stretches pattern a.b".split()
OVERWRITTEN_COLUMNS = "Score n_words n_tokens clean_text secrets license personal_data fingerprint copies".split()


def _run_find_test_passages(docs, fixture):
    return find_contamination(
        docs,
        create_local_dataframe(
            docs.sparkSession, [(1, generate_text(0, 30))], "item_id long, text string"
        ),
    )


# Maps each test case to (operator, expected output for null text).
OPERATORS = {
    "mix": (
        lambda docs, _: mix_sources(
            with_word_counts(docs), round_robin_weights(2, 1), size="n_words"
        ).documents,
        {"copies": 0, "drawn_for": []},
    ),
    "near duplicates": (
        lambda docs, _: cluster_near_duplicates(docs),
        {"n_shingles": 0, "kept": True},
    ),
    "tokens": (
        lambda docs, _: with_token_counts(docs, tokenizer_path("piece_bpe_32k.model")),
        {"n_tokens": 0},
    ),
    "boilerplate": (
        lambda docs, _: remove_boilerplate(docs),
        {"clean_text": None, "n_lines": 0},
    ),
    "test passages": (
        _run_find_test_passages,
        {"n_words": 0, "contaminated": False, "clean_text": None},
    ),
    "secrets": (
        lambda docs, _: find_secrets(docs),
        {"secrets": [], "redacted_text": None},
    ),
    "licenses": (
        lambda docs, fixture: find_licenses(docs, fixture("license_model")),
        {"license": "unknown"},
    ),
    "fingerprints": (lambda docs, _: with_fingerprints(docs), {"fingerprint": []}),
    "same stories": (
        lambda docs, _: cluster_fingerprints(with_fingerprints(docs)),
        {"n_signatures": 0, "class_id": 0},
    ),
    "personal data": (
        lambda docs, fixture: find_personal_data(docs, fixture("personal_data_model")),
        {"personal_data": [], "redacted_text": None},
    ),
    "languages": (
        lambda docs, _: identify_languages(docs, fit_language_model(docs)),
        {"lang_pred": "und", "score": 0},
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, request, name):
    operator, expected_for_null = OPERATORS[name]
    extra_columns = dict.fromkeys(PASSTHROUGH_COLUMNS + OVERWRITTEN_COLUMNS, lit("own"))
    result_df = operator(
        create_local_dataframe(spark, ROWS, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .withColumns(extra_columns),
        request.getfixturevalue,
    )
    rows = collect_rows(result_df)
    assert sorted(str(row["doc_id"]) for row in rows) == sorted(
        str(row[0]) for row in ROWS
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert [
        {column: row[column] for column in expected_for_null}
        for row in rows
        if row["doc_id"] == 0
    ] == [expected_for_null]
    assert len({str(row) for row in rows if row["doc_id"] == 10}) == 1
    if "text" in result_df.columns:
        assert {row[column] for row in rows for column in PASSTHROUGH_COLUMNS} == {
            "own"
        }

    empty_df = operator(
        create_local_dataframe(spark, [], DOCUMENTS_SCHEMA).withColumns(extra_columns),
        request.getfixturevalue,
    )
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()
