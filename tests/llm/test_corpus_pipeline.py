import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shelfrank.llm.layout import create_local_dataframe
from shelfrank.runtime import materialize_as_parquet
from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, replace_random_words, generate_text

QUOTE = generate_text("item", 20)


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    create_local_dataframe(
        spark, [(1, QUOTE)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    texts = {doc_id: f"menu\n{generate_text(doc_id, 100)}" for doc_id in range(10)}
    texts |= {
        20: None,
        21: "123",
        22: replace_random_words(generate_text(0, 100), 0, 1),
        23: QUOTE,
        24: f"{generate_text(24, 20_000)} {QUOTE}",
    }
    rows = [(doc_id, text, "en", "a", None) for doc_id, text in texts.items()]
    rows += [
        (25, "ничего", None, None, 6),
        *[(26, generate_text(26, 50), None, None, 0)] * 2,
    ]
    rows.append((None, generate_text(27, 9), "en", "b", 0))
    extra_columns = ["score", "copies", "clean_text", "contaminated", "extra_0"]
    docs_df = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(extra_columns, lit("own"))
    )
    rows_by_stage = {}
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize_as_parquet(stage(spark, docs_df, corpus_dir), name)
        assert docs_df.columns == input_columns + ["copy"] * (name == "mixing")
        rows_by_stage[name] = sorted(
            collect_rows(docs_df),
            key=lambda row: (row["doc_id"] is None, row["doc_id"]),
        )
        assert {
            row[column] for row in rows_by_stage[name] for column in extra_columns
        } == {"own"}

    ids_by_stage = {
        name: [row["doc_id"] for row in stage_rows]
        for name, stage_rows in rows_by_stage.items()
    }
    assert (
        ids_by_stage["language_id"]
        == ids_by_stage["line_dedup"]
        == [*range(10), 22, 23, 24, 26, 26, None]
    )
    assert ids_by_stage["near_dedup"] == [*range(10), 23, 24, 26, None]
    expected_texts = [
        *(generate_text(doc_id, 100) for doc_id in range(10)),
        f"{generate_text(24, 20_000)} ",
        generate_text(26, 50),
        generate_text(27, 9),
    ]
    actual = [
        (row["text"], row["n_chars"], row["lang"])
        for row in rows_by_stage["decontamination"]
    ]
    assert actual == [(text, len(text), "en") for text in expected_texts]
    assert sorted(
        row["copy"] for row in rows_by_stage["mixing"] if row["doc_id"] == 26
    ) == [1, 2]


def test_empty_corpus_produces_empty_output(spark, corpus_dir):
    create_local_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()


def test_unlabelled_corpus_drops_only_documents_without_letters(spark, corpus_dir):
    docs_df = create_local_dataframe(
        spark, [(1, "words", None, "a", 5), (2, "123", None, "a", 3)], DOCUMENTS_SCHEMA
    )
    assert collect_sorted_tuples(
        corpus_pipeline.keep_known_languages(spark, docs_df, corpus_dir), "doc_id"
    ) == [(1,)]


def test_drops_unknown_language_written_in_known_alphabet(spark, corpus_dir):
    rows = [
        (
            1,
            f"{generate_text(1, 2_000, 'abcd')} {generate_text(1, 2_000, 'efgh')} {generate_text(1, 2_000, 'ijkl')}",
            "en",
            "a",
            0,
        )
    ]
    rows += [
        (2, generate_text(2, 100, "abcd"), None, "a", 0),
        (3, generate_text(3, 100, "abcdefghijkl"), None, "a", 0),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA), corpus_dir
    )
    assert collect_sorted_tuples(filtered_df, "doc_id", "lang") == [
        (1, "en"),
        (2, "en"),
    ]


def test_keeps_one_copy_of_duplicate_text_that_dominates_a_source(spark, corpus_dir):
    rows = [
        (doc_id, f"menu\n{generate_text(min(doc_id, 3), 30)}", "en", "a", 0)
        for doc_id in range(40)
    ]
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA), corpus_dir
    )
    deduplicated_df = corpus_pipeline.keep_one_per_group(
        spark, materialize_as_parquet(stripped_df, "stripped"), corpus_dir
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (doc_id, generate_text(doc_id, 30)) for doc_id in range(4)
    ]
