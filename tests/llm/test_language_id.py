import pytest

from shelfrank.llm.language_id import fit_language_model, identify_languages
from shelfrank.llm.layout import create_local_dataframe
from tests.llm.texts import (
    collect_column,
    collect_sorted_rows,
    make_documents_df,
    generate_text,
)

LABELLED_SCHEMA = "text string, lang string"


def test_prefers_known_words_and_backs_off_to_ngrams(spark):
    rows = [
        (generate_text(1, 500, "abcd"), "first"),
        (generate_text(2, 400, "wxyé") + " abab" * 50, "second"),
    ]
    rows += [("qq", None), (None, "first")]
    model = fit_language_model(create_local_dataframe(spark, rows, LABELLED_SCHEMA))
    texts = [
        "abab",
        "ababcdcdcdcdcd",
        "WXYÉWXYÉWXYÉ!",
        "qqéqq",
        "привет qq",
        "12 + 3",
        "́",
        "",
        None,
    ]
    predictions = collect_sorted_rows(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert [row["lang_pred"] for row in predictions] == [
        "second",
        "first",
        "second",
        "second",
        "first",
        *["und"] * 4,
    ]
    assert all(0.5 < row["score"] <= 1 for row in predictions[:4]) and all(
        row["score"] == 0 for row in predictions[4:]
    )


def test_max_entries_keeps_most_frequent_features(spark):
    rows = [
        (generate_text(seed, 50, alphabet) + " the" * 5, alphabet)
        for seed in range(40)
        for alphabet in ("abcdef", "defghi")
    ]
    model = fit_language_model(
        create_local_dataframe(spark, rows, LABELLED_SCHEMA), max_entries=1_000
    )
    assert sum(len(level.gains) for level in model.levels) <= 1_000
    held_out_df = make_documents_df(
        spark, [generate_text("new", 20, "abcdef"), generate_text("new", 20, "defghi")]
    )
    assert collect_column(identify_languages(held_out_df, model), "lang_pred") == [
        "abcdef",
        "defghi",
    ]


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(
        create_local_dataframe(spark, [("words", None)], LABELLED_SCHEMA)
    )
    assert collect_column(
        identify_languages(make_documents_df(spark, ["words"]), model), "lang_pred"
    ) == ["und"]


def test_unknown_language_in_known_script_has_low_familiarity_despite_high_score(spark):
    rows = [
        (generate_text(1, 2_000, "abcd"), "first"),
        (generate_text(2, 2_000, "wxyz"), "second"),
    ]
    model = fit_language_model(create_local_dataframe(spark, rows, LABELLED_SCHEMA))
    texts = [
        generate_text("new", 300, "abcd"),
        generate_text("new", 300, "abcdefghijkl"),
        "aaaa qqqqqqqqqqqq",
        "123",
        None,
    ]
    predictions = collect_sorted_rows(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert predictions[1]["score"] > 0.8 and predictions[1]["familiarity"] < 0.1
    assert [
        row["familiarity"] for row in predictions[:1] + predictions[2:]
    ] == pytest.approx([1, 0.25, 0, 0])


def test_familiarity_uses_shorter_ngrams_for_large_character_sets(spark):
    cjk_chars = "".join(map(chr, range(0x4E00, 0x4E00 + 500)))
    rows = [
        (generate_text(1, 3_000, "abcd"), "few"),
        (generate_text(2, 2_000, cjk_chars), "many"),
    ]
    model = fit_language_model(create_local_dataframe(spark, rows, LABELLED_SCHEMA))
    assert dict(zip(model.languages, model.covered_lengths)) == {"few": 4, "many": 1}
    assert collect_column(
        identify_languages(
            make_documents_df(spark, [generate_text("new", 30, cjk_chars)]), model
        ),
        "familiarity",
    ) == [1]
