from shelfrank.llm.boilerplate import remove_boilerplate
from shelfrank.llm.layout import create_local_dataframe
from tests.compare import collect_sorted_tuples

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_removes_line_only_from_hosts_where_it_exceeds_max_ratio(spark):
    rows = [
        (0, "a", "menu\n\nfirst\n menu\r"),
        (1, "a", "menu\n\nhalf"),
        (2, "a", "half\n\nmenu"),
        (3, "a", None),
        (4, "b", "menu\nmenu\nmenu"),
        (5, None, "footer"),
        (6, None, "footer"),
    ]
    cleaned_df = remove_boilerplate(
        create_local_dataframe(spark, rows, PAGES_SCHEMA), max_ratio=0.5, min_pages=2
    )
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "clean_text", "n_lines", "n_removed"
    ) == [
        (0, "\nfirst", 4, 2),
        (1, "\nhalf", 3, 1),
        (2, "half\n", 3, 1),
        (3, None, 0, 0),
        (4, "menu\nmenu\nmenu", 3, 0),
        (5, "", 1, 1),
        (6, "", 1, 1),
    ]


def test_removes_hot_key_line_from_pages_with_null_or_duplicate_ids(
    spark, nothing_is_small
):
    rows = [([None, 7, i][i % 3], "a", f"menu\npage {i}") for i in range(200)]
    cleaned_df = remove_boilerplate(create_local_dataframe(spark, rows, PAGES_SCHEMA))
    assert collect_sorted_tuples(cleaned_df, "clean_text") == sorted(
        (f"page {i}",) for i in range(200)
    )


def test_counting_duplicates_once_preserves_content_and_removes_boilerplate(spark):
    rows = [(i, "a", f"menu\n{'story' if i < 50 else i}") for i in range(53)]
    pages_df = create_local_dataframe(
        spark, [*rows, (None, None, None), (None, None, None)], PAGES_SCHEMA
    )
    unique_rows = [("50",), ("51",), ("52",)]
    assert (
        collect_sorted_tuples(remove_boilerplate(pages_df), "clean_text")
        == [(None,)] * 2 + [("",)] * 50 + unique_rows
    )
    cleaned_df = remove_boilerplate(pages_df, count_copies=False)
    assert (
        collect_sorted_tuples(cleaned_df, "clean_text")
        == [(None,)] * 2 + unique_rows + [("story",)] * 50
    )
