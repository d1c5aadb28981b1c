"""Removal of boilerplate lines repeated across many pages of a site, such as menus, footers and banners."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from shelfrank.functions.arrays import index_range
from shelfrank.llm.layout import Materializer, scratch_space
from shelfrank.llm.rows import left_join_column, row_key, unique_column_name
from shelfrank.llm.spans import evaluate_once
from shelfrank.operators.skew import lookup_join
from shelfrank.runtime import materialize_as_parquet


def remove_boilerplate(
    pages: DataFrame,
    *,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    count_copies: bool = True,
    host: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove boilerplate lines, adding ``clean_text``, ``n_lines`` and ``n_removed`` columns.

    A line is boilerplate for a host if it appears on more than ``max_ratio`` of the host's pages and on at least
    ``min_pages`` pages. Every occurrence on that host is removed. Lines are split on line feeds and compared
    after trimming spaces, tabs and carriage returns. Blank lines are always kept.

    Every row counts as a page, including duplicates and rows with a null id or text. Pages with a null host are
    grouped as one site. Null text stays null and has zero lines; a page with only boilerplate becomes empty.

    A text duplicated across enough pages therefore loses every line. With ``count_copies=False``, a host's pages
    with identical lines count once, including in the host's total, so the text is left for deduplication to handle.

    Line hashes are aggregated by host and line, which spreads a large host across all tasks and avoids skew.
    The full texts are shuffled only once, to join them with the indices of the lines to remove.
    """
    join_key = row_key(doc_id, host, text)
    lines = split(col(text).cast("string"), "\n")
    with scratch_space(pages.sparkSession, "lines") as materialize:
        hashed = pages.select(
            join_key, xxhash64(host), transform(lines, _line_hash)
        ).toDF("page", "site", "lines")
        hashed = materialize(hashed)
        pages_to_count = (
            hashed
            if count_copies
            else materialize(hashed.select("site", "lines").distinct())
        )
        boilerplate = materialize(
            _frequent_lines(pages_to_count, max_ratio, min_pages, materialize)
        )
        exploded = hashed.select(
            "page", "site", posexplode("lines").alias("number", "line")
        ).dropna(subset="line")
        removals = lookup_join(
            exploded, boilerplate, ["site", "line"], "left_semi"
        ).groupBy("page")
        removals = materialize_as_parquet(
            removals.agg(collect_set("number").alias("numbers")), "removals"
        )

    temp_col = unique_column_name(pages, "removed")
    removed_indices = col(temp_col)

    def concat_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = array_except(index_range(size(all_lines)), removed_indices)
        return array_join(transform(remaining_indices, lambda i: all_lines[i]), "\n")

    output_columns = {
        "clean_text": when(removed_indices.isNull(), col(text)).otherwise(
            evaluate_once(lines, concat_remaining_lines)
        ),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_removed": coalesce(array_size(removed_indices), lit(0)).cast("long"),
    }
    # Avoid a broadcast join: removals grow with the corpus, and their compressed file size understates memory use.
    return (
        left_join_column(pages, join_key, removals.hint("merge"), temp_col)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(" \t\r"))
    return when(trimmed != "", xxhash64(trimmed))


def _frequent_lines(
    hashed: DataFrame, max_ratio: float, min_pages: int, materialize: Materializer
) -> DataFrame:
    site_counts = materialize(
        hashed.groupBy("site")
        .agg(count("*").alias("site_pages"))
        .filter(col("site_pages") >= min_pages)
    )
    page_lines = hashed.select(
        "site", explode(array_distinct("lines")).alias("line")
    ).dropna()
    line_counts = (
        page_lines.groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    ratio = Fraction(max_ratio).limit_denominator(1_000_000)
    is_frequent = col("pages") * ratio.denominator > col("site_pages") * ratio.numerator
    return (
        lookup_join(line_counts, site_counts, ["site"])
        .filter(is_frequent)
        .select("site", "line")
    )
