"""Validate reports on the sample corpus against reference SQL, brute-force results or held-out labels."""

import hashlib
from collections import Counter

import pytest

from shelfrank import cli
from shelfrank.llm import reports, reports_sql
from tests.compare import assert_same_rows, get_physical_plan, run_sql
from tests.llm.test_personal_data import rule_spans
from tests.llm.test_secret_scan import fixed_rule_spans
from tests.llm.test_token_counts import make_reference_token_counter
from tests.llm.texts import collect_column, collect_sorted_rows, read_sample_documents


@pytest.mark.parametrize(
    "name", ["near_duplicates", "without_boilerplate", "benchmark_overlap"]
)
def test_report_matches_reference_sql(spark, sample_data, name):
    expected = run_sql(sample_data, getattr(reports_sql, name.upper()))
    assert_same_rows(getattr(reports, name)(spark, sample_data), expected)


def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, sample_data
):
    rows = collect_sorted_rows(reports.source_mix(spark, sample_data))
    source_sizes = Counter()
    sampled_sizes = Counter()
    assert [row["size"] for row in rows] == [
        len(doc["text"].encode().split()) for doc in read_sample_documents(sample_data)
    ]
    for row in rows:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * source_sizes.total())
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    target_per_weight = max(
        targets[source] / weights[source] for source in source_sizes
    )
    for source, target in targets.items():
        assert target == pytest.approx(
            min(target_per_weight * weights[source], 2 * source_sizes[source])
        )
        assert (
            abs(sampled_sizes[source] - target)
            <= 1 + max(row["size"] for row in rows if row["source"] == source) / 2
        )
    assert all(
        row["taken"] <= 2 * row["size"]
        and row["source_size"] == source_sizes[row["source"]]
        for row in rows
    )


def test_token_counts_match_unchunked_tokenization(spark, sample_data):
    count_tokens = make_reference_token_counter("piece_bpe_32k.model")
    expected = [
        (len(doc["text"].encode()), count_tokens(doc["text"]))
        for doc in read_sample_documents(sample_data)
    ]
    rows = collect_sorted_rows(reports.token_counts(spark, sample_data))
    assert [(row["n_bytes"], row["n_tokens"]) for row in rows] == expected
    assert any(row["n_chunks"] > 1 and row["over_limit"] for row in rows)


@pytest.mark.parametrize(
    "name, by_hand",
    [("secret_spans", fixed_rule_spans), ("personal_data_spans", rule_spans)],
)
def test_span_report_counts_and_hashes_match_reference_rules(
    spark, sample_data, name, by_hand
):
    rows = collect_sorted_rows(getattr(reports, name)(spark, sample_data))
    for doc, row in zip(read_sample_documents(sample_data), rows, strict=True):
        spans = by_hand(doc["text"])
        labels = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(labels).encode()).hexdigest()
        )
        assert +Counter(
            {col[2:]: n for col, n in row.items() if col[:2] == "n_"}
        ) == Counter(k for k, *_ in spans)
        assert set(labels) <= set(row["spans"].split(",")) and bool(labels) == bool(
            row["spans"]
        )


def test_personal_data_report_uses_no_python_udfs(spark, tiny_sample_data):
    assert "Python" not in get_physical_plan(
        reports.personal_data_spans(spark, tiny_sample_data)
    )


def test_detected_licenses_match_document_notices(spark, sample_data):
    keywords = {
        "apache": "Apache",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU",
        "mit": "MIT License",
        "proprietary": "rights",
    }
    texts = [doc["text"] for doc in read_sample_documents(sample_data)]
    expected = [
        [family for family, keyword in keywords.items() if keyword in text]
        for text in texts
    ]
    assert (
        collect_column(reports.license_families(spark, sample_data), "licenses")
        == expected
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, sample_data):
    rows = zip(
        read_sample_documents(sample_data),
        collect_sorted_rows(reports.language_predictions(spark, sample_data)),
        strict=True,
    )
    is_correct = [
        doc["lang"] == row["lang_pred"] for doc, row in rows if row["held_out"]
    ]
    assert len(is_correct) > 150 and sum(is_correct) >= 0.97 * len(is_correct)


def test_report_runs_from_cli(spark, tiny_sample_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "token_counts",
            tiny_sample_data,
            "--limit",
            "0",
            "--result-dir",
            f"{tmp_path}/counts",
        ],
        [reports],
    )
    assert set(
        collect_column(spark.read.parquet(f"{tmp_path}/counts"), "over_limit")
    ) == {True}
