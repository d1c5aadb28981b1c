"""Tests for PII detection. All addresses and numbers are synthetic or taken from published examples."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from shelfrank.llm.boosting import fit_boosted_trees
from shelfrank.llm.layout import create_local_dataframe
from shelfrank.llm.personal_data import find_personal_data, fit_personal_data_model
from shelfrank.llm.personal_data_examples import generate_training_examples
from tests.compare import collect_rows
from tests.llm.texts import collect_column, make_documents_df


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    def get_reversed_digits(value: str) -> list[int]:
        return [int(digit) for digit in reversed(re.findall("[0-9]", value))]

    def is_valid_card_number(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(get_reversed_digits(value))
        )
        return 14 <= len(get_reversed_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(get_reversed_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def places(spans: list[dict]) -> set[tuple]:
    return {(span["kind"], span["start"], span["end"]) for span in spans}


def test_rule_spans_match_reference_regexes(spark, personal_data_model):
    rng = random.Random(0)
    fragments = [
        "a",
        "😀",
        "@",
        "@b.c",
        ".",
        ".1",
        ".255",
        ".256",
        ".0007",
        "-",
        " ",
        "+",
        "+1",
        "(5)",
        "555",
    ]
    fragments.append("4111111111111111")
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)] + [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    spans_per_doc = collect_column(
        find_personal_data(make_documents_df(spark, texts), personal_data_model),
        "personal_data",
    )
    assert [
        places([span for span in spans if span["by_rule"]]) for spans in spans_per_doc
    ] == [set(rule_spans(t)) for t in texts]


def test_model_redacts_pii_missed_by_rules_and_ignores_hard_negatives(
    spark, personal_data_model
):
    redactions = {
        "Please call (212) 555-0142 today": "Please call [PHONE] today",
        "😀 ann [at] example [dot] org.": "😀 [EMAIL].",
        "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
        "4111111111111111 5500005555555559": "[CARD] [CARD]",
        "my SSN is 219-09-9999.": "my SSN is [SSN].",
        "pay GB82 WEST 1234 5698 7654 32 soon": "pay [IBAN] soon",
        "or +1 (212) 555-0142": "or [PHONE]",
    }
    non_pii_texts = [
        "order 212-555-0142",
        "on 2024-03-15 at 12:30:45",
        "see 4111111111111112 x",
        "In 1999, 12 of 40.",
    ]
    non_pii_texts += ["", None]
    result_df = find_personal_data(
        make_documents_df(spark, [*redactions, *non_pii_texts]), personal_data_model
    )
    assert collect_column(result_df, "redacted_text") == [
        *redactions.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_on_unseen_sentences(spark, personal_data_model):
    held_out_df = generate_training_examples(spark, 1_000, seed=1).repartition(4)
    rows = collect_rows(
        find_personal_data(held_out_df, personal_data_model, trust_rules=False)
    )
    true_positives = sum(
        len(places(row["spans"]) & places(row["personal_data"])) for row in rows
    )
    assert true_positives >= 0.97 * sum(len(row["spans"]) for row in rows)
    assert true_positives >= 0.95 * sum(len(row["personal_data"]) for row in rows)


def test_long_repetitive_text_does_not_cause_stack_overflow(spark, personal_data_model):
    texts = [
        "1" * 200_000,
        "1 " * 20_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "+1" + "(" * 100_000,
    ]
    spans_per_doc = collect_column(
        find_personal_data(make_documents_df(spark, texts), personal_data_model),
        "personal_data",
    )
    assert list(map(places, spans_per_doc)) == [
        set(),
        set(),
        set(),
        {("email", 0, 100_003)},
        set(),
    ]


def test_boosted_trees_learn_interaction_and_calibrated_probabilities_match_sql(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (6_000, 3))
    true_probabilities = np.where(
        (features[:, 0] > 3) != (features[:, 1] > 5), 0.9, 0.2
    )
    labels = rng.random(6_000) < true_probabilities
    model = fit_boosted_trees(features[:4_000], labels[:4_000], trees=8).calibrated(
        features[4_000:], labels[4_000:]
    )
    assert np.abs(model.probabilities(features) - true_probabilities).mean() < 0.04
    features_df = create_local_dataframe(
        spark, list(enumerate(features[:50].tolist())), "doc_id long, x array<int>"
    )
    scored_df = features_df.withColumn(
        "chance", expr(model.probability_sql(lambda index: f"x[{index}]"))
    )
    assert collect_column(scored_df, "chance") == pytest.approx(
        model.probabilities(features[:50])
    )


def test_fit_raises_on_empty_training_set(spark):
    with pytest.raises(ValueError, match="look-alikes"):
        fit_personal_data_model(generate_training_examples(spark, 0))
