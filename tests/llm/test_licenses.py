from shelfrank.llm.layout import create_local_dataframe
from shelfrank.llm.license_notices import generate_training_paragraphs
from shelfrank.llm.licenses import find_licenses, fit_license_model
from tests.compare import collect_rows
from tests.llm.texts import (
    collect_column,
    collect_sorted_rows,
    make_documents_df,
    generate_text,
)

NOTICES = {
    "Our library comes with an MIT license.": "mit",
    "Photo by A. Nobody, shared as CC BY-SA 3.0": "cc-by-sa",
    "Slides: CC BY 4.0": "cc-by",
    "Reuse is governed by Creative Commons Attribution-NonCommercial 4.0.": "cc-by-nc",
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file': "apache",
    " * You can share this tool and change it under the terms of the GNU Lesser\n * General Public License.": "lgpl",
    "Covered by the GNU General Public License, v2 or later": "gpl",
    "(c) 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "This work is licensed under the Imaginary Open License.": "unknown",
    "The general told the public that his license had expired.": "unknown",
    "He left MIT to work on Apache helicopters.": "unknown",
}


def test_detects_paraphrased_notices_within_documents(spark, license_model):
    texts = [
        f"😀 {generate_text(1, 40)}\n{notice}\n\n{generate_text(2, 40)}"
        for notice in NOTICES
    ]
    rows = collect_sorted_rows(
        find_licenses(make_documents_df(spark, texts), license_model)
    )
    assert [row["license"] for row in rows] == list(NOTICES.values())
    for row, (notice, family) in zip(rows, NOTICES.items()):
        confirmed_notices = [
            row["text"][span["start"] : span["end"]]
            for span in row["notices"]
            if span["confirmed"]
        ]
        assert confirmed_notices == ([] if family == "unknown" else [notice])


def test_accuracy_and_calibration_on_unseen_paragraphs(spark, license_model):
    rows = collect_rows(
        find_licenses(generate_training_paragraphs(spark, 30, seed=1), license_model)
    )
    assert sum(row["license"] == row["family"] for row in rows) >= 0.97 * len(rows)
    errors = [
        span["probability"] - (span["family"] == row["family"])
        for row in rows
        for span in row["notices"]
    ]
    assert abs(sum(errors)) < 0.04 * len(errors)


def test_requires_template_match_and_lists_all_confirmed_families(spark, license_model):
    docs_df = make_documents_df(
        spark,
        ["Released under the MIT License.\nAll rights reserved.\nAll rights reserved."],
    )
    assert collect_column(find_licenses(docs_df, license_model), "licenses") == [
        ["mit", "proprietary"]
    ]
    [row] = collect_sorted_rows(
        find_licenses(docs_df, license_model, templates={"mit": ["quite other words"]})
    )
    assert (row["license"], [span["confirmed"] for span in row["notices"]]) == (
        "unknown",
        [False] * 3,
    )


def test_predicts_unknown_without_training_labels(spark):
    model = fit_license_model(
        create_local_dataframe(spark, [], "text string, family string")
    )
    assert collect_column(
        find_licenses(make_documents_df(spark, ["MIT License"]), model), "license"
    ) == ["unknown"]
