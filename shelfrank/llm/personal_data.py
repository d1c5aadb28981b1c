"""Finding and redacting personal data: generous patterns propose spans, and boosted trees judge them.

The trees are compiled to SQL, so a corpus is scanned in one pass inside the JVM, with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from shelfrank.llm.boosting import (
    MAX_FEATURE,
    BoostedTrees,
    find_best_threshold,
    fit_boosted_trees,
)
from shelfrank.llm.personal_data_candidates import KINDS, candidates
from shelfrank.llm.rows import unique_column_name, text_of
from shelfrank.llm.spans import prefix_scan, evaluate_once, kind_marker, replace_spans
from shelfrank.runtime import repartition_by_keys

# One text in so many is held out for calibration.
_HOLDOUT_INTERVAL = 4


@dataclass(frozen=True)
class PersonalDataModel:
    """Calibrated trees, and for each kind the probability from which a candidate is redacted."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit_personal_data_model(
    labelled: DataFrame, *, miss_cost: float = 2.0, max_candidates: int = 100_000
) -> PersonalDataModel:
    """Learn from ``text`` and its true ``spans`` of ``kind, start, end``; null spans mean none.

    A candidate is right if it equals a true span. At most ``max_candidates`` are used, chosen by hash. The trees
    are fitted on three quarters of the texts; the rest calibrate their probabilities and set the thresholds,
    with a miss costing ``miss_cost`` false alarms. Labels without both right and wrong candidates are an error.
    """
    texts = repartition_by_keys(
        labelled.select("text", "spans", xxhash64("text").alias("draw")), "draw"
    )
    proposed = texts.select("draw", "spans", inline(candidates(text_of("text"))))

    def is_this(span: Column) -> Column:
        return (
            (span["kind"] == col("kind"))
            & (span["start"] == col("start"))
            & (span["end"] == col("end"))
        )

    is_right = coalesce(exists("spans", is_this), lit(False))
    examples = proposed.select("draw", "kind", "features", is_right.alias("is_right"))
    rows = examples.orderBy(examples.columns).limit(max_candidates).collect()
    if len({row.is_right for row in rows}) < 2:
        raise ValueError(
            "the labelled texts must hold both personal data and look-alikes"
        )
    draws, kinds, features, labels = map(np.array, zip(*rows))
    features = np.minimum(features, MAX_FEATURE)
    held_out = draws % _HOLDOUT_INTERVAL == 0
    trees = fit_boosted_trees(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probabilities = trees.probabilities(features)
    folds = {kind: held_out & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: find_best_threshold(probabilities[own], labels[own], miss_cost)
        for kind, own in folds.items()
    }
    return PersonalDataModel(trees, thresholds)


def find_personal_data(
    docs: DataFrame,
    model: PersonalDataModel,
    *,
    trust_rules: bool = True,
    text: str = "text",
) -> DataFrame:
    """Add ``personal_data``, as ``kind, start, end, by_rule, probability`` in text order, and ``redacted_text``.

    Plain email addresses, IPv4 addresses, card numbers of 14 to 19 digits that pass the Luhn check and
    international phone numbers of 10 to 15 digits are reported ``by_rule``, whatever the model thinks. Any other
    candidate is reported if it reaches its kind's threshold and is not inside another reported span. Without
    ``trust_rules`` the threshold holds for all, which spares version numbers and file names like ``icon@2x.png``.

    A null text has no personal data and stays null.
    """
    name = unique_column_name(docs, "candidates")
    probability = model.trees.probability_sql(
        lambda number: f"candidate.features[{number}]"
    )
    probabilities = expr(f"transform({name}, candidate -> {probability})")
    thresholds = create_map(*map(lit, chain(*model.thresholds.items())))
    scored = zip_with(
        name,
        probabilities,
        lambda one, p: one.dropFields("features").withField("probability", p),
    )
    accepted = F.filter(
        scored,
        lambda s: (s["by_rule"] & trust_rules)
        | (s["probability"] >= thresholds[s["kind"]]),
    )
    # Behind a generator, the search is not copied into filters on its result and so runs only once.
    found = docs.withColumn(name, candidates(text_of(text))).withColumn(
        name, explode(array(_drop_nested_spans(accepted)))
    )
    redacted = replace_spans(col(text), col(name), kind_marker)
    return found.withColumns(
        {"personal_data": col(name), "redacted_text": redacted}
    ).drop(name)


def _drop_nested_spans(spans: Column) -> Column:
    """Sort spans, and drop those that another one covers unless they hold by rule."""

    def sort_key(span: Column) -> Column:
        keys = {
            "start": span["start"],
            "longer": -span["end"],
            "judged": ~span["by_rule"],
            "span": span,
        }
        return struct(*(key.alias(name) for name, key in keys.items()))

    def uncovered(ordered: Column, reach: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: span["by_rule"]
            | (i == 0)
            | (span["end"] > get(reach, i - 1)),
        )

    def prune(ordered: Column) -> Column:
        return evaluate_once(
            prefix_scan(ordered["end"], greatest),
            lambda reach: uncovered(ordered, reach),
        )

    return evaluate_once(sort_array(transform(spans, sort_key))["span"], prune)
