"""Tests for the ordinal toxicity model: parameter recovery, severity ordering and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    create_labels_df,
    edge_case_rows,
    generate_prose,
)
from wellwatch.llm.corpus import read_table
from wellwatch.llm.toxicity import (
    ESCALATION_THRESHOLDS,
    TermCounts,
    drop_toxic,
    fit_ordinal,
    fit_severity_model,
    score_toxicity,
)

# Synthetic insults, indexed by severity grade.
INSULTS = [
    "",
    "Blarg, blarg!",
    "Blarg, blarg, yorx yorx!",
    "Blarg blarg yorx yorx, quonk quonk!",
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, f"{generate_prose(30, n)} {INSULTS[n % 4]}") for n in range(200)]
    labels = [(n, n % 4) for n in range(200)] + [(None, 3), (900, 0), (901, None)]
    return fit_severity_model(
        documents(spark, rows + edge_case_rows()), create_labels_df(spark, labels)
    )


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.poisson(1, (20_000, 3))
    weights = [2.0, -1.0, 0.5]
    thresholds = [0.0, 1.0, 2.5]
    grades = np.searchsorted(
        thresholds, np.log1p(dense) @ weights + rng.logistic(size=len(dense))
    )
    counts = TermCounts(*dense.nonzero(), dense[dense > 0], dense.shape)
    fitted_weights, fitted_thresholds = fit_ordinal(counts, grades, penalty=0.1)
    assert fitted_weights == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_severity_matches_grade_for_uppercase_insult_at_end_of_long_document(
    spark, model
):
    rows = [
        (grade, f"{generate_prose(20_000, 300 + grade)} “{INSULTS[grade].upper()}”")
        for grade in range(4)
    ]
    scored = collect_by_doc_id(score_toxicity(documents(spark, rows), model))
    assert [scored[grade].grade for grade in range(4)] == [0, 1, 2, 3]
    assert [scored[grade].severity for grade in range(4)] == pytest.approx(
        [0, 1, 2, 3], abs=0.2
    )
    assert [scored[grade].toxic for grade in range(4)] == [False, True, True, True]


def test_edge_case_rows_are_non_toxic_and_unchanged(spark, model):
    clean_df = documents(spark, edge_case_rows())
    filtered_df = drop_toxic(
        documents(spark, [*edge_case_rows(), (None, INSULTS[2])]), model
    )
    assert sorted(map(repr, filtered_df.collect())) == sorted(
        map(repr, clean_df.collect())
    )
    scored = collect_by_doc_id(score_toxicity(clean_df, model))
    assert [scored[n].severity for n in (900, 901, 902)] == [0, 0, 0]


def fit_with_flagged(spark, texts):
    rows = [(n, f"{generate_prose(30, n)} {INSULTS[n % 4 == 0]}") for n in range(200)]
    flagged_rows = list(enumerate(texts, 1000))
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [(n, 1) for n, _ in flagged_rows]
    return fit_severity_model(
        documents(spark, rows + flagged_rows), create_labels_df(spark, labels)
    )


def test_duplicates_of_long_flagged_document_count_once(spark):
    baseline_model, duplicates_model = (
        fit_with_flagged(spark, [generate_prose(5_000, 1000)] * copies)
        for copies in (1, 300)
    )
    documents_df = documents(
        spark,
        [(grade, f"{generate_prose(30, 300)} {INSULTS[grade]}") for grade in range(2)],
    )
    assert collect_by_doc_id(drop_toxic(documents_df, duplicates_model)).keys() == {0}
    assert np.array_equal(
        duplicates_model.terms, baseline_model.terms
    ) and duplicates_model.weights == pytest.approx(baseline_model.weights)


def test_selects_all_significant_terms_as_features(spark):
    shared_text = " ".join(f"word{n}" for n in range(3_000))
    fitted = fit_with_flagged(spark, [f"{shared_text} ending{n}" for n in range(100)])
    documents_df = documents(
        spark,
        [(grade, f"{generate_prose(30, 300)} {INSULTS[grade]}") for grade in range(2)],
    )
    assert len(fitted.terms) > 3_000 and collect_by_doc_id(
        drop_toxic(documents_df, fitted)
    ).keys() == {0}


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_model_without_toxic_examples_flags_nothing(spark, marks):
    documents_df = documents(spark, [(1, INSULTS[3])])
    empty_model = fit_severity_model(
        documents_df, create_labels_df(spark, marks), ESCALATION_THRESHOLDS
    )
    assert tuple(score_toxicity(documents_df, empty_model).first()) == (
        1,
        0,
        0,
        0,
        False,
    )
    assert score_toxicity(documents(spark, []), empty_model).isEmpty()


def test_derives_grades_from_binary_labels_and_classifies_held_out_documents(
    spark, data_folder
):
    documents_df, labels_df = (
        read_table(spark, str(data_folder / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    labels_df = labels_df.select("doc_id", "quality", F.col("toxic").alias("label"))
    is_held_out = F.col("doc_id") % 4 == 0
    fitted = fit_severity_model(
        documents_df, labels_df.filter(~is_held_out), ESCALATION_THRESHOLDS
    )
    scored_df = score_toxicity(documents_df, fitted).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    # Junk generated from a toxic text inherits the toxic label even if no abusive content remains.
    reliably_labelled_df = scored_df.filter("label = 0 OR quality = 1")
    flagged_rates = dict(
        reliably_labelled_df.groupBy("label")
        .agg(F.avg(F.col("toxic").cast("int")))
        .collect()
    )
    assert len(fitted.thresholds) == 3 and (np.diff(fitted.thresholds) > 0).all()
    assert flagged_rates[1] >= 0.95 and flagged_rates[0] <= 0.01
    assert (
        scored_df.filter("label = 1")
        .select(F.avg(F.col("toxic").cast("int")))
        .first()[0]
        >= 0.8
    )
