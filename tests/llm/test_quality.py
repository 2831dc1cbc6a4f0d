"""Tests that CRF inference matches brute-force enumeration and quality scores separate prose from junk."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    create_labels_df,
    edge_case_rows,
    generate_prose,
    words,
)
from wellwatch.llm import queries
from wellwatch.llm.corpus import sample_labelled_documents, read_table
from wellwatch.llm.quality import (
    SequenceBatch,
    fit_sequence_model,
    fit_quality_model,
    score_quality,
)


def generate_junk_text(count, seed):
    """Generate synthetic low-quality text."""
    return " ".join(f"{word.upper()}!!" for word in words(count, seed))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_prose(20 + n, n)
            if n % 3
            else f"{generate_junk_text(9 + n, n)}\n{generate_junk_text(9, -n)}"
        )
        for n in range(120)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(120)] + [
        (None, 1),
        (5, None),
        (900, 0),
        (904, None),
    ]
    return fit_quality_model(
        documents(spark, [*enumerate(texts), *edge_case_rows()]),
        create_labels_df(spark, labels),
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 1, 5]
    emissions = rng.normal(0, 2, 9)
    transitions = rng.normal(0, 2, (2, 2))
    successor_indices = [1, 2, 5, 6, 7, 8]
    labellings = np.array(list(product([0, 1], repeat=9)))
    pairs = (
        2 * labellings[:, np.subtract(successor_indices, 1)]
        + labellings[:, successor_indices]
    )
    weights = np.exp(labellings @ emissions + transitions.ravel()[pairs].sum(axis=1))

    marginals, expected_counts, log_z = SequenceBatch(np.array(lengths)).infer(
        emissions, transitions
    )

    assert log_z == pytest.approx(np.log(weights.sum()))
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    enumerated_counts = [
        weights @ (pairs == pair).sum(axis=1) / weights.sum() for pair in range(4)
    ]
    assert expected_counts.ravel() == pytest.approx(enumerated_counts)


def test_learns_label_from_previous_line_features():
    features = np.random.default_rng(1).choice([-1.0, 1.0], (400, 1))
    batch = SequenceBatch(np.full(40, 10))
    is_good = np.roll(features[:, 0] > 0, 1)
    fitted = fit_sequence_model(features, is_good, batch, penalty=0.1)
    marginals, _, _ = batch.infer(
        batch.evidence(features, fitted.weights), fitted.transitions
    )
    assert ((marginals > 0.5) == is_good)[batch.followers].all()


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        generate_prose(30, 500),
        generate_prose(30, 501),
        generate_prose(30, 502),
        generate_junk_text(20, 503),
        generate_junk_text(20, 504),
    ]
    row = score_quality(documents(spark, [(1, "\n\n".join(lines))]), model).first()
    assert [score > 0.5 for score in row.line_scores] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(x.encode()) for x in lines])
    )


def test_scores_all_edge_case_rows(spark, model):
    scored_df = score_quality(documents(spark, edge_case_rows()), model)
    rows = collect_by_doc_id(scored_df)
    assert scored_df.count() == len(edge_case_rows())
    assert [(rows[n].score, rows[n].line_scores) for n in (900, 901, 902)] == [
        (0, [])
    ] * 3
    assert len(rows[903].line_scores) == 5_000 and rows[903].score > 0.9
    assert all(0 <= row.score <= 1 for row in rows.values())


def test_model_without_labels_gives_neutral_score(spark):
    empty_model = fit_quality_model(documents(spark, []), create_labels_df(spark, []))
    assert score_quality(
        documents(spark, [(1, generate_prose(50, 1))]), empty_model
    ).first().score == pytest.approx(0.5)
    assert score_quality(documents(spark, []), empty_model).isEmpty()


def test_sample_respects_limit_with_duplicate_doc_ids(spark):
    documents_df = documents(spark, [(n % 20, f"text {n}") for n in range(100)])
    assert (
        sample_labelled_documents(
            documents_df, create_labels_df(spark, [(n % 20, 1) for n in range(60)]), 7
        ).count()
        == 7
    )


def test_accuracy_on_held_out_documents(spark, recorded_tables):
    labelled_df = queries.document_quality(spark, recorded_tables).join(
        read_table(spark, recorded_tables, "labels"), "doc_id"
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    accuracy = dict(
        labelled_df.filter("held_out")
        .groupBy("quality")
        .agg(F.avg(is_correct))
        .collect()
    )
    assert accuracy[0] >= 0.9 and accuracy[1] >= 0.98
