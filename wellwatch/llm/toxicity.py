"""Toxicity severity scoring using cumulative-link ordinal regression on sparse word features.

Grades start at 0 (non-toxic). A single weight vector `w` is shared by all ordered thresholds:
P(grade >= k) = sigmoid(w . x - threshold[k]), and the expected severity is the sum of these
probabilities. Each feature is log(1 + count) of a term, which is a lowercased word or its stem.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.llm.batches import (
    Texts,
    group_into_lists,
    find_interval_indices,
    find_true_runs,
    slices,
)
from wellwatch.llm.corpus import sample_labelled_documents
from wellwatch.llm.optimize import minimize, sigmoid
from wellwatch.sources.workspace import materialize_as_table

# Minimum abusive term counts for a flagged document to reach grade 2 and grade 3.
ESCALATION_THRESHOLDS = (8, 24)

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_STEM_BYTES = 4
# Chi-square critical value for p = 0.001.
_CHI_SQUARE_CRITICAL_VALUE = 10.83
# A term is abusive if at least this fraction of the documents containing it are flagged.
_ABUSIVE_SHARE = 0.95
# The penalty is quadratic for weights below this magnitude, which keeps the objective smooth.
_SMOOTHING = 0.01
_SEVERITY_SCHEMA = "severity double, grade int, toxic_probability double, toxic boolean"


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: sorted hashes of the selected `terms`, their `weights`, and ascending `thresholds`."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix in coordinate (COO) format, with `shape` (documents, terms)."""

    document: np.ndarray
    term: np.ndarray
    count: np.ndarray
    shape: tuple[int, int]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each document's features with the weights."""
        return np.bincount(
            self.document, np.log1p(self.count) * weights[self.term], self.shape[0]
        )

    def weight_gradient(self, gradient: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient with respect to `scores` to the weights."""
        return np.bincount(
            self.term, np.log1p(self.count) * gradient[self.document], self.shape[1]
        )


def fit_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    escalation_thresholds: Sequence[int] = (),
    max_documents: int = 20_000,
    penalty: float = 0.1,
) -> SeverityModel:
    """Fit the model to the grades in `label`, on a sample of at most `max_documents` full documents.

    Duplicate texts count once, with their highest grade. All terms significantly associated with higher
    grades are selected as features. For binary labels, `escalation_thresholds` derives the grades: a flagged
    document starts at 1 and gains one for each threshold that its abusive term count reaches. If no grade
    is above 0, the model classifies nothing as toxic.
    """
    sample_df = materialize_as_table(
        sample_labelled_documents(documents, labels, max_documents)
        .groupBy("text")
        .agg(
            F.min("draw").alias("draw"),
            F.greatest(F.max("label"), F.lit(0)).alias("label"),
        )
    )
    terms = _select_significant_terms(sample_df)

    def count_slice_terms(texts: Texts) -> pa.Array:
        slice_counts = count_terms(texts, terms)
        pairs = pa.StructArray.from_arrays(
            [slice_counts.term, slice_counts.count], ["term", "count"]
        )
        return group_into_lists(pairs, slice_counts.document, len(texts))

    @F.arrow_udf("array<struct<term: bigint, count: bigint>>")
    def count_terms_udf(texts: pa.Array) -> pa.Array:
        return _map_normalized_texts(count_slice_terms, texts)

    table = (
        sample_df.select("draw", "label", count_terms_udf("text").alias("counts"))
        .toArrow()
        .sort_by("draw")
    )
    count_lists = table["counts"].combine_chunks()
    grades = table["label"].to_numpy()
    columns = [count_lists.value_parent_indices(), *count_lists.flatten().flatten()]
    counts = TermCounts(
        *[column.to_numpy() for column in columns], (len(table), len(terms))
    )
    if escalation_thresholds:
        grades = _flags_to_grades(counts, grades > 0, escalation_thresholds)
    return SeverityModel(terms, *fit_ordinal(counts, grades, penalty))


def severity(text: Column | str, model: SeverityModel, cutoff: float = 0.5) -> Column:
    """Return a struct column of the expected `severity`, median `grade`, `toxic_probability` and `toxic`.

    A text is toxic if P(grade > 0) is at least `cutoff`. Texts are not truncated. Null texts and texts
    without words get 0 for all numeric fields.
    """

    def score_slice(texts: Texts) -> pa.Array:
        scores = count_terms(texts, model.terms).scores(model.weights)
        has_words = np.maximum.reduceat(
            texts.translated(_IS_WORD_BYTE), texts.bounds[:-1]
        )
        exceedance_probs = (
            sigmoid(scores[:, None] - model.thresholds) * has_words[:, None]
        )
        toxic_prob = exceedance_probs[:, :1].sum(axis=1)
        grade = (exceedance_probs >= 0.5).sum(axis=1, dtype=np.int32)
        fields = [exceedance_probs.sum(axis=1), grade, toxic_prob, toxic_prob >= cutoff]
        return pa.StructArray.from_arrays(
            fields, ["severity", "grade", "toxic_probability", "toxic"]
        )

    @F.arrow_udf(_SEVERITY_SCHEMA)
    def score_udf(texts: pa.Array) -> pa.Array:
        return _map_normalized_texts(score_slice, texts)

    return score_udf(text)


def score_toxicity(
    documents: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Return `doc_id` and the `severity` fields for each row's `text`, including duplicates and null ids."""
    return documents.select(
        "doc_id", severity("text", model, cutoff).alias("of")
    ).select("doc_id", "of.*")


def drop_toxic(
    documents: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Filter out rows whose `text` is toxic, leaving all columns unchanged."""
    return documents.filter(~severity("text", model, cutoff)["toxic"])


def count_terms(texts: Texts, terms: np.ndarray) -> TermCounts:
    """Count the occurrences of each given term in each text."""
    doc_indices, hashes = _hash_terms(texts)
    term_indices = pc.index_in(hashes, pa.array(terms))
    flat_indices = (
        doc_indices[term_indices.is_valid().to_numpy(False)] * len(terms)
        + term_indices.drop_null().to_numpy()
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return TermCounts(
        *np.divmod(flat_indices, len(terms)), counts, (len(texts), len(terms))
    )


def fit_ordinal(
    counts: TermCounts, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an elastic-net penalty.

    Thresholds are parameterized as the first threshold plus positive gaps, so they always stay ordered.
    """
    max_grade = int(grades.max(initial=0))
    if not max_grade:
        return np.zeros(counts.shape[1]), np.zeros(0)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            params[max_grade:],
            np.append(params[0], np.logaddexp(0, params[1:max_grade])).cumsum(),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = counts.scores(weights)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower_margin = scores - edges[grades]
        upper_margin = edges[grades + 1] - scores
        # P(grade) = sigmoid(lower_margin) * sigmoid(upper_margin) * width is numerically stable in both tails.
        width = np.maximum(-np.expm1(-lower_margin - upper_margin), np.finfo(float).eps)
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(width)
        ).sum()
        grad_lower = sigmoid(-lower_margin) + 1 / width - 1
        grad_upper = 1 - 1 / width - sigmoid(-upper_margin)
        grad_edges = np.bincount(grades, grad_lower, max_grade + 2) + np.bincount(
            grades + 1, grad_upper, max_grade + 2
        )
        grad_gaps = grad_edges[max_grade:0:-1].cumsum()[::-1] * np.append(
            1, sigmoid(params[1:max_grade])
        )
        smooth_abs = np.hypot(weights, _SMOOTHING)
        grad_weights = counts.weight_gradient(-grad_lower - grad_upper) + penalty * (
            weights / smooth_abs + weights / 10
        )
        return loss + penalty * (smooth_abs.sum() + weights @ weights / 20), np.append(
            grad_gaps, grad_weights
        )

    return unpack_params(
        minimize(objective, np.zeros(max_grade + counts.shape[1]), iterations=500)
    )


def _map_normalized_texts(
    func: Callable[[Texts], pa.Array], texts: pa.Array
) -> pa.Array:
    """Apply `func` to slices of the texts after lowercasing and replacing non-ASCII separators with spaces."""
    lowercased = (pc.utf8_lower(texts[row_slice]) for row_slice in slices(texts))
    normalized = (
        pc.replace_substring_regex(part, _NON_ASCII_SEPARATOR, " ")
        for part in lowercased
    )
    return pa.concat_arrays([func(Texts.of(part)) for part in normalized])


def _hash_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of each word and each stem."""
    starts, ends = find_true_runs(texts.translated(_IS_WORD_BYTE).view(bool))
    words, stems = texts.span_hashes(
        starts, np.stack([ends, np.minimum(ends, starts + _STEM_BYTES)])
    )
    return find_interval_indices(starts, texts.bounds).repeat(2), np.column_stack(
        [words, ~stems]
    ).ravel().view(np.int64)


def _select_significant_terms(sample_df: DataFrame) -> np.ndarray:
    """Select the terms associated with higher grades, using the chi-square test for trend."""

    def extract_slice_terms(texts: Texts) -> pa.Array:
        doc_indices, hashes = _hash_terms(texts)
        return group_into_lists(hashes, doc_indices, len(texts))

    @F.arrow_udf("array<bigint>")
    def extract_terms_udf(texts: pa.Array) -> pa.Array:
        return _map_normalized_texts(extract_slice_terms, texts)

    num_docs, mean, variance = sample_df.select(
        F.count("*"), F.avg("label"), F.var_pop("label")
    ).first()
    if not variance:
        return np.zeros(0, np.int64)
    doc_freq = F.col("holders")
    deviation = F.col("grades") - doc_freq * mean
    chi_square = F.try_divide(
        deviation * deviation, variance * doc_freq * (1 - doc_freq / num_docs)
    )
    selected_df = (
        sample_df.select(
            "label",
            F.explode(F.array_distinct(extract_terms_udf("text"))).alias("term"),
        )
        .groupBy("term")
        .agg(F.count("*").alias("holders"), F.sum("label").alias("grades"))
        .filter(
            (doc_freq > 1)
            & (deviation > 0)
            & (chi_square >= _CHI_SQUARE_CRITICAL_VALUE)
        )
        .select("term")
    )
    return np.sort(selected_df.toArrow()["term"].to_numpy())


def _flags_to_grades(
    counts: TermCounts, is_flagged: np.ndarray, escalation_thresholds: Sequence[int]
) -> np.ndarray:
    doc_freq = np.bincount(counts.term, minlength=counts.shape[1])
    is_abusive = (
        np.bincount(counts.term, is_flagged[counts.document], len(doc_freq))
        >= _ABUSIVE_SHARE * doc_freq
    )
    abusive_counts = np.bincount(
        counts.document, counts.count * is_abusive[counts.term], len(is_flagged)
    )
    return is_flagged * (
        1 + np.searchsorted(sorted(escalation_thresholds), abusive_counts, side="right")
    )
