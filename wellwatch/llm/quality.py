"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is labelled good or bad. Its emission score uses its own features and those of the
previous and next lines, and transition weights link adjacent labels. The forward-backward algorithm gives
each line's marginal probability of being good, and the document score is their length-weighted mean.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellwatch.llm.batches import (
    Texts,
    group_into_lists,
    map_slices,
    find_interval_indices,
    find_true_runs,
)
from wellwatch.llm.corpus import sample_labelled_documents
from wellwatch.llm.optimize import minimize, sigmoid

# Character classes for bytes. Two implicit classes follow: other ASCII symbols and non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".?",
    ",;:'\"()-",
)
_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _SYMBOL, _NON_ASCII = range(
    len(_CHAR_CLASSES) + 2
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        _SYMBOL + (byte >= 0x80),
    )
    for byte in range(256)
)

_NUM_LINE_FEATURES = 15
_LONG_LINE_BYTES = 2000
_LONG_WORD_BYTES = 20
_SCORES_SCHEMA = "score double, line_scores array<double>"


@dataclass(frozen=True)
class QualityModel:
    """Fitted CRF parameters, where label 1 means good.

    `weights` has one column each for the features of the previous, current and next line.
    `transitions[a, b]` is the score of a transition from label `a` to label `b`.
    """

    weights: np.ndarray
    transitions: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 100_000,
    penalty: float = 0.02,
) -> QualityModel:
    """Fit the CRF by L2-regularised maximum likelihood. Lines inherit their document's `label` (1 is good).

    Training uses a sample of whole documents, capped at `max_documents` documents and `max_lines` lines
    in total. If there are no labelled lines, the model predicts a probability of 0.5 for every line.
    """
    features_udf = F.arrow_udf(_extract_features, "array<float>")
    num_lines = F.size("features") / _NUM_LINE_FEATURES
    sample = (
        sample_labelled_documents(documents, labels, max_documents)
        .select(
            "draw", "label", features_udf.asNondeterministic()("text").alias("features")
        )
        .filter(num_lines.between(1, max_lines))
        .withColumn("lines_so_far", F.sum(num_lines).over(Window.orderBy("draw")))
        .filter(F.col("lines_so_far") <= max_lines)
        .toArrow()
    )
    feature_lists = sample["features"].combine_chunks()
    lengths = feature_lists.value_lengths().to_numpy() // _NUM_LINE_FEATURES
    features = (
        feature_lists.flatten()
        .to_numpy()
        .reshape(-1, _NUM_LINE_FEATURES)
        .astype(np.float64)
    )
    is_good = np.repeat(sample["label"].to_numpy() > 0, lengths)
    return fit_sequence_model(features, is_good, SequenceBatch(lengths), penalty)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and `line_scores` for its non-blank lines.

    Scores depend only on `text`, which is read in full. Null, empty or blank texts score 0 and have no line
    scores. Null ids and duplicate rows pass through, and other columns are ignored.
    """

    def score_slice(texts: Texts) -> pa.Array:
        features, sizes, doc_indices = extract_line_features(texts)
        sequences = SequenceBatch(np.bincount(doc_indices, minlength=len(texts)))
        marginals, _, _ = sequences.infer(
            sequences.evidence(features, model.weights), model.transitions
        )
        good_bytes, total_bytes = (
            np.bincount(doc_indices, weights, len(texts))
            for weights in (marginals * sizes, sizes)
        )
        fields = [
            pa.array(good_bytes / np.maximum(total_bytes, 1)),
            group_into_lists(marginals, doc_indices, len(texts)),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "line_scores"])

    @F.arrow_udf(_SCORES_SCHEMA)
    def score(texts: pa.Array) -> pa.Array:
        return map_slices(score_slice, texts)

    return documents.select("doc_id", score("text").alias("scores")).select(
        "doc_id", "scores.*"
    )


def extract_line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features (scaled from 0 to 1), size in bytes and document index of each non-blank line."""
    bounds = texts.line_bounds()
    char_classes = texts.translated(_BYTE_TO_CHAR_CLASS)
    word_starts, word_ends = find_true_runs(char_classes != _SPACE)
    word_lines = find_interval_indices(word_starts, bounds)
    lines, first_words, word_counts = np.unique(
        word_lines, return_index=True, return_counts=True
    )
    sizes = np.diff(bounds)[lines] - 1

    def count_bytes(char_class: int) -> np.ndarray:
        return np.add.reduceat(char_classes == char_class, bounds[:-1], dtype=np.int32)[
            lines
        ]

    def repeat_ratio(keys: np.ndarray) -> np.ndarray:
        return (
            np.bincount(word_lines[1:][keys[1:] == keys[:-1]], minlength=len(bounds))[
                lines
            ]
            / word_counts
        )

    class_counts = [count_bytes(char_class) for char_class in range(_NON_ASCII + 1)]
    line_word_keys = word_lines << 32 | (
        texts.span_hashes(word_starts, word_ends) >> 32
    ).astype(np.int64)
    features = [
        *[count / (sizes + 1) for count in class_counts],
        np.minimum(np.log(sizes) / np.log(_LONG_LINE_BYTES), 1),
        np.minimum(
            (sizes + 1 - class_counts[_SPACE]) / word_counts / _LONG_WORD_BYTES, 1
        ),
        repeat_ratio(line_word_keys),
        repeat_ratio(np.sort(line_word_keys)),
        char_classes[word_starts[first_words]] == _UPPER,
        char_classes[word_ends[first_words + word_counts - 1] - 1] == _STOP,
        np.ones(len(lines)),
    ]
    return (
        np.column_stack(features),
        sizes,
        find_interval_indices(bounds[lines], texts.bounds),
    )


class SequenceBatch:
    """The concatenated line sequences of many documents. Each inference step is vectorised across documents."""

    def __init__(self, lengths: np.ndarray):
        position = np.arange(lengths.sum()) - np.repeat(
            lengths.cumsum() - lengths, lengths
        )
        self.followers = np.flatnonzero(position)
        self.steps = np.split(
            np.argsort(position, kind="stable"), np.bincount(position).cumsum()[:-1]
        )[1:]

    def evidence(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute each line's emission score for the good label relative to the bad label."""
        as_previous, emissions, as_next = np.einsum("lf,fw->wl", features, weights)
        emissions[self.followers] += as_previous[self.followers - 1]
        emissions[self.followers - 1] += as_next[self.followers]
        return emissions

    def weight_gradient(self, features: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient with respect to the emission scores from `evidence` to the weights."""
        next_gradient, previous_gradient = np.zeros((2, len(gradient)))
        next_gradient[self.followers - 1] = gradient[self.followers]
        previous_gradient[self.followers] = gradient[self.followers - 1]
        return features.T @ np.column_stack(
            [next_gradient, gradient, previous_gradient]
        )

    def infer(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward and return each line's P(good), the expected transition counts, and log Z.

        With two labels, each message is a scalar: the log odds of good versus bad.
        """
        (bad_bad, bad_good), (good_bad, good_good) = transitions
        forward = emissions.copy()
        backward = emissions.copy()
        for lines in self.steps:
            log_odds = forward[lines - 1]
            message = np.logaddexp(bad_good, log_odds + good_good) - np.logaddexp(
                bad_bad, log_odds + good_bad
            )
            forward[lines] += message
        for lines in reversed(self.steps):
            log_odds = backward[lines]
            message = np.logaddexp(good_bad, log_odds + good_good) - np.logaddexp(
                bad_bad, log_odds + bad_good
            )
            backward[lines - 1] += message

        alpha = forward[self.followers - 1]
        beta = backward[self.followers]
        pair_scores = transitions.reshape(4, 1) + np.stack(
            [np.zeros_like(alpha), beta, alpha, alpha + beta]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (
            (pair_scores / pair_scores.sum(axis=0)).sum(axis=1).reshape(2, 2)
        )
        final_log_odds = np.delete(forward, self.followers - 1)
        log_z = (
            np.logaddexp(bad_bad, alpha + good_bad).sum()
            + np.logaddexp(0, final_log_odds).sum()
        )
        return sigmoid(forward + backward - emissions), expected_counts, log_z


def fit_sequence_model(
    features: np.ndarray, is_good: np.ndarray, sequences: SequenceBatch, penalty: float
) -> QualityModel:
    """Fit the CRF by minimising the negative log-likelihood of the line labels plus an L2 penalty."""
    observed_counts = np.bincount(
        2 * is_good[sequences.followers - 1] + is_good[sequences.followers], minlength=4
    )

    def unpack(parameters: np.ndarray) -> QualityModel:
        return QualityModel(parameters[4:].reshape(-1, 3), parameters[:4].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(parameters)
        emissions = sequences.evidence(features, model.weights)
        marginals, expected_counts, log_z = sequences.infer(
            emissions, model.transitions
        )
        loss = log_z - emissions[is_good].sum() - observed_counts @ parameters[:4]
        gradient = np.append(
            expected_counts.ravel() - observed_counts,
            sequences.weight_gradient(features, marginals - is_good),
        )
        return (
            loss + penalty * (parameters @ parameters) / 2,
            gradient + penalty * parameters,
        )

    return unpack(minimize(objective, np.zeros(4 + 3 * features.shape[1])))


def _extract_features(texts: pa.Array) -> pa.Array:
    def featurize_slice(batch: Texts) -> pa.Array:
        features, _, doc_indices = extract_line_features(batch)
        return group_into_lists(
            features.astype(np.float32).ravel(),
            doc_indices.repeat(_NUM_LINE_FEATURES),
            len(batch),
        )

    return map_slices(featurize_slice, texts)
