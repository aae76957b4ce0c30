"""A small logistic regression text classifier on shape features and predictive words and stems."""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import counts_to_offsets, to_list_array, to_struct_array
from tallyhouse.llm.similarity import Sets, shingle_sets
from tallyhouse.llm.words import ALPHANUMERIC, Words, hash_spans

FEATURES_SCHEMA = "struct<n_words: bigint, shape: array<double>, terms: array<int>, uses: array<tinyint>>"

_SENTENCE_MARKS = ".,;:'\""
# The fraction of a text in each of these character classes is a feature.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS),
    "\n",
)
_NUM_SHAPE_FEATURES = len(_CHARACTER_CLASSES) + 6
_STEM_BYTES = (4, 6, 8)
# A term's contribution scales with its frequency in a text, up to this cap.
_MAX_TERM_FREQUENCY = 3

# Minimum score statistic to select a term. Rarely reached by chance, even in a large vocabulary.
_MIN_GAIN = 16.0
# A term is decisive if the examples that contain it exactly once reach this count and label purity.
_DECISIVE_MIN_EXAMPLES = 16
_DECISIVE_MIN_PURITY = 0.95
_SHAPE_PENALTY = 1.0
_TERM_PENALTY = 0.01


@dataclass(frozen=True)
class Classifier:
    """A fitted logistic regression model.

    `bias` excludes the training set's prior log odds, so a score is a log-likelihood ratio that can
    be added to any prior.
    """

    bias: float
    shape_weights: np.ndarray
    terms: np.ndarray
    term_weights: np.ndarray
    example_log_odds: float

    @classmethod
    def fit(cls, examples: pa.StructArray, labels: np.ndarray) -> Self:
        """Fit the shape features, then add all individually predictive terms until none remain.

        Terms are added in groups because predictive words co-occur. If added one at a time, the
        first few would explain the training set, and texts with only the others would be missed.
        Since correlated terms then share their weight, the final fit adds synthetic examples that
        isolate each decisive term.

        `examples` is the output of `features`, and `labels` are in [0, 1].
        """
        shape = (
            examples.field("shape")
            .flatten()
            .to_numpy()
            .reshape(-1, _NUM_SHAPE_FEATURES)
        )
        prior_log_odds = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        if len(np.unique(labels)) < 2:
            return cls(
                0.0,
                np.zeros(_NUM_SHAPE_FEATURES),
                np.zeros(0, np.int32),
                np.zeros(0),
                prior_log_odds,
            )
        mean = shape.mean(axis=0)
        scale = shape.std(axis=0) + 0.01
        base_features = np.column_stack([np.ones(len(labels)), (shape - mean) / scale])
        design = _Design.of(base_features)
        sample_weights = np.ones(len(labels))
        penalties = np.array([_TERM_PENALTY] + [_SHAPE_PENALTY] * _NUM_SHAPE_FEATURES)
        vocabulary = _Vocabulary(examples)
        weights = np.zeros(len(penalties))
        selected_terms = np.zeros(0, np.int64)
        while True:
            weights = _fit_ridge_logistic(
                design, labels, sample_weights, penalties, weights
            )
            gains = vocabulary.gains(labels, logistic(design.row_sums(weights)))
            new_terms = np.setdiff1d(np.flatnonzero(gains >= _MIN_GAIN), selected_terms)
            if not len(new_terms):
                break
            selected_terms = np.append(selected_terms, new_terms)
            design = design.beside(vocabulary.design(new_terms))
            penalties = np.append(penalties, np.full(len(new_terms), _TERM_PENALTY))
            weights = np.append(weights, np.zeros(len(new_terms)))
        synthetic_rows, synthetic_labels, synthetic_counts = _single_term_examples(
            design, labels
        )
        labels = np.append(labels, synthetic_labels)
        sample_weights = np.append(sample_weights, synthetic_counts)
        weights = _fit_ridge_logistic(
            design.above(synthetic_rows), labels, sample_weights, penalties, weights
        )
        (bias,), shape_weights, term_weights = np.split(
            weights, [1, 1 + _NUM_SHAPE_FEATURES]
        )
        bias -= prior_log_odds + shape_weights @ (mean / scale)
        return cls(
            bias,
            shape_weights / scale,
            vocabulary.terms[selected_terms],
            term_weights,
            prior_log_odds,
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def features(texts: pa.Array) -> pa.StructArray:
    words = Words(texts, ALPHANUMERIC)
    terms = Sets(*_hash_terms(words), len(texts))
    return to_struct_array(
        n_words=words.counts,
        shape=to_list_array(
            np.full(len(texts), _NUM_SHAPE_FEATURES),
            _shape_features(texts, words).ravel(),
        ),
        terms=to_list_array(terms.sizes, terms.values),
        uses=to_list_array(
            terms.sizes,
            np.minimum(terms.repeats(), _MAX_TERM_FREQUENCY).astype(np.int8),
        ),
    )


def evidence(classifiers: Sequence[Classifier], texts: pa.Array) -> pa.Array:
    """Return each classifier's log-likelihood ratio per text, or null for a text with no words."""
    words = Words(texts, ALPHANUMERIC)
    shape, (text_indices, terms) = _shape_features(texts, words), _hash_terms(words)
    model_scores = []
    for model in classifiers:
        term_indices = pc.index_in(terms, pa.array(model.terms))
        is_known = term_indices.is_valid().to_numpy(zero_copy_only=False)
        flat_indices = (
            term_indices.drop_null().to_numpy().astype(np.int64) * len(texts)
            + text_indices[is_known]
        )
        flat_indices, term_freqs = np.unique(flat_indices, return_counts=True)
        contributions = (
            np.minimum(term_freqs, _MAX_TERM_FREQUENCY)
            * model.term_weights[flat_indices // len(texts)]
        )
        term_scores = np.bincount(flat_indices % len(texts), contributions, len(texts))
        model_scores.append(model.bias + shape @ model.shape_weights + term_scores)
    scores = to_list_array(
        np.full(len(texts), len(model_scores)), np.column_stack(model_scores).ravel()
    )
    return pc.if_else(words.counts > 0, scores, None)


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, and of the prefix stems of longer words."""
    text_indices = [words.owners]
    hashes = [words.hashes]
    for stem_length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > stem_length)
        text_indices.append(words.owners[long_words])
        hashes.append(
            hash_spans(
                words.data,
                words.starts[long_words],
                np.full(len(long_words), stem_length),
            )
        )
    return np.concatenate(text_indices), np.concatenate(hashes).astype(np.int32)


def _shape_features(texts: pa.Array, words: Words) -> np.ndarray:
    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    char_fractions = [
        [
            1 - len(text.translate(None, char_class)) / len(text) if text else 0
            for text in text_bytes
        ]
        for char_class in map(str.encode, _CHARACTER_CLASSES)
    ]
    lengths = words.ends - words.starts
    repeats_previous = np.zeros(len(words.starts), bool)
    repeats_previous[1:] = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    return np.column_stack(
        [
            *char_fractions,
            np.log1p(words.counts),
            np.log1p(average_over_words(lengths)),
            average_over_words(lengths <= 3),
            average_over_words(repeats_previous),
            shingle_sets(words, 3).sizes / np.maximum(words.counts - 2, 1),
            np.bincount(words.owners, lengths, len(texts)) / np.diff(words.offsets),
        ]
    )


@dataclass(frozen=True)
class _Design:
    """A sparse design matrix in COO format, with one row per example and one column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        nonzero_indices = np.nonzero(matrix)
        return cls(*nonzero_indices, matrix[nonzero_indices], *matrix.shape)

    def beside(self, other: "_Design") -> "_Design":
        return _Design(
            np.append(self.rows, other.rows),
            np.append(self.columns, self.width + other.columns),
            np.append(self.values, other.values),
            self.height,
            self.width + other.width,
        )

    def above(self, other: "_Design") -> "_Design":
        return self.transposed().beside(other.transposed()).transposed()

    def transposed(self) -> "_Design":
        return _Design(self.columns, self.rows, self.values, self.width, self.height)

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def column_sums(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(
            self.columns, self.values**power * weights[self.rows], self.width
        )


class _Vocabulary:
    """The distinct `terms` in the training set and their frequencies in each example."""

    def __init__(self, examples: pa.StructArray):
        encoded = examples.field("terms").flatten().dictionary_encode()
        self.terms = encoded.dictionary.to_numpy()
        self._codes = encoded.indices.to_numpy()
        self._uses = examples.field("uses").flatten().to_numpy()
        self._bounds = counts_to_offsets(
            examples.field("terms").value_lengths().to_numpy()
        )

    def gains(self, labels: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
        """Return the score statistic for adding each term alone, given fitted `probabilities`."""
        per_example = (
            np.split(column, self._bounds[1:-1]) for column in (self._codes, self._uses)
        )
        gradient = np.zeros(len(self.terms))
        hessian_diag = np.ones(len(self.terms))
        for term_indices, term_freqs, label, probability in zip(
            *per_example, labels, probabilities
        ):
            gradient[term_indices] += (label - probability) * term_freqs
            hessian_diag[term_indices] += (
                probability * (1 - probability) * term_freqs**2
            )
        return gradient**2 / hessian_diag

    def design(self, term_indices: np.ndarray) -> _Design:
        """Build the term-frequency matrix for `term_indices`, which must be sorted ascending."""
        entries = np.flatnonzero(np.isin(self._codes, term_indices))
        rows = np.searchsorted(self._bounds, entries, "right") - 1
        columns = np.searchsorted(term_indices, self._codes[entries])
        return _Design(
            rows, columns, self._uses[entries], len(self._bounds) - 1, len(term_indices)
        )


def _single_term_examples(
    design: _Design, labels: np.ndarray
) -> tuple[_Design, np.ndarray, np.ndarray]:
    """Build one synthetic example per decisive term.

    Each is the mean of the examples that contain the term exactly once, with the other terms that
    predict the same class set to zero. Returns the rows, their labels, and the number of examples
    each row represents.
    """
    feature_indices = np.arange(design.width)
    is_term = feature_indices > _NUM_SHAPE_FEATURES
    is_positive = design.column_sums(labels - labels.mean()) > 0
    occurs_once = replace(design, values=is_term[design.columns] & (design.values == 1))
    counts = occurs_once.column_sums(np.ones(len(labels)))
    positives = occurs_once.column_sums(labels)
    is_pure = (
        np.where(is_positive, positives, counts - positives)
        >= _DECISIVE_MIN_PURITY * counts
    )
    decisive_terms = np.flatnonzero(is_pure & (counts >= _DECISIVE_MIN_EXAMPLES))
    synthetic_rows = _Design.of(np.zeros((0, design.width)))
    for term in decisive_terms:
        mean = (
            design.column_sums(occurs_once.row_sums(feature_indices == term))
            / counts[term]
        )
        mean[
            is_term & (is_positive == is_positive[term]) & (feature_indices != term)
        ] = 0
        synthetic_rows = synthetic_rows.above(_Design.of(mean[None]))
    return (
        synthetic_rows,
        positives[decisive_terms] / counts[decisive_terms],
        counts[decisive_terms],
    )


def _fit_ridge_logistic(
    design: _Design,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalties: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Fit ridge logistic regression from initial `weights` by Newton's method with step halving."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design.row_sums(weights)
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + penalties @ weights**2 / 2
        )

    for _ in range(50):
        probabilities = logistic(design.row_sums(weights))
        gradient = (
            design.column_sums(sample_weights * (probabilities - labels))
            + penalties * weights
        )
        variances = sample_weights * probabilities * (1 - probabilities)
        step = _newton_step(design, variances, penalties, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step < 1e-4:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _newton_step(
    design: _Design, variances: np.ndarray, penalties: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Compute the Newton step by preconditioned conjugate gradient, without forming the Hessian."""
    hessian_diag = design.column_sums(variances, power=2) + penalties
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient / hessian_diag
    error = initial_error = residual @ direction
    while error > 1e-8 * initial_error:
        hessian_product = (
            design.column_sums(variances * design.row_sums(direction))
            + penalties * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        error, previous_error = residual @ (residual / hessian_diag), error
        direction = residual / hessian_diag + error / previous_error * direction
    return step
