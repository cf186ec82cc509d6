"""Toxicity severity grading using cumulative-link ordinal regression on sparse text features.

Each text has a latent score, a weighted sum of its term features, and ``P(grade > k) = sigmoid(score - thresholds[k])``
for ordered thresholds (McCullagh, "Regression Models for Ordinal Data", 1980). Weights are shared across grades. Terms
are words and word prefixes, so the model generalizes to unseen forms of a known word. Weights are non-negative, so
polite words cannot offset abusive ones. The vocabulary is not truncated: training hashes every term into one of
2 ** 32 buckets, which makes collisions rare, and an L1 penalty selects features from all non-empty buckets.
"""

import math
import re
from collections import Counter, deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr

from viewmere.functions.sql import literal, named_exprs
from viewmere.llm.arrays import lengths_to_offsets
from viewmere.llm.corpus import select_bodies
from viewmere.workspace import broadcast_if_small, stage

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS = (4, 5, 6)
# Length normalization: a term that occurs once in a text of this many words has value 1, decaying slowly with length.
_TYPICAL_WORDS = 100
_BLOCK_ROWS = 2048
# Maximum number of features added to the active set in its first expansion. The limit doubles on each pass.
_INITIAL_ACTIVE_SET_SIZE = 64
# Stop when a pass has tried every candidate feature and the relative loss improvement is below this tolerance.
_MIN_IMPROVEMENT = 1e-4
_MAX_ITERATIONS = 400
_LBFGS_HISTORY_SIZE = 20
# The L1 penalty shrinks the weights of uninformative terms towards zero. Weights below this value are pruned.
_MIN_WEIGHT = 1e-3


@dataclass(frozen=True)
class SeverityModel:
    """Term weights and, for each grade from 1 up, the score at which the probability of at least that grade is 0.5."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]


class _SparseMatrix(NamedTuple):
    """A CSR matrix with one row per text and one column for each of the ``width`` non-empty hash buckets."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def entries(
        self, active_set: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, index into the sorted ``active_set``, and value of each entry in those columns."""
        positions = np.flatnonzero(
            (np.bincount(active_set, minlength=self.width) > 0)[self.columns]
        )
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        return (
            rows,
            np.searchsorted(active_set, self.columns[positions]),
            self.values[positions].astype(float),
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return column sums weighted by ``row_weights``. Rows are processed in blocks to limit memory use."""
        sums = np.zeros(self.width)
        for start in range(0, len(row_weights), _BLOCK_ROWS):
            offsets = self.offsets[start : start + _BLOCK_ROWS + 1]
            block = slice(offsets[0], offsets[-1])
            factors = row_weights[start : start + _BLOCK_ROWS].repeat(np.diff(offsets))
            sums += np.bincount(
                self.columns[block], self.values[block] * factors, self.width
            )
        return sums


class _Labels(NamedTuple):
    """One entry per (text, grade) pair: the text's row index, the grade, and its fraction of the text's labels."""

    rows: np.ndarray
    grades: np.ndarray
    shares: np.ndarray


def _count_terms(body: bytes) -> tuple[Counter, int]:
    """Return the frequency of each word and ``stem-`` prefix in a text, and the total word count."""
    words = _WORD_PATTERN.findall(body.decode(errors="replace").lower())
    counts = Counter(words)
    for stem_length in _STEM_LENGTHS:
        counts.update(
            [word[:stem_length] + "-" for word in words if len(word) > stem_length]
        )
    return counts, len(words)


def _extract_features(body: bytes, vocabulary: dict[str, float]) -> dict[str, float]:
    counts, n_words = _count_terms(body)
    known_terms = sorted(counts.keys() & vocabulary.keys())
    return {
        term: math.sqrt(counts[term] * math.sqrt(_TYPICAL_WORDS / n_words))
        for term in known_terms
    }


def _hash_terms(terms: Iterable[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, terms)), np.uint32
    ).view(np.int32)


def _sample_labelled_texts(
    docs: DataFrame, grades: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct labelled texts as ``doc_id``, ``body`` and ``votes`` (counts per grade)."""
    bodies = select_bodies(docs)
    grades = (
        grades.filter("grade >= 0")
        .groupBy("doc_id")
        .agg(*named_exprs(grade="int(max(grade))"))
    )
    digests = bodies.selectExpr("doc_id", "unhex(sha2(body, 256)) AS digest").join(
        grades, "doc_id"
    )
    votes = (
        digests.groupBy("digest", "grade")
        .agg(*named_exprs(doc_id="min(doc_id)", n="count(*)"))
        .groupBy("digest")
    )
    texts = votes.agg(
        *named_exprs(
            doc_id="min(doc_id)",
            votes="map_from_entries(sort_array(collect_list((grade, n))))",
        )
    )
    return stage(
        bodies.join(
            broadcast_if_small(texts.orderBy("digest").limit(max_rows).drop("digest")),
            "doc_id",
        )
    )


def _hashed_features() -> Column:
    """Return a map of hash bucket to feature value for ``body``. Values of colliding terms are summed."""

    @arrow_udf("map<int, float>")
    def hash_features(bodies: pa.Array) -> pa.Array:
        columns = [np.empty(0, np.int32)]
        values = [np.empty(0, np.float32)]
        for body in bodies:
            counts, n_words = _count_terms(body.as_py())
            buckets, bucket_indices = np.unique(
                _hash_terms(counts), return_inverse=True
            )
            term_values = np.sqrt(
                np.fromiter(counts.values(), float)
                * math.sqrt(_TYPICAL_WORDS / max(n_words, 1))
            )
            columns.append(buckets)
            values.append(np.bincount(bucket_indices, term_values).astype(np.float32))
        offsets = np.cumsum(list(map(len, columns)), dtype=np.int32)
        return pa.MapArray.from_arrays(
            offsets, np.concatenate(columns), np.concatenate(values)
        )

    return hash_features("body")


def _build_feature_matrix(
    features: pa.ChunkedArray, order: np.ndarray
) -> tuple[_SparseMatrix, np.ndarray]:
    """Return ``features`` as a sparse matrix in the given row order, and the hash bucket of each column.

    Rows are copied into preallocated arrays, as sorting and concatenating the chunks would hold several copies.
    """
    column_buckets = np.sort(
        pa.chunked_array([chunk.keys for chunk in features.chunks]).unique().to_numpy()
    )
    lengths = np.concatenate([np.diff(chunk.offsets) for chunk in features.chunks])
    offsets = lengths_to_offsets(lengths[order])
    columns = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1], np.float32)
    for row, start, end in zip(order.tolist(), offsets, offsets[1:]):
        buckets, bucket_values = (
            part.to_numpy() for part in features[row].values.flatten()
        )
        columns[start:end], values[start:end] = (
            np.searchsorted(column_buckets, buckets),
            bucket_values,
        )
    return _SparseMatrix(offsets, columns, values, len(column_buckets)), column_buckets


def _resolve_term_weights(
    sample: DataFrame, bucket_weights: dict[int, float]
) -> dict[str, float]:
    """Map bucket weights back to the sample's terms, so the model is interpretable and can score without hashing."""

    @arrow_udf("array<string>")
    def find_weighted_terms(bodies: pa.Array) -> pa.Array:
        rows = (_count_terms(body.as_py())[0] for body in bodies)
        matches = [
            [
                term
                for term, bucket in zip(terms, _hash_terms(terms).tolist())
                if bucket in bucket_weights
            ]
            for terms in rows
        ]
        return pa.array(matches, pa.list_(pa.string()))

    terms = sorted(
        row[0]
        for row in sample.select(explode(find_weighted_terms("body")))
        .distinct()
        .collect()
    )
    return {
        term: bucket_weights[bucket]
        for term, bucket in zip(terms, _hash_terms(terms).tolist())
    }


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective``, which returns its value and gradient, using L-BFGS with a backtracking line search."""
    (value, grad), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step *= (
            np.dot(*history[-1]) / np.square(history[-1][1]).sum()
            if history
            else 1 / (1 + np.abs(grad).sum())
        )
        for param_delta, grad_delta in history:
            step += param_delta * (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            )

        while not (trial := objective(params + step))[0] < value + 1e-4 * grad @ step:
            step /= 2
            if np.abs(step).max() < 1e-12:
                return params
        if step @ (trial[1] - grad) > 0:
            history.append((step, trial[1] - grad))
        params, (value, grad) = params + step, trial
    return params


def _fit_active_set(
    matrix: _SparseMatrix,
    labels: _Labels,
    active_set: np.ndarray,
    initial_params: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """Fit only the ``active_set`` features. Return the parameters, loss, per-text scores and their loss gradients.

    The parameter vector holds the weights, the first threshold and the gaps between consecutive thresholds. Weights
    and gaps are stored as square roots to enforce non-negativity.
    """
    (rows, columns, values), (label_rows, grades, label_weights) = (
        matrix.entries(active_set),
        labels,
    )
    n_active = len(active_set)
    n_texts = len(matrix.offsets) - 1
    interior_counts = np.bincount(grades, label_weights)[1:-1]

    def evaluate(
        params: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        weights = params[:n_active] ** 2
        thresholds = _spacing_to_thresholds(params[n_active:])
        scores = np.bincount(rows, values * weights[columns], n_texts)
        gaps = np.diff(thresholds)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        losses = np.logaddexp(
            0,
            [
                cutpoints[grades] - scores[label_rows],
                scores[label_rows] - cutpoints[grades + 1],
            ],
        )
        lower_error, upper_error = -np.expm1(-losses) * label_weights
        score_grad = np.bincount(label_rows, upper_error - lower_error)
        threshold_grad = (
            np.bincount(grades, lower_error)[1:] - np.bincount(grades, upper_error)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] - np.append(
            0, interior_counts * np.exp(-gaps) / -np.expm1(-gaps)
        )
        grad = np.append(
            np.bincount(columns, values * score_grad[rows], n_active) + penalty,
            gap_grad,
        )
        grad *= np.where(np.arange(len(params)) == n_active, 1, 2 * params)
        loss = (
            (losses * label_weights).sum()
            - interior_counts @ np.log(-np.expm1(-gaps))
            + penalty * weights.sum()
        )
        return loss, grad, scores, score_grad

    best_params = _minimize(lambda params: evaluate(params)[:2], initial_params)
    loss, _, scores, score_grad = evaluate(best_params)
    return best_params, loss, scores, score_grad


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(spacing[0], spacing[1:] ** 2))


def _fit(
    matrix: _SparseMatrix, labels: _Labels, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximize the L1-penalised likelihood and return weights, thresholds and scores. Grades 0 to K must all occur.

    Most weights are zero, so each pass fits only an active set: features with non-zero weights, plus candidates whose
    negative gradient exceeds the penalty. All features are rechecked after every pass. The loss is convex, so once no
    feature can reduce it, the result matches a fit on all features.
    """
    weights = np.zeros(matrix.width)
    spacing = np.ones(labels.grades.max())
    column_totals = matrix.column_sums(np.ones(len(matrix.offsets) - 1))
    new_features = candidates = np.empty(0, int)
    max_new_features = _INITIAL_ACTIVE_SET_SIZE
    best_loss = math.inf
    while True:
        weights[new_features] = 0.1 / np.sqrt(1 + column_totals[new_features])
        active_set = np.flatnonzero(weights)
        initial_params = np.append(np.sqrt(weights[active_set]), spacing)
        params, loss, scores, score_grad = _fit_active_set(
            matrix, labels, active_set, initial_params, penalty
        )
        weights[active_set], spacing = (
            params[: len(active_set)] ** 2,
            params[len(active_set) :],
        )
        weights[weights < _MIN_WEIGHT] = 0
        converged = (
            len(new_features) == len(candidates)
            and not best_loss - loss > _MIN_IMPROVEMENT * loss
        )
        gains = -matrix.column_sums(score_grad) - penalty
        candidates = np.flatnonzero((gains > 0) & (weights == 0))
        if converged or not len(candidates):
            return weights, _spacing_to_thresholds(spacing), scores
        new_features = candidates[
            np.argsort(
                -gains[candidates] / np.sqrt(column_totals[candidates]), kind="stable"
            )[:max_new_features]
        ]
        max_new_features = min(2 * max_new_features, matrix.width)
        best_loss = min(loss, best_loss)


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    max_rows: int = 30_000,
    penalty: float = 0.25,
    split_top_grade: bool = False,
) -> SeverityModel:
    """Fit a model to ``grades`` (``doc_id`` and ``grade``, where 0 is harmless and higher is more severe).

    Training uses all terms from at most ``max_rows`` distinct labelled texts, sampled by hash. Only their sparse
    feature matrix is collected to the driver. Duplicate texts count once, with conflicting grades weighted by their
    relative frequency. Null and negative grades are ignored, and a document with several grades uses the highest.
    With no labels or only one distinct grade, the model always predicts that grade (0 if there are no labels).

    Binary labels carry no severity information. With ``split_top_grade``, top-grade texts that score above that grade's
    median in an initial fit are moved to a new, higher grade, and the model is refitted.
    """
    sample = _sample_labelled_texts(docs, grades, max_rows)
    texts = sample.select(
        "doc_id", "votes", _hashed_features().alias("features")
    ).toArrow()
    order = np.argsort(texts["doc_id"].to_numpy())
    votes = texts["votes"].combine_chunks().take(order)
    distinct_grades, ranks = np.unique(votes.keys.to_numpy(), return_inverse=True)
    if len(distinct_grades) < 2:
        return SeverityModel(
            {}, (-math.inf,) * int(distinct_grades.sum()) or (math.inf,)
        )
    matrix, column_buckets = _build_feature_matrix(texts["features"], order)
    del texts
    rows = np.arange(len(votes)).repeat(np.diff(votes.offsets))
    counts = votes.items.to_numpy()
    labels = _Labels(rows, ranks, counts / np.bincount(rows, counts)[rows])
    weights, cutpoints, scores = _fit(matrix, labels, penalty)
    scores = scores[rows]
    is_top_grade = ranks == len(cutpoints)
    if (
        split_top_grade
        and (
            is_promoted := is_top_grade & (scores > np.median(scores[is_top_grade]))
        ).any()
    ):
        distinct_grades = np.append(distinct_grades, distinct_grades[-1] + 1)
        weights, cutpoints, _ = _fit(
            matrix, labels._replace(grades=ranks + is_promoted), penalty
        )
    thresholds = np.append(-np.inf, cutpoints).repeat(
        np.diff(distinct_grades, prepend=0)
    )
    bucket_weights = dict(
        zip(column_buckets[weights > 0].tolist(), weights[weights > 0].tolist())
    )
    return SeverityModel(
        _resolve_term_weights(sample, bucket_weights), tuple(thresholds.tolist())
    )


def _score(model: SeverityModel) -> Column:
    weights = model.weights

    @arrow_udf("double")
    def latent_score(bodies: pa.Array) -> pa.Array:
        features = (_extract_features(body.as_py(), weights) for body in bodies)
        scores = [
            math.fsum(weights[term] * value for term, value in row.items())
            for row in features
        ]
        return pa.array(scores, pa.float64())

    return latent_score(expr("CAST(coalesce(text, '') AS BINARY)"))


def predict_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``toxic_probability``, ``expected_severity`` and the median ``grade`` per row.

    A text is toxic if ``P(grade > 0)`` is strictly greater than 0.5. Null and empty texts have a latent score of 0, and
    long texts are not truncated. Rows are scored independently, without a shuffle, so null and duplicate ids are
    preserved. Other columns are ignored, and empty input produces empty output.
    """
    threshold_checks = [
        f"score > {literal(threshold)}" for threshold in model.thresholds
    ]
    probabilities = [
        f"1 / (1 + exp({literal(threshold)} - score))" for threshold in model.thresholds
    ]
    return docs.select("doc_id", _score(model).alias("score")).selectExpr(
        "doc_id",
        f"{threshold_checks[0]} AS toxic",
        f"{probabilities[0]} AS toxic_probability",
        f"{' + '.join(probabilities)} AS expected_severity",
        f"{' + '.join(f'int({check})' for check in threshold_checks)} AS grade",
    )


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out rows that :func:`predict_severity` classifies as toxic, keeping all columns."""
    return docs.filter(_score(model) <= model.thresholds[0])
