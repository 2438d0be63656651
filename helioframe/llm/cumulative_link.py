"""Ordinal regression on binary features, with a cumulative logit link (McCullagh, 1980) and a lasso penalty.

An example's score is the sum of its feature weights, and ``P(level > k) = sigmoid(score - thresholds[k])``.
The lasso is adaptive (Zou, 2006): features that separate the levels better on their own get a smaller penalty.
"""

from typing import NamedTuple

import numpy as np

_MAX_NEW_ACTIVE_FEATURES = 64
# Pseudocount added to each feature, distributed across levels in proportion to the overall feature counts.
_SMOOTHING_COUNT = 2
# Convergence tolerances: stop once a step's improvement is below both this fraction of the objective and this
# absolute change in log-likelihood.
_RELATIVE_GAIN, _ABSOLUTE_GAIN = 1e-4, 0.05


class TrainingExamples(NamedTuple):
    """Sparse binary features in coordinate (COO) format, with an ordinal label per example.

    Example ``owners[i]`` has feature ``features[i]``. ``levels`` must contain every level from 0 to its maximum.
    """

    owners: np.ndarray
    features: np.ndarray
    levels: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    examples: TrainingExamples, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the model and return the features with nonzero weights, those weights, and the ascending thresholds.

    Each feature's L1 penalty is ``penalty`` divided by its ``max_log_count_ratios`` value, which keeps nearly all
    weights at zero. The solver therefore fits a small active set, adding features whose gradient magnitude exceeds
    their penalty until none remain.
    """
    level_counts = np.bincount(examples.levels)
    if not level_counts.all():
        raise ValueError("Every level up to the highest needs an example.")
    feature_ids = np.unique(examples.features)
    examples = examples._replace(
        features=np.searchsorted(feature_ids, examples.features).astype(np.int32)
    )
    log_ratios = max_log_count_ratios(examples)
    cumulative_probs = np.cumsum(level_counts)[:-1] / len(examples.levels)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    active_set = np.zeros(0, np.int64)
    weights = np.zeros(0)
    scores = np.zeros(len(examples.levels))
    while True:
        _, score_grad, _ = _loss_and_gradients(scores, thresholds, examples.levels)
        gradients = np.zeros(len(feature_ids), np.float32)
        np.add.at(
            gradients, examples.features, score_grad.astype(np.float32)[examples.owners]
        )
        np.abs(gradients * log_ratios, out=gradients)[active_set] = 0
        candidates = np.flatnonzero(gradients > penalty)
        if not len(candidates):
            return (
                feature_ids[active_set[weights != 0]],
                weights[weights != 0],
                thresholds,
            )
        new_features = candidates[
            np.argsort(-gradients[candidates], kind="stable")[
                : max(_MAX_NEW_ACTIVE_FEATURES, len(active_set))
            ]
        ]
        active_set = np.append(active_set, new_features)
        weights = np.append(weights, np.zeros(len(new_features)))

        is_active = np.isin(examples.features, active_set, kind="table")
        sort_order = np.argsort(active_set)
        active_indices = sort_order[
            np.searchsorted(active_set, examples.features[is_active], sorter=sort_order)
        ]
        active_examples = TrainingExamples(
            examples.owners[is_active].astype(np.int64), active_indices, examples.levels
        )
        weights, thresholds = _run_proximal_gradient_descent(
            active_examples, weights, thresholds, penalty / log_ratios[active_set]
        )
        scores = np.bincount(
            active_examples.owners, weights[active_examples.features], len(scores)
        )


def max_log_count_ratios(examples: TrainingExamples) -> np.ndarray:
    """Return each feature's maximum absolute log-count ratio (Wang and Manning, 2012) across all thresholds.

    A rare word that appears only in low-rated texts scores high. A common word scores near zero, even if it
    happens to fit the residuals of a small sample.
    """
    total_counts = np.bincount(examples.features)
    max_log_ratios = np.zeros(len(total_counts))
    for level in range(examples.levels.max()):
        lower_counts = np.bincount(
            examples.features[(examples.levels <= level)[examples.owners]],
            minlength=len(total_counts),
        )
        prior = (lower_counts.sum() + 1) / (total_counts.sum() + 2)
        ratios = (lower_counts / prior + _SMOOTHING_COUNT) / (
            (total_counts - lower_counts) / (1 - prior) + _SMOOTHING_COUNT
        )
        np.maximum(max_log_ratios, np.abs(np.log(ratios)), out=max_log_ratios)
    return max_log_ratios


def _loss_and_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to the scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    gaps = np.diff(cutpoints)
    if gaps.min() <= 0:
        return np.inf, np.zeros_like(scores), np.zeros_like(thresholds)
    logit_below = cutpoints[levels] - scores
    logit_above = scores - cutpoints[levels + 1]
    level_counts = np.bincount(levels)
    loss = (
        np.logaddexp(0, logit_below).sum()
        + np.logaddexp(0, logit_above).sum()
        - level_counts @ np.log(-np.expm1(-gaps))
    )
    prob_below = sigmoid(logit_below)
    prob_above = sigmoid(logit_above)
    gap_grad = level_counts * np.exp(-gaps) / -np.expm1(-gaps)
    threshold_grad = (np.bincount(levels, prob_below) + gap_grad)[1:] - (
        np.bincount(levels, prob_above) + gap_grad
    )[:-1]
    return loss, prob_above - prob_below, threshold_grad


def _run_proximal_gradient_descent(
    examples: TrainingExamples,
    weights: np.ndarray,
    thresholds: np.ndarray,
    weight_penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run accelerated proximal gradient descent, backtracking on steps that would break the threshold ordering."""
    num_weights = len(weights)

    def evaluate_smooth_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(
            examples.owners, params[examples.features], len(examples.levels)
        )
        loss, score_grad, threshold_grad = _loss_and_gradients(
            scores, params[num_weights:], examples.levels
        )
        return loss, np.append(
            np.bincount(examples.features, score_grad[examples.owners], num_weights),
            threshold_grad,
        )

    scale = np.append(
        np.bincount(examples.features, minlength=num_weights),
        np.full(len(thresholds), len(examples.levels)),
    )
    penalties = np.append(weight_penalties, np.zeros(len(thresholds)))
    params = prev_params = np.append(weights, thresholds)
    objective = evaluate_smooth_loss(params)[0] + penalties @ np.abs(params)
    lipschitz = 1.0
    momentum_steps = 0
    while True:
        lookahead = params + momentum_steps / (momentum_steps + 3) * (
            params - prev_params
        )
        loss, gradient = evaluate_smooth_loss(lookahead)
        lipschitz *= 0.8
        while True:
            prox_input = lookahead - gradient / (lipschitz * scale)
            trial_params = np.sign(prox_input) * np.maximum(
                np.abs(prox_input) - penalties / (lipschitz * scale), 0
            )
            step = trial_params - lookahead
            trial_loss = evaluate_smooth_loss(trial_params)[0]
            if (
                trial_loss
                <= loss + gradient @ step + lipschitz / 2 * (scale @ step**2) + 1e-9
            ):
                break
            lipschitz *= 2
        gain = objective - (trial_loss + penalties @ np.abs(trial_params))
        if gain > 0:
            prev_params, params, objective = params, trial_params, objective - gain
        if gain > min(_RELATIVE_GAIN * objective, _ABSOLUTE_GAIN):
            momentum_steps += 1
        elif momentum_steps:
            momentum_steps = 0
        else:
            return params[:num_weights], params[num_weights:]
