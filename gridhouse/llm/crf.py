"""A binary linear-chain conditional random field, vectorized over many sequences.

A tag sequence's score is the sum of the emissions of tokens tagged 1, plus a transition score for
each 1-to-1 transition. For sequences that begin and end outside a span, any transition matrix
reduces to this form.
"""

from collections.abc import Callable

import numpy as np

_MAX_EMISSION = 30.0


def forward_backward(
    emissions: np.ndarray, transition_score: float, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals P(tag[t] = 1) and P(tag[t - 1] = tag[t] = 1) for each token.

    The sequences are concatenated, and ``is_start`` marks the first token of each.
    """
    odds = np.exp(emissions.clip(-_MAX_EMISSION, _MAX_EMISSION))
    transition_factor = np.exp(transition_score)
    forward = _forward_odds(odds, transition_factor, is_start)
    backward = _forward_odds(
        odds[::-1], transition_factor, np.roll(is_start, -1)[::-1]
    )[::-1]
    product = forward * backward
    prev_forward = np.where(is_start, 0.0, np.roll(forward, 1))
    pair_weight = prev_forward * transition_factor * backward
    return product / (product + odds), pair_weight / (
        1 + prev_forward + backward + pair_weight
    )


def maximize_rprop(
    gradient: Callable[[np.ndarray], np.ndarray], initial_params: np.ndarray, steps: int
) -> np.ndarray:
    """Maximize a concave function by resilient propagation (Rprop), without a learning rate."""
    params = initial_params.astype(float)
    step_size = np.full(len(initial_params), 0.2)
    prev_sign = np.zeros(len(initial_params))
    for _ in range(steps):
        grad_sign = np.sign(gradient(params))
        agreement = grad_sign * prev_sign
        step_size = np.minimum(
            step_size * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        prev_sign = np.where(agreement < 0, 0, grad_sign)
        params += prev_sign * step_size
    return params


def _forward_odds(
    odds: np.ndarray, transition_factor: float, is_start: np.ndarray
) -> np.ndarray:
    """Return the forward odds of tag 1: x = odds * (transition_factor * x' + 1) / (x' + 1)."""
    has_prev = (~is_start).astype(float)
    return _solve_recurrence(odds * transition_factor * has_prev, odds, has_prev)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return every x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1), starting from 0.

    Two consecutive steps compose into one of the same form, so each recursion halves the sequence.
    """
    if len(a) < 2:
        return b
    (a0, a1), (b0, b1), (c0, c1) = (
        (coeffs[:-1:2], coeffs[1::2]) for coeffs in (a, b, c)
    )
    scale = 1 / (c1 * b0 + 1)
    values = np.empty(len(a))
    values[0] = b[0]
    values[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    prev_values = values[1:-1:2]
    values[2::2] = (a[2::2] * prev_values + b[2::2]) / (c[2::2] * prev_values + 1)
    return values
