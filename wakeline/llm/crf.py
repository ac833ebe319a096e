"""Batched forward-backward algorithm for a linear-chain conditional random field."""

from itertools import pairwise

import numpy as np

from wakeline.llm.words import time_major_order


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-element label marginals and expected transition counts.

    ``emissions`` has one row of label scores per element of the sequences delimited by
    ``offsets``, and ``transitions[a, b]`` scores label ``b`` after ``a``. Messages are rescaled at
    each step, so the computation is numerically stable for any sequence length.
    """
    order, step_offsets = time_major_order(offsets)
    spans = list(pairwise(step_offsets.tolist()))
    ones = np.ones((emissions.shape[1], 1))
    exp_transitions = np.exp(transitions - transitions.max(), dtype=np.float64)
    exp_emissions = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
    )[order]

    forward = np.empty_like(exp_emissions)
    prev_start = None
    for start, end in spans:
        prior = (
            1.0
            if prev_start is None
            else forward[prev_start : prev_start + end - start] @ exp_transitions
        )
        exp_emissions[start:end] /= (prior * exp_emissions[start:end]) @ ones
        forward[start:end], prev_start = prior * exp_emissions[start:end], start

    backward = np.ones_like(exp_emissions)
    pairwise_sums = np.zeros_like(exp_transitions)
    for (prev_start, _), (start, end) in reversed(list(pairwise(spans))):
        prev_rows = slice(prev_start, prev_start + end - start)
        weighted_backward = exp_emissions[start:end] * backward[start:end]
        backward[prev_rows] = weighted_backward @ exp_transitions.T
        pairwise_sums += forward[prev_rows].T @ weighted_backward

    marginals = np.empty_like(exp_emissions)
    marginals[order] = forward * backward
    return marginals, pairwise_sums * exp_transitions
