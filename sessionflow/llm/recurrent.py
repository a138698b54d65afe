"""A bidirectional GRU (Cho et al., 2014) with attention pooling to one logit per sequence.

Inputs have shape (steps, batch, features), and `mask` marks the time steps that can be attended
to. Hidden states are stored as (units, batch) so that each gate is contiguous in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from sessionflow.llm.boosting import sigmoid

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    state: np.ndarray
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray


def initial_weights(n_features: int, units: int, rng: np.random.Generator) -> Weights:
    weights = {
        "input": rng.normal(0, n_features**-0.5, (2, 3 * units, n_features)),
        "recurrent": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "gate_bias": np.zeros((2, 3 * units, 1)),
        "attention": rng.normal(0, units**-0.5, 2 * units),
        "output": rng.normal(0, units**-0.5, 2 * units),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    states = [
        [step.state for step in _gru_forward(weights, d, inputs)] for d in range(2)
    ]
    return _attention_pool(weights, _concat_directions(states), mask)[0]


def gradients(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the loss with respect to the weights and the inputs.

    `loss_grad_fn` takes the logits and returns the gradient of the loss with respect to them.
    """
    caches = [list(_gru_forward(weights, d, inputs)) for d in range(2)]
    states = _concat_directions([[step.state for step in cache] for cache in caches])
    pooled_logits, attention, step_logits = _attention_pool(weights, states, mask)

    grad_logits = loss_grad_fn(pooled_logits).astype(pooled_logits.dtype)
    grad_step_logits = attention * grad_logits
    grad_scores = grad_step_logits * (
        step_logits - (attention * step_logits).sum(axis=0)
    )
    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["bias"] += grad_logits.sum()
    grad_states = np.zeros_like(states)
    for name, grad_proj in (("output", grad_step_logits), ("attention", grad_scores)):
        grads[name] += np.einsum("tub,tb->u", states, grad_proj)
        grad_states += weights[name][:, None] * grad_proj[:, None]

    grad_inputs = np.zeros_like(inputs)
    for d, grad_h in enumerate(np.split(grad_states, 2, axis=1)):
        order = _DIRECTIONS[d]
        grad_x_proj, grad_h_proj = _gru_backward(
            weights["recurrent"][d], caches[d], grad_h[order]
        )
        prev_states = np.stack([step.before for step in caches[d]])
        grads["input"][d] = (grad_x_proj @ inputs[order]).sum(axis=0)
        grads["recurrent"][d] = (grad_h_proj @ prev_states.mT).sum(axis=0)
        grads["gate_bias"][d, :, 0] = grad_x_proj.sum(axis=(0, 2))
        grad_inputs[order] += grad_x_proj.mT @ weights["input"][d]
    return grads, grad_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = dict.fromkeys(weights, 0)
        self._squares = dict.fromkeys(weights, 0)

    def step(self, grads: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * grad
            self._squares[name] = 0.99 * self._squares[name] + 0.01 * grad**2
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-6)
            )


def _gru_forward(
    weights: Weights, direction: int, inputs: np.ndarray
) -> Iterator[_StepCache]:
    units = weights["recurrent"].shape[-1]
    state = np.zeros((units, inputs.shape[1]), inputs.dtype)
    for features in inputs[_DIRECTIONS[direction]]:
        x_proj = (
            weights["input"][direction] @ features.T + weights["gate_bias"][direction]
        )
        h_proj = weights["recurrent"][direction] @ state
        gates = sigmoid(x_proj[:-units] + h_proj[:-units])
        update, reset = gates[:units], gates[units:]
        candidate = np.tanh(x_proj[-units:] + reset * h_proj[-units:])
        prev_state = state
        state = candidate + update * (state - candidate)
        yield _StepCache(state, prev_state, update, reset, candidate, h_proj[-units:])


def _gru_backward(
    recurrent_weights: np.ndarray, cache: list[_StepCache], grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time to get per-step gradients of the input and hidden projections."""
    grad_x_proj, grad_h_proj, grad_carry = [], [], 0
    for step, grad_output in zip(cache[::-1], grad_states[::-1], strict=True):
        grad_h = grad_output + grad_carry
        grad_candidate = grad_h * (1 - step.update) * (1 - step.candidate**2)
        grad_update = (
            grad_h * (step.before - step.candidate) * step.update * (1 - step.update)
        )
        grad_reset = grad_candidate * step.recalled * step.reset * (1 - step.reset)
        grad_x_proj.append(np.concatenate([grad_update, grad_reset, grad_candidate]))
        grad_h_proj.append(
            np.concatenate([grad_update, grad_reset, grad_candidate * step.reset])
        )
        grad_carry = grad_h * step.update + recurrent_weights.T @ grad_h_proj[-1]
    return np.stack(grad_x_proj[::-1]), np.stack(grad_h_proj[::-1])


def _concat_directions(states: list[list[np.ndarray]]) -> np.ndarray:
    forward, backward = states
    interleaved = np.stack(
        [state for pair in zip(forward, backward[::-1]) for state in pair]
    )
    return interleaved.reshape(len(forward), -1, interleaved.shape[-1])


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pooled logits, the attention weights and the per-step logits."""
    scores, step_logits = (
        np.stack([weights["attention"], weights["output"]]) @ states
    ).swapaxes(0, 1)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (
        (attention * step_logits).sum(axis=0) + weights["bias"],
        attention,
        step_logits,
    )
