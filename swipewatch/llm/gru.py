"""Forward and backward passes of a bidirectional GRU (Cho et al., 2014) with attention pooling.

Inputs have shape (position, feature, window), and both directions are stacked into one array.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "bias": np.zeros(1, np.float32),
    }


def run(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Run the forward pass, returning one logit per window and a backward function.

    ``attention_mask`` is true at positions that may be attended to. The backward function takes the
    loss gradient with respect to the logits and returns the weight and input gradients.
    """
    seq_len, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
    cache = []
    for t in range(seq_len):
        x_proj = weights["input"] @ bidir_inputs[t] + weights["gate_bias"]
        h_proj = weights["recurrent"] @ states[t]
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        update, reset, h_proj_cand = (
            gates[:, :hidden_size],
            gates[:, hidden_size:],
            h_proj[:, 2 * hidden_size :],
        )
        candidate = np.tanh(x_proj[:, 2 * hidden_size :] + reset * h_proj_cand)
        states[t + 1] = candidate + update * (states[t] - candidate)
        cache.append((update, reset, h_proj_cand, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attn_scores = np.where(attention_mask, weights["attention"] @ outputs, -1e4)
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    step_logits = weights["output"] @ outputs
    pooled = (attn_weights * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_step_logits = grad_logits * attn_weights
        grad_attn_scores = grad_step_logits * (step_logits - pooled) * attention_mask
        grad_outputs = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"][:, None] * grad_attn_scores[:, None]
        )
        grad_states = np.stack(
            [grad_outputs[:, :hidden_size], grad_outputs[::-1, hidden_size:]], axis=1
        )
        grad_x_proj, grad_h_proj = np.empty(
            (2, seq_len, 2, 3 * hidden_size, batch_size), inputs.dtype
        )
        grad_next = 0
        for t, (update, reset, h_proj_cand, candidate) in reversed(
            list(enumerate(cache))
        ):
            grad_state = grad_states[t] + grad_next
            grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
            grad_update = grad_state * (states[t] - candidate) * update * (1 - update)
            grad_reset = grad_candidate * h_proj_cand * reset * (1 - reset)
            np.concatenate(
                [grad_update, grad_reset, grad_candidate], axis=1, out=grad_x_proj[t]
            )
            np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset],
                axis=1,
                out=grad_h_proj[t],
            )
            grad_next = grad_state * update + weights["recurrent"].mT @ grad_h_proj[t]

        grad_bidir_inputs = weights["input"].mT @ grad_x_proj
        gradients = {
            "input": (grad_x_proj @ bidir_inputs.mT).sum(axis=0),
            "recurrent": (grad_h_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": grad_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tn,tfn->f", grad_attn_scores, outputs),
            "output": np.einsum("tn,tfn->f", grad_step_logits, outputs),
            "bias": grad_logits.sum(keepdims=True),
        }
        return gradients, grad_bidir_inputs[:, 0] + grad_bidir_inputs[::-1, 1]

    return pooled + weights["bias"], backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self._square = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.01 * (gradient * gradient - self._square[name])
            first_moment = self._mean[name] / (1 - 0.9**self._steps)
            second_moment = self._square[name] / (1 - 0.99**self._steps)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
