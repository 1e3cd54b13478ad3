"""A bidirectional GRU with attention pooling, including its backward pass.

Array axes are ordered by time step, gate, direction, sequence and feature, where applicable. The
backward direction stores its time steps in reverse, so both directions run in a single loop.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]

_UPDATE, _RESET, _CANDIDATE = range(3)


class _Step(NamedTuple):
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Network:
    """Maps a sequence of input embeddings to a single logit."""

    def __init__(self, inputs: int, hidden: int, random: np.random.Generator) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return random.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        self.parameters: Parameters = {
            "input": init_weights(3, 2, inputs, hidden),
            "bias": np.zeros((3, 2, 1, hidden), np.float32),
            "recurrent": 0.5 * init_weights(3, 2, hidden, hidden),
            # Projects each hidden state to an attention score and a value (a per-step logit).
            "readout": init_weights(2, hidden, 2),
            "offset": np.zeros(1, np.float32),
        }

    def logits(
        self, embeddings: np.ndarray, tokens: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return one logit per column of `tokens`, which holds indices into `embeddings`.

        Only time steps where `mask` is true are included in attention pooling.
        """
        outputs = [
            step.state @ self.parameters["readout"]
            for step in self._run(embeddings, tokens)
        ]
        return self._pool(outputs, mask)[0]

    def gradients(
        self,
        embeddings: np.ndarray,
        tokens: np.ndarray,
        mask: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[Parameters, np.ndarray]:
        """Return the mean cross-entropy gradients for the parameters and for `embeddings`."""
        weights = self.parameters
        steps = list(self._run(embeddings, tokens))
        states = np.stack([step.state for step in steps])
        logits, attention, values = self._pool(states @ weights["readout"], mask)

        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        d_values = d_logits * attention
        d_outputs = np.stack(
            [d_values * (values - (logits - weights["offset"])), d_values], axis=-1
        )
        d_outputs = np.stack([d_outputs, d_outputs[::-1]], axis=1)
        d_states = d_outputs @ weights["readout"].mT

        d_input_projs = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_carry = 0
        for step, d_state, d_input_proj in zip(
            steps[::-1], d_states[::-1], d_input_projs[::-1]
        ):
            d_state = d_state + d_carry
            d_candidate = d_state * step.update
            d_input_proj[_UPDATE] = (
                d_candidate * (1 - step.update) * (step.candidate - step.previous)
            )
            d_input_proj[_CANDIDATE] = d_candidate * (1 - step.candidate**2)
            d_input_proj[_RESET] = (
                d_input_proj[_CANDIDATE] * step.recalled * step.reset * (1 - step.reset)
            )
            d_hidden_proj = d_input_proj.copy()
            d_hidden_proj[_CANDIDATE] *= step.reset
            d_recurrent += step.previous.mT @ d_hidden_proj
            d_carry = (
                d_state
                - d_candidate
                + (d_hidden_proj @ weights["recurrent"].mT).sum(axis=0)
            )

        bidirectional_tokens = _stack_bidirectional(tokens)
        d_inputs = (d_input_projs @ weights["input"].mT).sum(axis=1)
        d_embeddings = np.zeros_like(embeddings)
        np.add.at(d_embeddings, tokens, d_inputs[:, 0] + d_inputs[::-1, 1])
        return {
            "input": (embeddings[bidirectional_tokens][:, None].mT @ d_input_projs).sum(
                axis=0
            ),
            "bias": d_input_projs.sum(axis=0).sum(axis=2, keepdims=True),
            "recurrent": d_recurrent,
            "readout": (states.mT @ d_outputs).sum(axis=0),
            "offset": d_logits.sum(keepdims=True),
        }, d_embeddings

    def _run(self, embeddings: np.ndarray, tokens: np.ndarray) -> Iterator[_Step]:
        weights = self.parameters
        # Append a constant feature so that one matrix product applies both weights and bias.
        embeddings = np.column_stack(
            [embeddings, np.ones(len(embeddings), embeddings.dtype)]
        )
        input_weights = np.concatenate([weights["input"], weights["bias"]], axis=2)
        state = np.zeros(
            (2, tokens.shape[1], input_weights.shape[-1]), embeddings.dtype
        )
        for step_tokens in _stack_bidirectional(tokens):
            input_proj = embeddings.take(step_tokens, axis=0) @ input_weights
            hidden_proj = state @ weights["recurrent"]
            update, reset = sigmoid(input_proj[:_CANDIDATE] + hidden_proj[:_CANDIDATE])
            candidate = np.tanh(
                input_proj[_CANDIDATE] + reset * hidden_proj[_CANDIDATE]
            )
            previous = state
            state = state + update * (candidate - state)
            yield _Step(
                previous, update, reset, hidden_proj[_CANDIDATE], candidate, state
            )

    def _pool(
        self, outputs: Iterable[np.ndarray], mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the attention-pooled logits and the per-step attention weights and values.

        The output layer is linear, so pooling its values equals applying it to the pooled states.
        """
        outputs = np.asarray(outputs)
        scores, values = np.moveaxis(outputs[:, 0] + outputs[::-1, 1], -1, 0)
        scores = np.where(mask, scores, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        return (
            (attention * values).sum(axis=0) + self.parameters["offset"],
            attention,
            values,
        )


def _stack_bidirectional(tokens: np.ndarray) -> np.ndarray:
    return np.stack([tokens, tokens[::-1]], axis=1)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Parameters) -> None:
        self._parameters = parameters
        self._moments = {
            name: np.zeros((2, *v.shape), v.dtype) for name, v in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        corrected_rate = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._parameters[name] -= (
                corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
