"""A NumPy bidirectional LSTM with a linear-chain CRF output layer (Lample et al., 2016).

Arrays are time-major with the batch (window) axis last, so each step operates on contiguous rows.
Both directions are computed in one matrix product. Tags use BIO encoding: 0 is O, and entity type
``k`` has B tag ``2k + 1`` and I tag ``2k + 2``. A window may begin and end inside a span.
"""

from collections.abc import Iterable

import numpy as np

_FORBIDDEN_SCORE = np.float32(-1e4)


class LstmCrf:
    """Sequence tagger for windows of symbols, given as an array of shape (time, window)."""

    def __init__(
        self, n_symbols: int, n_kinds: int, width: int, embedding: int, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        n_tags = 2 * n_kinds + 1
        self._width = width
        # Each direction's input is its previous hidden state, the symbol embedding and a bias term.
        # Gate order: input, forget, output, cell candidate.
        weight_specs = {
            "embedding": (1.0, (embedding, n_symbols)),
            "gates": (0.2, (2, 4 * width, width + embedding + 1)),
            "output": (0.2, (2, n_tags, width)),
            "bias": (0.0, (n_tags, 1)),
            "transitions": (0.0, (n_tags, n_tags)),
        }
        self.weights = {
            name: rng.normal(0, scale, shape).astype(np.float32)
            for name, (scale, shape) in weight_specs.items()
        }
        self.weights["gates"][:, width : 2 * width, -1] += 1
        self.weights["bias"][0] = 3
        from_tag, to_tag = np.indices((n_tags, n_tags))
        is_continuation = (to_tag > 0) & (to_tag % 2 == 0)
        self._grammar = _FORBIDDEN_SCORE * (
            is_continuation & ((from_tag + 1) // 2 != to_tag // 2)
        )

    def decode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run Viterbi decoding. Return indices of windows with spans, their tags and per-tag gains.

        A span's gains sum to its score improvement over tagging the whole span as O.
        """
        emissions = self._emissions(self._run(symbols))
        transitions = self._moves()
        best = emissions.copy()
        scratch = np.empty((len(transitions), *emissions.shape[1:]), transitions.dtype)
        for t in range(1, len(best)):
            best[t] += np.add(
                best[t - 1][:, None], transitions[:, :, None], out=scratch
            ).max(0)

        # Skip backtracking for windows whose best path is all O tags.
        stays_outside = (
            best[:-1, 0] + transitions[0, 0] + emissions[1:, 0] >= best[1:, 0]
        )
        windows = np.flatnonzero(~stays_outside.all(0) | (best[-1].argmax(0) > 0))
        best, tags = best[:, :, windows], np.zeros((len(best), len(windows)), np.int64)
        tags[-1] = best[-1].argmax(0)
        for t in reversed(range(len(best) - 1)):
            tags[t] = (best[t] + transitions[:, tags[t + 1]]).argmax(0)

        gains = (
            emissions[np.arange(len(tags))[:, None], tags, windows]
            - emissions[:, 0, windows]
        )
        transition_gains = transitions[tags[:-1], tags[1:]] - transitions[0, 0]
        gains[1:] += transition_gains * (tags[1:] > 0)
        gains[:-1] += transition_gains * (tags[1:] == 0)
        return windows, tags, gains

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step with gradient clipping for each batch of symbols and tags."""
        first_moments, second_moments = (
            {name: 0.0 for name in self.weights} for _ in range(2)
        )
        for step, (lr, (symbols, tags)) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            _, gradients = self.loss_and_gradients(symbols, tags)
            norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients.values())
            )
            for name, gradient in gradients.items():
                gradient = gradient / max(1.0, norm / 5)
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * np.square(
                    gradient
                )
                rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-7
                self.weights[name] -= lr * first_moments[name] / (1 - 0.9**step) / rms

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the batch's mean negative log-likelihood and its gradient for each weight."""
        width, cache = self._width, []
        inputs = self._run(symbols, cache)
        loss, d_emissions, d_transitions = _crf_gradients(
            self._emissions(inputs), self._moves(), tags
        )
        d_by_direction = np.stack([d_emissions, d_emissions[::-1]], axis=1)
        d_outputs = self.weights["output"].swapaxes(1, 2) @ d_by_direction

        transposed_weights = self.weights["gates"].swapaxes(1, 2).copy()
        d_gates = np.empty((len(symbols), *cache[0][0].shape), inputs.dtype)
        d_inputs, d_cell = np.zeros_like(inputs), 0
        for t, (gates, prev_cell, tanh_cell) in reversed(list(enumerate(cache))):
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, 4, width, -1
            ).swapaxes(0, 1)
            d_hidden = d_outputs[t] + d_inputs[t + 1, :, :width]
            d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell**2)
            d_sigmoids = d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell
            sigmoids = gates[:, : 3 * width]
            d_gates[t, :, : 3 * width] = np.hstack(d_sigmoids) * (
                2 * sigmoids * (1 - sigmoids)
            )
            d_gates[t, :, 3 * width :] = d_cell * input_gate * (1 - candidate**2)
            d_inputs[t], d_cell = transposed_weights @ d_gates[t], d_cell * forget_gate

        d_embedded = d_inputs[:-1, 0, width:-1] + d_inputs[-2::-1, 1, width:-1]
        n_symbols = self.weights["embedding"].shape[1]
        rows = d_embedded.swapaxes(0, 1).reshape(-1, symbols.size)
        return loss, {
            "embedding": np.stack(
                [np.bincount(symbols.ravel(), row, n_symbols) for row in rows]
            ),
            "gates": (d_gates @ inputs[:-1].swapaxes(2, 3)).sum(0),
            "output": (d_by_direction @ inputs[1:, :, :width].swapaxes(2, 3)).sum(0),
            "bias": d_emissions.sum((0, 2))[:, None],
            "transitions": d_transitions,
        }

    def _run(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run both directions and return each step's input, including the previous hidden state."""
        width = self._width
        weights = self.weights["gates"]
        n_steps, n_windows = symbols.shape
        inputs = np.empty((n_steps + 1, 2, weights.shape[2], n_windows), weights.dtype)
        embedded = self.weights["embedding"].take(symbols, axis=1).swapaxes(0, 1)
        inputs[:-1, 0, width:-1], inputs[:-1, 1, width:-1] = embedded, embedded[::-1]
        inputs[0, :, :width], inputs[:, :, -1] = 0, 1

        gates = np.empty((2, 4 * width, n_windows), weights.dtype)
        sigmoids = gates[:, : 3 * width]
        cell = np.zeros_like(gates[:, :width])
        input_gate, forget_gate, output_gate, candidate = gates.reshape(
            2, 4, width, -1
        ).swapaxes(0, 1)
        for t in range(n_steps):
            np.tanh(np.matmul(weights, inputs[t], out=gates), out=gates)
            sigmoids *= 0.5
            sigmoids += 0.5
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            tanh_cell = np.tanh(cell)
            np.multiply(output_gate, tanh_cell, out=inputs[t + 1, :, :width])
            if cache is not None:
                cache.append((gates.copy(), prev_cell, tanh_cell))
        return inputs

    def _emissions(self, inputs: np.ndarray) -> np.ndarray:
        forward_weights, backward_weights = self.weights["output"]
        emissions = forward_weights @ inputs[1:, 0, : self._width]
        emissions += backward_weights @ inputs[:0:-1, 1, : self._width]
        emissions += self.weights["bias"]
        return emissions

    def _moves(self) -> np.ndarray:
        return self.weights["transitions"] + self._grammar


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its gradients (expected minus observed counts) by forward-backward."""
    n_steps, n_windows = tags.shape
    potentials = np.exp(emissions, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = potentials.copy()
    scales = np.empty((n_steps, 1, n_windows))
    for t in range(n_steps):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(0)
        forward[t] /= scales[t]
    potentials /= scales
    backward = np.ones_like(forward)
    for t in reversed(range(n_steps - 1)):
        backward[t] = exp_transitions @ (potentials[t + 1] * backward[t + 1])

    observed = np.arange(n_steps)[:, None], tags, np.arange(n_windows)
    d_emissions = forward * backward
    d_emissions[observed] -= 1
    d_transitions = exp_transitions * (
        forward[:-1] @ (potentials * backward)[1:].swapaxes(1, 2)
    ).sum(0)
    np.subtract.at(d_transitions, (tags[:-1], tags[1:]), 1)
    loss = (
        np.log(scales).sum()
        - emissions[observed].sum()
        - transitions[tags[:-1], tags[1:]].sum()
    )
    return (
        loss / n_windows,
        (d_emissions / n_windows).astype(emissions.dtype),
        d_transitions / n_windows,
    )
