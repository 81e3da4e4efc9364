"""A linear-chain conditional random field that tells content lines from boilerplate.

Each line has a set of active features.  The field scores a text's labels
(0 content, 1 boilerplate) by the weights of the features of lines labelled 1
and by how labels follow each other; Viterbi decoding finds the best labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LineField:
    weights: list[float]  # by feature
    steps: list[list[float]]  # from one label to the next

    def decode(self, lines: list[list[int]]) -> list[int]:
        """The best labels for the lines of one text."""
        (stay, leave), (back, remain) = self.steps
        weights = self.weights
        content, boilerplate = 0.0, sum([weights[f] for f in lines[0]]) if lines else 0.0
        came_from = []
        for active in lines[1:]:
            to_content, to_boilerplate = content + stay < boilerplate + back, content + leave < boilerplate + remain
            came_from.append((to_content, to_boilerplate))
            content, boilerplate = (
                boilerplate + back if to_content else content + stay,
                (boilerplate + remain if to_boilerplate else content + leave) + sum([weights[f] for f in active]),
            )
        labels = [int(boilerplate > content)] if lines else []
        for before in reversed(came_from):
            labels.append(int(before[labels[-1]]))
        return labels[::-1]


def fit(texts: list[list[list[int]]], labels: list[list[int]], n_features: int, rounds: int = 80, decay: float = 1e-3) -> LineField:
    """Maximises the labels' conditional likelihood by gradient steps (Adam) over all texts at once."""
    order = sorted((i for i in range(len(texts)) if texts[i]), key=lambda i: -len(texts[i]))
    if not order:
        return LineField([0.0] * n_features, [[0.0, 0.0], [0.0, 0.0]])
    lengths = np.array([len(texts[i]) for i in order])
    longest = int(lengths[0])
    active = np.zeros((longest, len(order), n_features), np.float32)
    wanted = np.zeros((longest, len(order)), np.int64)
    for n, i in enumerate(order):
        for t, features in enumerate(texts[i]):
            active[t, n, features] = 1
        wanted[: lengths[n], n] = labels[i]
    live = [int(np.searchsorted(-lengths, -t)) for t in range(longest)]  # texts longer than t; longest first
    seen = np.zeros(n_features + 4)
    for t, n in enumerate(live):
        seen[:n_features] += wanted[t, :n] @ active[t, :n]
        if t:
            seen[n_features:] += np.bincount(2 * wanted[t - 1, :n] + wanted[t, :n], minlength=4)
    theta, first, second = np.zeros(n_features + 4), np.zeros(n_features + 4), np.zeros(n_features + 4)
    for round_ in range(1, rounds + 1):
        steps = theta[n_features:].reshape(2, 2)
        gains = np.zeros((longest, len(order), 2))
        gains[:, :, 1] = active @ theta[:n_features]
        forward, backward = gains.copy(), np.zeros_like(gains)
        for t in range(1, longest):
            n = live[t]
            forward[t, :n] += np.logaddexp(*(forward[t - 1, :n, a, None] + steps[a] for a in (0, 1)))
        for t in range(longest - 2, -1, -1):
            n = live[t + 1]
            after = backward[t + 1, :n] + gains[t + 1, :n]
            backward[t, :n] = np.logaddexp(*(after[:, b, None] + steps[:, b] for b in (0, 1)))
        total = np.logaddexp(*(forward[0] + backward[0]).T)
        expected = np.zeros(n_features + 4)
        for t, n in enumerate(live):
            expected[:n_features] += np.exp(forward[t, :n, 1] + backward[t, :n, 1] - total[:n]) @ active[t, :n]
            if t:
                joint = forward[t - 1, :n, :, None] + steps + (gains[t, :n] + backward[t, :n])[:, None]
                expected[n_features:] += np.exp(joint - total[:n, None, None]).sum(0).ravel()
        slope = (seen - expected) / lengths.sum() - decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.2 * (first / (1 - 0.9**round_)) / (np.sqrt(second / (1 - 0.99**round_)) + 1e-8)
    return LineField(theta[:n_features].tolist(), theta[n_features:].reshape(2, 2).tolist())
