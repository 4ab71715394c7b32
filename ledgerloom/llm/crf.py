"""Two-state linear-chain conditional random fields over many sequences at once.

A position's emission is the score of state 1 over state 0. Messages between neighbours are single
log-odds, so a pass over all sequences of a batch is one recurrence that restarts where a sequence
begins. It runs in lanes side by side; a lane whose neighbour arrives with other odds is run again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANE = 512
CLOSE = 1e-9


@dataclass(frozen=True)
class Links:
    """Scores of a move from each state to each state, and of beginning in state 1 over state 0."""

    moves: tuple[tuple[float, float], tuple[float, float]]
    begin: float


def sweep(emit: np.ndarray, restart: np.ndarray, begin: float, moves: np.ndarray, plus) -> np.ndarray:
    """odds[t] = emit[t] + (begin if restart[t] else the message from odds[t - 1])."""
    lanes = max(1, -(-len(emit) // LANE))
    shape = lambda x, fill: np.ascontiguousarray(
        np.concatenate([x, np.full(lanes * LANE - len(x), fill, x.dtype)]).reshape(lanes, LANE).T
    )
    e, new = shape(emit, 0), shape(restart, True)
    (m00, m01), (m10, m11) = moves
    out = np.empty_like(e)

    def step(t: int, odds: np.ndarray, of) -> np.ndarray:
        message = plus(m01, m11 + odds) - plus(m00, m10 + odds)
        return e[t, of] + np.where(new[t, of], begin, message)

    odds = np.zeros(lanes)
    for t in range(LANE):
        odds = out[t] = step(t, odds, slice(None))
    entry = np.zeros(lanes)
    while len(again := np.flatnonzero(np.abs(out[-1, :-1] - entry[1:]) > CLOSE) + 1):
        entry[again] = odds = out[-1, again - 1]
        for t in range(LANE):
            odds = step(t, odds, again)
            differ = np.abs(odds - out[t, again]) > CLOSE
            again, odds = again[differ], odds[differ]
            if not len(again):
                break
            out[t, again] = odds
    return out.T.ravel()[: len(emit)]


def log_odds(emit: np.ndarray, first: np.ndarray, links: Links, best: bool = False) -> np.ndarray:
    """Log-odds of state 1 at each position by forward-backward. With ``best``, the score of the best
    labelling with state 1 there over the best one with state 0, so that its sign is the Viterbi label.
    ``first`` marks where sequences begin."""
    if not len(emit):
        return np.zeros(0)
    plus = np.maximum if best else np.logaddexp
    moves = np.array(links.moves)
    forward = sweep(emit, first, links.begin, moves, plus)
    last = np.append(first[1:], True)
    backward = sweep(emit[::-1], last[::-1], 0.0, moves.T, plus)[::-1]
    return forward + backward - emit


def fit(
    features: np.ndarray, labels: np.ndarray, first: np.ndarray, rounds: int = 60, decay: float = 1e-4
) -> tuple[np.ndarray, Links]:
    """Weights of each feature column and link scores that make ``labels`` likely, by gradient steps.

    ``features`` is a matrix of positions by features. Link scores start from the counts of label
    pairs and stay; the weights are fitted given them.
    """
    pairs = np.ones((2, 2))
    inner = ~first[1:]
    np.add.at(pairs, (labels[:-1][inner], labels[1:][inner]), 1)
    share = pairs / pairs.sum(axis=1, keepdims=True)
    begin = (labels[first].sum() + 1) / (first.sum() + 2)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    # Emissions carry the evidence of a position alone, so the links are taken relative to the prior.
    odds = np.log(prior / (1 - prior))
    moves = np.log(share) - np.array([0.0, odds])
    links = Links(tuple(map(tuple, moves.tolist())), float(np.log(begin / (1 - begin)) - odds))
    weights, size = np.zeros(features.shape[1]), np.zeros(features.shape[1])
    trend = np.zeros(features.shape[1])
    for k in range(1, rounds + 1):
        odds = log_odds(features @ weights, first, links)
        slope = features.T @ (labels - 1 / (1 + np.exp(-np.clip(odds, -500, 500)))) / len(labels) - decay * weights
        trend, size = 0.9 * trend + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights = weights + 0.3 * (trend / (1 - 0.9**k)) / (np.sqrt(size / (1 - 0.99**k)) + 1e-9)
    return weights, links
