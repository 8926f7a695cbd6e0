"""A small causal self-attention model over token classes, in numpy.

The logits for the next class are a row of a table for the last class plus
what one attention head gathers from the classes before it. Long sequences
are scored in overlapping windows; each position is scored once, in the
window where it has the most context.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np

from dfelake.functions.shipping import ship_by_value

WIDTH = 16
OVERLAP = 4
PARTS = ("query", "key", "value", "out", "distance", "table")


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over sequences that lie one after another.

    Returns the places of each window's tokens and which of them are scored
    there. Places past a sequence's end repeat its last one, unscored.
    """
    step = WIDTH - OVERLAP
    counts = 1 + np.maximum(0, -(-(lengths - WIDTH) // step))
    starts = np.repeat(np.cumsum(lengths) - lengths, counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = nth[:, None] * step + np.arange(WIDTH)
    ends = np.repeat(lengths, counts)[:, None]
    scored = (at < ends) & ((np.arange(WIDTH) >= OVERLAP) | (nth[:, None] == 0))
    return starts[:, None] + np.minimum(at, ends - 1), scored


def _attend(model: dict[str, np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Attention weights and gathered values for a batch of windows."""
    weights = model["query"].take(ids, axis=0) @ model["key"].take(ids, axis=0).transpose(0, 2, 1)
    weights += model["distance"]
    # Less each place's score for itself, so that no sum is near zero.
    weights -= weights.diagonal(axis1=1, axis2=2).copy()[:, :, None]
    np.exp(np.minimum(weights, 80, out=weights), out=weights)
    weights /= (weights.reshape(-1, WIDTH) @ np.ones(WIDTH, dtype=np.float32)).reshape(len(ids), WIDTH, 1)
    return weights, weights @ model["value"].take(ids, axis=0)


def _exp_logits(model: dict[str, np.ndarray], last: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """The exponential of each class's logit. Logits stay near log probabilities, far from overflow."""
    logits = drawn @ model["out"]
    logits += model["table"].take(last, axis=0)
    return np.exp(logits, out=logits)


def new_model(pairs: np.ndarray, size: int = 16, seed: int = 5) -> dict[str, np.ndarray]:
    """A model whose table starts from smoothed counts of class pairs."""
    random, classes = np.random.default_rng(seed), len(pairs)
    single = (pairs.sum(axis=0) + 1.0) / (pairs.sum() + classes)
    table = np.log((pairs + 20 * single) / (pairs.sum(axis=1, keepdims=True) + 20))
    model = {name: random.normal(0, 0.1, (classes, size)) for name in ("query", "key", "value")}
    model |= {"out": random.normal(0, 0.1, (size, classes)), "table": table}
    # Later places are masked; the mask takes no gradient.
    model["distance"] = np.where(np.tri(WIDTH, dtype=bool), 0.0, -1e9)
    return {name: part.astype(np.float32) for name, part in model.items()}


def _by_class(ids: np.ndarray, slopes: np.ndarray, classes: int) -> np.ndarray:
    """Sums of the rows of ``slopes`` by class."""
    order = np.argsort(ids, kind="stable")
    found, starts = np.unique(ids[order], return_index=True)
    sums = np.zeros((classes, slopes.shape[1]), dtype=np.float32)
    sums[found] = np.add.reduceat(slopes[order], starts)
    return sums


def _gradients(model: dict[str, np.ndarray], ids: np.ndarray, after: np.ndarray, scored: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean loss, in the order of ``PARTS``."""
    classes, size = model["query"].shape
    weights, gathered = _attend(model, ids)
    last, drawn, wanted = ids[scored], gathered[scored], after[scored]
    wrong = _exp_logits(model, last, drawn)
    wrong *= (1 / (len(wanted) * (wrong @ np.ones(classes, dtype=np.float32))))[:, None]
    wrong[np.arange(len(wanted)), wanted] -= np.float32(1 / len(wanted))
    to_gathered = np.zeros_like(gathered)
    to_gathered[scored] = wrong @ model["out"].T
    to_scores = to_gathered @ model["value"].take(ids, axis=0).transpose(0, 2, 1)
    # What a place gathers, times its slope, is the mean slope of its weights.
    to_scores -= (to_gathered * gathered).sum(axis=2, keepdims=True)
    to_scores *= weights
    read = (
        to_scores @ model["key"].take(ids, axis=0),
        to_scores.transpose(0, 2, 1) @ model["query"].take(ids, axis=0),
        weights.transpose(0, 2, 1) @ to_gathered,
    )
    by_class = _by_class(ids.ravel(), np.concatenate(read, axis=2).reshape(-1, 3 * size), classes)
    distance = to_scores.sum(axis=0) * np.tri(WIDTH, dtype=np.float32)
    return [*np.split(by_class, 3, axis=1), drawn.T @ wrong, distance, _by_class(last, wrong, classes)]


def trained(
    model: dict[str, np.ndarray], texts: Iterable[tuple[np.ndarray, np.ndarray]], batch: int = 64, seed: int = 5
) -> tuple[dict[str, np.ndarray], int]:
    """The model after one pass over every place of the texts, and the number of places.

    ``texts`` gives the classes of some whole texts, one after another, and
    their lengths. Each text ends with the class that stands before a text.
    """
    random, places, step = np.random.default_rng(seed), 0, 0
    values = np.concatenate([model[name].ravel() for name in PARTS])
    ends = np.cumsum([model[name].size for name in PARTS])[:-1]
    # Views, so that a step over all values changes every part.
    model = {name: part.reshape(model[name].shape) for name, part in zip(PARTS, np.split(values, ends))}
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for after, lengths in texts:
        before = np.roll(after, 1)
        at, scored = windows(lengths)
        order = random.permutation(len(at))
        places += len(after)
        for start in range(0, len(at), batch):
            step += 1
            chosen = order[start : start + batch]
            found = _gradients(model, before[at[chosen]], after[at[chosen]], scored[chosen])
            slope = np.concatenate([part.ravel() for part in found])
            rate = 0.01 / np.sqrt(1 + step / 100)
            mean += np.float32(0.1) * (slope - mean)
            square += np.float32(0.01) * (slope * slope - square)
            fair = np.sqrt(square / np.float32(1 - 0.99**step)) + np.float32(1e-8)
            values -= np.float32(rate / (1 - 0.9**step)) * mean / fair
    return model, places


def log_probs(
    model: dict[str, np.ndarray], ids: np.ndarray, after: np.ndarray, lengths: np.ndarray, first: int, batch: int = 128
) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of each class in ``after``, given the classes in ``ids`` up to its place.

    ``ids`` and ``after`` hold whole sequences of the given lengths, one
    after another. Beside it stands the log probability that any of the
    ``first`` classes follows.
    """
    found, begun = np.empty(len(ids), dtype=np.float32), np.empty(len(ids), dtype=np.float32)
    at, scored = windows(lengths)
    classes = len(model["table"])
    # Sums over the classes that are among the first, and over all.
    sides = np.stack([np.arange(classes) < first, np.ones(classes)], axis=1).astype(np.float32)
    for start in range(0, len(at), batch):
        places, wanted = at[start : start + batch], scored[start : start + batch]
        seen = ids[places]
        _, gathered = _attend(model, seen)
        places = places[wanted]
        likely = _exp_logits(model, seen[wanted], gathered[wanted])
        begins, total = np.log(likely @ sides).T
        right = likely.ravel()[np.arange(len(places)) * classes + after[places]]
        found[places], begun[places] = np.log(right) - total, begins - total
    return found, begun


ship_by_value(sys.modules[__name__])
