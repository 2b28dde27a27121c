"""A small causal self-attention language model over subword ids, in numpy.

The next id is drawn from a mixture of learned distributions over the
vocabulary.  Attention over the ids before decides the weights of the mixture,
so a probability needs no sum over the vocabulary.  Texts are scored in
overlapping windows: a window covers two blocks of ids and scores the second,
and all windows of a batch are computed at once behind a causal mask.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

BLOCK = 16
KEY = 16
MIXTURE = 48
_OTHER, _START, _END, _EMPTY, _FIRST = range(5)


class AttentionModel:
    def __init__(self, ids: np.ndarray, opens_word: np.ndarray, seed: int = 0, counts: np.ndarray | None = None):
        """``ids``: the training ids; ``opens_word``: which of the tokenizer's ids begin a word.

        ``counts`` tells how often each of ``ids`` occurs, if they are listed once.
        These ids have an entry of their own; all others share one.
        """
        draw, id_count = np.random.default_rng(seed), len(opens_word)
        common = np.unique(ids)
        self.entry = np.zeros(id_count, np.int32)
        self.entry[common] = np.arange(_FIRST, _FIRST + len(common))
        self.log_share = -np.log(max(1, id_count - len(common)))  # of one id among all others
        size = _FIRST + len(common)
        #: How much of each entry ends the word before.
        self.ends_word = np.bincount(self.entry, opens_word, size) / np.maximum(1, np.bincount(self.entry, minlength=size))
        self.ends_word[_END] = 1
        table = lambda width, scale: draw.normal(0, scale, (size, width)).astype(np.float32)
        counts = np.bincount(self.entry[ids], counts, size) + 0.5
        self.weights = {
            "query": table(KEY, 0.3), "key": table(KEY, 0.3), "value": table(MIXTURE, 0.3), "own": table(MIXTURE, 0.3),
            "distance": np.zeros(2 * BLOCK, np.float32),
            "emission": (np.log(counts / counts.sum()) + draw.normal(0, 0.5, (MIXTURE, size))).astype(np.float32)}
        self._emission = None
        query, key = np.arange(BLOCK)[:, None] + BLOCK, np.arange(2 * BLOCK)[None]
        self._distance = np.maximum(0, query - key)
        self._ahead = np.where(key > query, np.float32(-1e9), np.float32(0))

    def windows(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Context entries [window, 2 * BLOCK], entries to predict [window, BLOCK], and windows of each text."""
        counts = np.array([len(x) // BLOCK + 1 for x in texts])
        seen = np.full(counts.sum() * BLOCK, _EMPTY, np.int32)
        wanted = np.full(len(seen), _EMPTY, np.int32)
        for at, ids in zip((np.cumsum(counts) - counts) * BLOCK, texts):
            entries = self.entry[ids]
            seen[at], seen[at + 1:at + 1 + len(ids)] = _START, entries
            wanted[at:at + len(ids)], wanted[at + len(ids)] = entries, _END
        seen = seen.reshape(-1, BLOCK)
        before = np.roll(seen, 1, axis=0)
        before[np.cumsum(counts) - counts] = _EMPTY
        return np.concatenate([before, seen], 1), wanted.reshape(-1, BLOCK), counts

    def _forward(self, context: np.ndarray):
        w = self.weights
        q, k, v = w["query"][context[:, BLOCK:]], w["key"][context], w["value"][context]
        scores = q @ k.transpose(0, 2, 1)
        scores *= KEY ** -0.5
        scores += w["distance"][self._distance] + self._ahead
        scores += np.where(context == _EMPTY, np.float32(-1e4), np.float32(0))[:, None]
        scores -= scores.max(2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(2, keepdims=True)
        mixture = scores @ v
        mixture += w["own"][context[:, BLOCK:]]
        mixture -= mixture.max(2, keepdims=True)
        np.exp(mixture, out=mixture)
        mixture /= mixture.sum(2, keepdims=True)
        return q, k, v, scores, mixture

    def _emissions(self) -> np.ndarray:
        """Probability of every entry [entry, mixture]."""
        e = self.weights["emission"]
        e = np.exp(e - e.max(1, keepdims=True))
        return np.ascontiguousarray((e / e.sum(1, keepdims=True)).T)

    def _chosen(self, context: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each wanted entry, and of any that ends a word; as ``_forward``, with fewer passes over memory."""
        own = context[:, BLOCK:]
        scores = self.weights["query"][own] @ self._keys[context].transpose(0, 2, 1)
        scores += self.weights["distance"][self._distance] + self._ahead
        scores[np.broadcast_to((context == _EMPTY)[:, None], scores.shape)] = -1e4
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        mixture = scores @ self._values[context]
        mixture = mixture[..., :-1] / (mixture[..., -1:] + np.float32(1e-30)) + self.weights["own"][own]
        np.exp(np.clip(mixture, -60, 60, out=mixture), out=mixture)
        total, ending = np.moveaxis(mixture @ self._sums, 2, 0)
        return np.einsum("wbz,wbz->wb", mixture, self._emission[target]) / total, ending / total

    def log_probabilities(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """Natural logarithms for each text's ids and its end; in a second row, for a word to end before each."""
        if self._emission is None:
            self._emission = self._emissions()
            ending = (self.ends_word @ self._emission).astype(np.float32)
            self._sums = np.stack([np.ones(MIXTURE, np.float32), ending], 1)
            # A last column of ones makes the product with the values also add up the weights.
            self._values = np.pad(self.weights["value"], ((0, 0), (0, 1)), constant_values=1)
            self._keys = self.weights["key"] * np.float32(KEY ** -0.5)
        context, wanted, counts = self.windows(texts)
        out = np.empty((2, *wanted.shape))
        for at in range(0, len(context), 512):
            target = wanted[at:at + 512]
            out[:, at:at + 512] = np.log(np.stack(self._chosen(context[at:at + 512], target)) + 1e-30)
            out[0, at:at + 512] += np.where(target == _OTHER, self.log_share, 0)
        starts = (np.cumsum(counts) - counts) * BLOCK
        return [out.reshape(2, -1)[:, at:at + len(ids) + 1] for at, ids in zip(starts, texts)]

    def train(self, texts: list[np.ndarray], steps: int, batch: int = 128, rate: float = 0.06, seed: int = 0,
              passes: int = 3) -> None:
        """At most ``steps`` steps, and no more than ``passes`` passes over a small sample."""
        context, wanted, _ = self.windows(texts)
        steps = min(steps, 1 + passes * len(context) // batch)
        draw, moments = np.random.default_rng(seed), self._moments()
        for step in range(1, steps + 1):
            some = draw.integers(0, len(context), batch)
            self._step(context[some], wanted[some], moments, step, rate * min(1, step / 50) * (1 - 0.95 * step / steps))

    def train_through(self, parts: Iterable[list[np.ndarray]], rate: float, batch: int = 256, seed: int = 0) -> int:
        """One pass over every window of texts that come in parts; returns the number of windows."""
        draw, moments, step, learned = np.random.default_rng(seed), self._moments(), 0, 0
        for texts in parts:
            context, wanted, _ = self.windows(texts)
            learned += len(context)
            for some in np.array_split(draw.permutation(len(context)), max(1, len(context) // batch)):
                step += 1
                self._step(context[some], wanted[some], moments, step, rate * min(1, step / 20))
        return learned

    def _moments(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        return {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in self.weights.items()}

    def _step(self, seen: np.ndarray, target: np.ndarray, moments: dict, step: int, rate: float) -> None:
        """Move the weights once along the gradient of these windows."""
        w = self.weights
        own = seen[:, BLOCK:]
        counted = (target != _EMPTY)[:, :, None] / np.float32(target.size)
        q, k, v, attention, mixture = self._forward(seen)
        emission = self._emissions()
        share = mixture * emission[target]
        share /= share.sum(2, keepdims=True) + 1e-30
        back = ((mixture - share) * counted).astype(np.float32)
        share = (share * counted).astype(np.float32)
        weight = back @ v.transpose(0, 2, 1)
        scores = attention * (weight - (attention * weight).sum(2, keepdims=True))
        grads = {"value": _summed(seen, attention.transpose(0, 2, 1) @ back, len(emission)),
                 "own": _summed(own, back, len(emission)),
                 "query": _summed(own, scores @ k * KEY ** -0.5, len(emission)),
                 "key": _summed(seen, scores.transpose(0, 2, 1) @ q * KEY ** -0.5, len(emission)),
                 "distance": np.bincount(self._distance.ravel(), scores.sum(0).ravel(), 2 * BLOCK),
                 "emission": share.sum((0, 1))[:, None] * emission.T - _summed(target, share, len(emission)).T}
        for name, grad in grads.items():
            m, s = moments[name]
            m += 0.1 * (grad - m)
            s += 0.01 * (grad * grad - s)
            w[name] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        self._emission = None


def _summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``values`` by row of a table with ``size`` rows."""
    rows, values = rows.ravel(), values.reshape(-1, values.shape[-1])
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    out = np.zeros((size, values.shape[1]), np.float32)
    out[rows[first]] = np.add.reduceat(values[order], first, axis=0)
    return out
