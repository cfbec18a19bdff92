"""A convolutional text classifier in numpy.

A word's embedding is the sum of hashed rows for the word and for its beginnings, so that
inflected forms of a stem share most of theirs. Filters over one to three words slide along
the whole text, each passes on its strongest response, and these responses are weighed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidings.llm.decontamination import TO_WORDS
from tidings.llm.shingles import words_of_texts

ROWS = 1 << 16
SIZE = 12
FILTERS = 8
WIDTHS = (1, 2, 3)
BEGINNINGS = (4, 5, 6, 7, 8)
#: Training texts that a hashed row needs to count; what fewer hold would only be learnt by heart.
LEAST_TEXTS = 3
#: Empty places after each text, so that no filter sees two texts at once.
GAP = max(WIDTHS) - 1


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _hashes(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """In chunks: the number of the first text, the hashes of each word, and the words before each text's end."""
    return words_of_texts(pa.array([(t or b"").translate(TO_WORDS) for t in texts], pa.binary()), BEGINNINGS)


def _rows_of(texts: list[bytes | None]) -> list[np.ndarray]:
    """The hashed rows of each text's words."""
    docs = []
    for _, hashes, ends in _hashes(texts):
        docs += np.split((hashes % ROWS).astype(np.uint16), ends)[:-1]
    return docs


def texts_with(texts: list[bytes | None]) -> np.ndarray:
    """How many of the texts hold each hashed row."""
    count = np.zeros(ROWS, np.int64)
    for doc in _rows_of(texts):
        count[np.unique(doc)] += 1
    return count


class TextCNN:
    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, 0.1, (ROWS, SIZE)).astype(np.float32)
        self.filters = [random.normal(0, (k * SIZE) ** -0.5, (k, SIZE, FILTERS)).astype(np.float32) for k in WIDTHS]
        self.offsets = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.weights = random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        #: Maps raw scores to probabilities.
        self.scale, self.shift = 1.0, 0.0
        #: What the adaptive steps remember, and the hashed rows that they may change.
        self.squares = [np.full(part.shape, 1e-6, np.float32) for part in self._dense()]
        self.row_squares = np.full(ROWS, 1e-6, np.float32)
        self.known = np.ones(ROWS, bool)

    def _responses(self, words: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
        """Each filter's response at each place; ``place`` says where the words' embeddings stand."""
        out = np.zeros((size, len(self.offsets)), np.float32)
        for n, bank in enumerate(self.filters):
            for j in range(len(bank)):
                at = place - j
                ok = at >= 0
                out[at[ok], n * FILTERS : (n + 1) * FILTERS] += (words @ bank[j])[ok]
        return out

    def _layout(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Where words and texts start when every text is followed by a gap."""
        starts = np.cumsum(lengths + GAP) - lengths - GAP
        place = np.arange(lengths.sum()) + np.repeat(GAP * np.arange(len(lengths)), lengths)
        return place, starts, int(lengths.sum() + GAP * len(lengths))

    def log_odds(self, texts: list[bytes | None]) -> np.ndarray:
        """What the network finds for label 1 in each text, before calibration."""
        raw = np.zeros(len(texts))
        for start, hashes, ends in _hashes(texts):
            _, first, of = np.unique(hashes[:, 0], return_index=True, return_inverse=True)
            words = self.embedding[hashes[first] % ROWS].sum(axis=1)
            place, starts, size = self._layout(np.diff(ends, prepend=0))
            strongest = np.maximum.reduceat(self._responses(words[of], place, size), starts)
            raw[start : start + len(ends)] = np.maximum(strongest + self.offsets, 0) @ self.weights + self.bias
        return raw

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """The probability of label 1 for each text."""
        return sigmoid(self.scale * self.log_odds(texts) + self.shift)

    def keep(self, known: np.ndarray) -> None:
        """Leave out the hashed rows that are not ``known``; training neither reads nor changes them."""
        self.known = known
        self.embedding[~known] = 0

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int | None = None, batch: int = 64, rate: float = 0.05) -> None:
        """Minimise the log loss by adaptive gradient steps, each over ``batch`` texts; by default each text is seen once.

        A further call goes on from where the last one ended.
        """
        docs = _rows_of(texts)
        random = np.random.default_rng(0)
        seen = len(docs) if steps is None else steps * batch
        passes = np.concatenate([random.permutation(len(docs)) for _ in range(-(-seen // len(docs)))])[:seen]
        parts = self._dense()
        for chosen in np.split(passes, range(batch, seen, batch)):
            gradients, rows, row_gradients = self._gradients([docs[i] for i in chosen], labels[chosen])
            for part, square, gradient in zip(parts, self.squares, gradients, strict=True):
                # A smaller last batch counts for less.
                gradient = gradient * (len(chosen) / batch)
                square += gradient**2
                part -= rate * gradient / np.sqrt(square)
            distinct, at = np.unique(rows[self.known[rows]], return_inverse=True)
            total = np.zeros((len(distinct), SIZE), np.float32)
            np.add.at(total, at, row_gradients[self.known[rows]] * (len(chosen) / batch))
            self.row_squares[distinct] += (total**2).mean(axis=1)
            self.embedding[distinct] -= rate * total / np.sqrt(self.row_squares[distinct])[:, None]

    def _dense(self) -> list[np.ndarray]:
        return [*self.filters, self.offsets, self.weights, self.bias]

    def values(self) -> np.ndarray:
        """A copy of all that training changes, in rows of ``SIZE`` numbers."""
        dense = np.concatenate([part.ravel() for part in self._dense()])
        return np.concatenate([self.embedding, np.pad(dense, (0, -len(dense) % SIZE)).reshape(-1, SIZE)])

    def add(self, rows: np.ndarray, changes: np.ndarray) -> None:
        """Add ``changes`` to these rows of ``values``."""
        total = np.zeros_like(self.values())
        total[rows] = changes
        self.embedding += total[:ROWS]
        dense, start = total[ROWS:].ravel(), 0
        for part in self._dense():
            part += dense[start : start + part.size].reshape(part.shape)
            start += part.size

    def calibrate(self, raw: np.ndarray, ones: np.ndarray, texts: np.ndarray) -> None:
        """Fit the logistic curve from log odds to the share of label 1 among texts that took no part in fitting.

        ``texts`` have the log odds ``raw``, and ``ones`` of them the label 1.
        """
        sides = np.stack([raw, np.ones_like(raw)], axis=1)
        curve = np.array([1.0, 0.0])
        # A few made-up halves of each label keep the curve finite where the labels part cleanly.
        zeros = texts - ones
        target = ones * (ones.sum() + 1) / (ones.sum() + 2) + zeros / (zeros.sum() + 2)
        for _ in range(50):
            p = sigmoid(sides @ curve)
            slope = sides.T @ (texts * p - target) + 1e-3 * (curve - [1, 0])
            bend = (sides * (texts * p * (1 - p))[:, None]).T @ sides + 1e-3 * np.eye(2)
            curve = curve - np.clip(np.linalg.solve(bend, slope), -1, 1)
        self.scale, self.shift = float(curve[0]), float(curve[1])

    def _gradients(self, docs: list[np.ndarray], labels: np.ndarray):
        lengths = np.array([len(d) for d in docs])
        rows = np.concatenate(docs)
        words = self.embedding[rows].sum(axis=1)
        place, starts, size = self._layout(lengths)
        responses = self._responses(words, place, size)
        strongest = np.maximum.reduceat(responses, starts)
        passed = np.maximum(strongest + self.offsets, 0)
        error = (sigmoid(passed @ self.weights + self.bias) - labels).astype(np.float32) / len(docs)
        back = error[:, None] * self.weights * (passed > 0)

        # Only the place of the strongest response takes part in a filter's gradient.
        at, which = np.nonzero(responses == np.repeat(strongest, lengths + GAP, axis=0))
        doc = np.searchsorted(starts, at, "right") - 1
        winner = np.zeros(strongest.shape, np.int64)
        winner[doc[::-1], which[::-1]] = at[::-1]
        word_at = np.full(size + GAP, -1)
        word_at[place] = np.arange(len(place))
        gradients, touched, moves = [], [], []
        for n, bank in enumerate(self.filters):
            own = slice(n * FILTERS, (n + 1) * FILTERS)
            gradient = np.zeros_like(bank)
            for j in range(len(bank)):
                word = word_at[winner[:, own] + j]
                seen = np.where((word >= 0)[..., None], words[word], 0)
                gradient[j] = np.einsum("df,dfs->sf", back[:, own], seen)
                moved = back[:, own, None] * bank[j].T
                real = (word >= 0) & (back[:, own] != 0)
                touched.append(rows[word[real]])
                moves.append(moved[real])
            gradients.append(gradient)
        gradients += [back.sum(axis=0), error @ passed, error.sum(keepdims=True)]
        touched, moves = np.concatenate(touched), np.concatenate(moves)
        return gradients, touched.ravel(), np.repeat(moves, touched.shape[1], axis=0)
