"""Small pretrained networks stored as numbers in a table, as backends for tagging and sentiment.

A network looks up a vector for each token of a text. Its hidden units see the vectors of a
token and of two neighbours on either side, zeros beyond the text's ends, and pass positive
sums on. A tagger scores the labels of every token; a classifier scores those of the whole
text from each unit's largest value.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+|[^\w\s]")
UNKNOWN = "[UNK]"


class Network:
    """One row of the table of networks."""

    def __init__(self, row):
        self.lower_case, self.max_tokens, self.labels = row["lower_case"], row["max_tokens"], list(row["labels"])
        self.places = {token: i for i, token in enumerate(row["tokens"])}
        names = ("vectors", "hidden", "hidden_bias", "output", "output_bias")
        self.vectors, self.hidden, self.hidden_bias, self.output, self.output_bias = (np.array(row[n], float) for n in names)
        self.around = self.hidden.shape[1] // self.vectors.shape[1] // 2

    def units(self, text: str) -> tuple[list[re.Match], np.ndarray]:
        """The tokens that the network reads, and the hidden units' values at each."""
        tokens = [t for t, _ in zip(TOKEN.finditer(text), range(self.max_tokens))]
        words = (t[0].lower() if self.lower_case else t[0] for t in tokens)
        found = self.vectors[[self.places.get(w, self.places[UNKNOWN]) for w in words]] if tokens else self.vectors[:0]
        padded = np.pad(found, ((self.around, self.around), (0, 0)))
        windows = np.hstack([padded[i : i + len(tokens)] for i in range(2 * self.around + 1)])
        return tokens, np.maximum(windows @ self.hidden.T + self.hidden_bias, 0)

    def classify(self, text: str | None) -> np.ndarray:
        """The probability of each label; a text without tokens has what the biases give."""
        _, units = self.units(text or "")
        scores = units.max(axis=0, initial=0) @ self.output.T + self.output_bias
        odds = np.exp(scores - scores.max())
        return odds / odds.sum()

    def tag(self, text: str | None) -> tuple[list[int], list[int], list[str]]:
        """First and last character and tag of each token."""
        tokens, units = self.units(text or "")
        best = (units @ self.output.T + self.output_bias).argmax(axis=1)
        return [t.start() for t in tokens], [t.end() - 1 for t in tokens], [self.labels[i] for i in best]


def load_network(models: DataFrame, name: str) -> Network:
    """The network called ``name``; its numbers travel with the tasks, as any model does."""
    row = models.where(F.col("model") == name).first()
    if row is None:
        raise LookupError(f"no network is called {name!r}")
    return Network(row)


def sentiment_backend(network: Network) -> Callable:
    """A backend for ``score_with_model``."""

    def predict(texts: np.ndarray) -> dict:
        scores = np.array([network.classify(t) for t in texts])
        return {"label": np.array([network.labels[i] for i in scores.argmax(axis=1)]), "scores": scores}

    return lambda: predict


def tagger_backend(network: Network) -> Callable:
    """A backend for ``tag_with_model``."""

    def predict(texts: np.ndarray) -> dict:
        begins, ends, tags = zip(*map(network.tag, texts), strict=True) if len(texts) else ((), (), ())
        return {"begins": begins, "ends": ends, "tags": tags}

    return lambda: predict
