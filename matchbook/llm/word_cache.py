"""Encode the words of texts once and look repeated ones up."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


class WordCache:
    """Token ids by word, laid end to end in one array.

    ``encode`` takes words and returns their ids end to end and the number of ids of each.  At
    most ``limit`` words and those of one call stay, so a long-lived worker's memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 300_000) -> None:
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.pool = np.zeros(0, np.uint16)

    def _learn(self, words: list[str]) -> None:
        new, sizes = self.encode(words)
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.starts = np.concatenate([self.starts, np.cumsum(sizes) + self.starts[-1]])
        if len(new) and new.max() > 0xFFFF and self.pool.dtype == np.uint16:
            self.pool = self.pool.astype(np.uint32)
        self.pool = np.concatenate([self.pool, new.astype(self.pool.dtype)])

    def ids(self, texts: pa.ListArray) -> list[np.ndarray]:
        """The ids of each text, given as its words in order."""
        if len(self.place) > self.limit:
            self._clear()
        words = texts.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.place]:
            self._learn(new)
        places = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))
        at = places[words.indices.to_numpy()]
        edges = np.concatenate([[0], np.cumsum(texts.value_lengths().to_numpy())])
        return [self._gather(at[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]

    def _gather(self, at: np.ndarray) -> np.ndarray:
        start = self.starts[at]
        size = self.starts[at + 1] - start
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        return self.pool[np.repeat(start - ends + size, size) + np.arange(total)]
