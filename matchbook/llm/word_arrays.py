"""Split whole columns of texts into words without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchbook.llm.rolling_hash import scramble

_LOWER = bytes(range(256)).lower()  # A to Z only


def _marks(data: bytes, chars: bytes) -> np.ndarray:
    """True where a byte is one of ``chars``."""
    return np.frombuffer(data.translate(bytes(b in chars for b in range(256))), bool)


@dataclass
class Words:
    """The words of some texts in order, as places in the list of different words."""

    ids: np.ndarray
    text: np.ndarray  # number of the text that a word stands in
    piece: np.ndarray  # number of the piece that a word stands in; pieces never span texts
    distinct: pa.StringArray


def split_words(texts: pa.StringArray, gaps: bytes, breaks: bytes = b"") -> Words:
    """Words parted by the ASCII characters ``gaps`` or ``breaks``, with A to Z in lower case.

    A character of ``breaks`` also ends a piece.  A null text is empty.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = data.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes() if data else b""
    offsets = offsets - offsets[0]
    # A word starts where a gap or a text ends, and ends where the next one may start.
    gap = _marks(data, gaps + breaks)
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = gap[:-1]
    edge[offsets] = True
    start = np.flatnonzero(edge[:-1] & ~gap)
    edge[:-1] |= gap
    end = np.flatnonzero(edge[1:] & ~gap) + 1
    bounds = np.append(0, np.cumsum(end - start)).astype(np.int32)
    letters = data.translate(_LOWER, gaps + breaks)
    coded = pa.StringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, offsets)))
    piece = text + np.searchsorted(np.flatnonzero(_marks(data, breaks)), start)
    return Words(coded.indices.to_numpy(), text, piece, coded.dictionary)


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    import pandas as pd
    return scramble(pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
                    if len(words) else np.zeros(0, np.uint64))
