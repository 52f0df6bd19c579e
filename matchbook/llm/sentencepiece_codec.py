"""SentencePiece encoding with a table of the last piece of every prefix.

In byte-pair encoding the pieces of a prefix are part of the pieces of the text if the pieces
at the seam are compatible, that is, if merging would keep both.  So each prefix has exactly one
possible last piece: of the pieces that an automaton finds to end there, the one that is
compatible with the last piece of what stands before it.  One pass stores these pieces; the ids
are then read backwards from the end.  No merges are simulated.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from matchbook.llm.batches import read_table, slices, texts_of
from matchbook.llm.word_cache import WordCache

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"  # stands for a space inside pieces
LETTER = "[A-Za-zÀ-ɏ]"
CACHED_PAIRS = 500_000
CACHED_WORDS = 600_000


class PieceTable:
    """The pieces of a model and which of them may stand side by side.

    Pieces have ranks: single characters 0, merged pieces by falling score from 1 on.  ``left``
    and ``right`` are the two pieces whose merge makes a piece.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        size = model.get_piece_size()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)
                   or model.is_byte(i) or model.is_unused(i)}
        self.text = [model.id_to_piece(i) for i in range(size)]
        self.ids = {t: i for i, t in enumerate(self.text) if i not in special}
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.length = [len(t) for t in self.text]
        self.rank = [0 if n == 1 else size for n in self.length]  # size: no merge known yet
        self.left, self.right = list(range(size)), list(range(size))
        self.pairs: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        merged = sorted((i for t, i in self.ids.items() if len(t) > 1), key=lambda i: -model.get_score(i))
        for i in self.ids.values():
            if self.length[i] == 1:
                self.automaton.add_word(self.text[i], i)
        for order, i in enumerate(merged, 1):
            if self._set_halves(i, order):
                self.automaton.add_word(self.text[i], i)
        self.pairs.clear()
        self.automaton.make_automaton()
        # No piece has a blank after another character, so words can be encoded one by one.
        self.by_word = not any(BLANK in t.lstrip(BLANK) or "\n" in t for t in self.ids if len(t) > 1)

    def _set_halves(self, piece: int, order: int) -> bool:
        """Find the merge that makes a piece; pieces that no merge reaches are never used."""
        text = self.text[piece]
        for cut in range(1, len(text)):
            a, b = self.ids.get(text[:cut]), self.ids.get(text[cut:])
            if a is not None and b is not None and max(self.rank[a], self.rank[b]) < order \
                    and self._fits(a, b):
                self.rank[piece], self.left[piece], self.right[piece] = order, a, b
                return True
        return False

    def _fits(self, a: int, b: int) -> bool:
        """Whether merging keeps a and b apart.

        Goes back in time: the later of the two merges at the seam is undone again and again.
        Before each, the pieces at the seam must not have had a merge that comes earlier.
        """
        ids, text, rank = self.ids, self.text, self.rank
        until = len(rank)  # merges across the seam with a lower rank would have happened
        while True:
            across = ids.get(text[a] + text[b])
            if across is not None and 0 < rank[across] < until:
                return False
            if not rank[a] and not rank[b]:
                return True
            if rank[a] > rank[b]:
                until, a = rank[a], self.right[a]
            else:  # of equal merges the left one comes first
                until, b = rank[b] + 1, self.left[b]

    def encode(self, text: str) -> list[int]:
        """The ids of a text whose spaces are already blanks."""
        last = [-1] * (len(text) + 1)  # by length of the prefix; -1: a character without a piece
        length, pairs = self.length, self.pairs
        if len(pairs) > CACHED_PAIRS:
            pairs.clear()
        for end, piece in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            before = last[end - length[piece]]
            if before >= 0:
                pair = before << 32 | piece
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._fits(before, piece)
                if not fits:
                    continue
            last[end] = piece
        ids, at = [], len(text)
        while at:
            piece = last[at]
            if piece >= 0:
                ids.append(piece)
                at -= length[piece]
            else:
                at -= 1
                ids.extend(self.byte[b] for b in reversed(text[at].encode("utf-8", "surrogatepass")))
        ids.reverse()
        return ids


class Codec:
    """Encode and decode texts with one model."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        self.table = PieceTable(self.model)
        # Merges never cross from a word to a sign that no piece has after a letter.
        ends = "".join(c for c in ",.!?" if not any(re.search(rf"{LETTER}\{c}", t) for t in self.table.ids))
        stem = rf"{BLANK}*{LETTER}+(?=[{ends}])|" if ends else ""
        words = rf"{stem}{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n"
        self.split = re.compile(words if self.table.by_word else r"(?s).+").findall
        self.cache = WordCache(self._encode_words, CACHED_WORDS)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.table.encode(w) for w in words]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.array([len(i) for i in ids])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text between the begin and end ids; an empty text has only these."""
        first, last = [self.model.bos_id()], [self.model.eos_id()]
        words = [self.split(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        return [np.concatenate([first, ids, last]).astype("<u4") for ids in self.cache.ids(pa.array(words, pa.list_(pa.string())))]

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


@lru_cache(maxsize=1)
def _codec(path: str) -> Codec:
    """One codec per Python worker, which keeps its words from task to task."""
    return Codec(path)


def encode_texts(docs: DataFrame, model_path: str, *keep: Column) -> DataFrame:
    """``ids`` and ``decoded`` for each row of ``docs(text)``, beside the columns ``keep``.

    ``ids`` are little-endian unsigned 32-bit integers, begin and end ids included; ``decoded``
    is the text that they decode to.  A null text is encoded as an empty one.  The model file
    must be readable at ``model_path`` on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_path)
        for batch in slices(batches, 2048):
            ids = codec.encode(texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([i.tobytes() for i in ids], pa.binary()),
                 pa.array([codec.decode(i) for i in ids], pa.string())], ["row", "ids", "decoded"])

    rows = docs.select(F.struct(*keep).alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, ids binary, decoded string"
    return rows.mapInArrow(run, schema)


def encode_with_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of ids and digests of ids and decoded text, for each row of ``docs(doc_id, text)``."""
    return encode_texts(docs, model_path, F.col("doc_id")).select(
        "row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; the model is in ``tokenizer_dir`` or $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_with_digests(read_table(spark, data_dir, "documents"), os.path.join(folder, MODEL_FILE))
