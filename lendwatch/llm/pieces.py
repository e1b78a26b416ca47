"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

A word starts as its characters. An agenda holds every adjacent pair that is a
piece of the vocabulary, highest score first and leftmost among equals; the
first pair merges and proposes the pairs it forms with its new neighbours, until
no pair is left. Characters outside the vocabulary become their bytes.

Where no piece of the vocabulary reaches from one word into the next, words merge
apart from each other, and a word met before is looked up. The new words of a
batch merge side by side: each has a row of pair scores for its agenda. Words that
are long or hold unknown characters take a heap instead. Every batch is checked
against the sentencepiece library.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import fresh_name, slices, table

SPACE = "▁"
#: ASCII and common punctuation, digits and symbols, without the space mark.
SIGNS = "\\x00-@\\[-`{-\\xbf\\xd7\\xf7\\u2000-\\u2580\\u2582-\\u2bff"
#: Ways to part a text, finest first: letters from signs, before space marks, not at all.
WORDS = [re.compile(p, re.DOTALL) for p in (f"{SPACE}*[^{SIGNS}{SPACE}]+|{SPACE}*[{SIGNS}]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", ".+")]
#: Letters of the words that a worker remembers, words merged side by side, and the longest of these.
LETTERS_KEPT, WORDS_AT_ONCE, LONGEST = 8_000_000, 4096, 40

codecs.register_error("each_byte", lambda fault: ("�", fault.start + 1))


class PieceCodec:
    """Encodes and decodes with the pieces and scores of one vocabulary."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = [i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)]
        in_bytes = [i for i in ids if self.library.is_byte(i)]
        plain = sorted(set(ids) - set(special) - set(in_bytes))
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        if len(in_bytes) != 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        self.words = next(words for words in WORDS if all(map(words.fullmatch, self.ids)))
        self.byte_ids = sorted(in_bytes, key=lambda i: int(self.library.id_to_piece(i)[1:-1], 16))
        self.spaced = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self.surface = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([value])
        self.surface[self.library.unk_id()] = " ⁇ ".encode()
        self.known: dict[str, bytes] = {}
        self.held = 0
        # Pairs of pieces that form a piece, sorted by both ids, with the piece's id and score.
        self.letters = np.full(0x110000, -1, dtype=np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        halves = ((self.ids.get(piece[:k]), self.ids.get(piece[k:]), i) for piece, i in self.ids.items() for k in range(1, len(piece)))
        pairs = sorted((a * len(ids) + b, i) for a, b, i in halves if a is not None and b is not None)
        self.pairs, self.joined = np.array([*pairs, (np.iinfo(np.int64).max, 0)], dtype=np.int64).T.copy()
        self.pair_scores = np.append([self.library.get_score(i) for _, i in pairs], -np.inf)

    def merged(self, word: str) -> list[str]:
        """The pieces that a word's characters merge into."""
        symbols: list[str | None] = list(word)
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        scores = self.scores
        agenda = [(-scores[a + b], i, i + 1, a + b) for i, (a, b) in enumerate(zip(word, word[1:], strict=False)) if a + b in scores]
        heapify(agenda)
        while agenda:
            _, i, j, piece = heappop(agenda)
            if symbols[i] is None or symbols[j] is None or len(symbols[i]) + len(symbols[j]) != len(piece):
                continue  # one of the two has merged with another since
            symbols[i], symbols[j] = piece, None
            after[i] = k = after[j]
            if k < len(word):
                before[k] = i
                if (pair := piece + symbols[k]) in scores:
                    heappush(agenda, (-scores[pair], i, k, pair))
            if (h := before[i]) >= 0 and (pair := symbols[h] + piece) in scores:
                heappush(agenda, (-scores[pair], h, i, pair))
        return [s for s in symbols if s is not None]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of the pairs in ``pairs``; the last place for those that form no piece."""
        keys = np.where((left < 0) | (right < 0), -1, left * len(self.surface) + right)
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, at, len(self.pairs) - 1)

    def merge_side_by_side(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row of character ids (-1: none); merged pieces stand where they start, -1 elsewhere."""
        rows, width = symbols.shape
        symbols = np.pad(symbols, ((0, 0), (1, 1)), constant_values=-1)
        after = np.tile(np.arange(1, width + 3), (rows, 1))
        before = after - 2
        pair = np.pad(self._pair(symbols[:, :-1], symbols[:, 1:]), ((0, 0), (0, 1)), constant_values=len(self.pairs) - 1)
        scores = self.pair_scores[pair]
        while True:
            i = scores.argmax(axis=1)
            row = np.flatnonzero(scores[np.arange(rows), i] > -np.inf)
            if not len(row):
                return symbols[:, 1:-1]
            i = i[row]
            j, h = after[row, i], before[row, i]
            k = after[row, j]
            symbols[row, i], symbols[row, j], scores[row, j] = self.joined[pair[row, i]], -1, -np.inf
            after[row, i], before[row, k] = k, i
            for left, right in ((i, k), (h, i)):
                pair[row, left] = at = self._pair(symbols[row, left], symbols[row, right])
                scores[row, left] = self.pair_scores[at]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of short words."""
        words = sorted(words, key=len)
        for first in range(0, len(words), WORDS_AT_ONCE):
            some = words[first : first + WORDS_AT_ONCE]
            width, lengths = len(some[-1]), np.fromiter(map(len, some), np.int64, len(some))
            points = np.frombuffer("".join(w.ljust(width) for w in some).encode("utf-32-le"), dtype="<u4").reshape(-1, width)
            there = np.arange(width) < lengths[:, None]
            letters = np.where(there, self.letters[points], -1)
            merged = self.merge_side_by_side(letters)
            ends = 4 * (merged >= 0).sum(axis=1).cumsum()
            line, start = merged[merged >= 0].astype("<i4").tobytes(), 0
            unknown = ((letters < 0) & there).any(axis=1)
            for word, end, odd in zip(some, ends.tolist(), unknown.tolist(), strict=True):
                self.known[word] = self._word(word) if odd else line[start:end]
                start = end

    def _word(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.merged(word):
            known = self.ids.get(piece)
            ids.extend([self.byte_ids[b] for b in piece.encode()] if known is None else [known])
        return np.array(ids, dtype="<i4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        rows = [self.words.findall(self.library.normalize(text)) for text in texts]
        if self.held > LETTERS_KEPT:
            self.known.clear()
            self.held = 0
        new = set().union(*rows).difference(self.known)
        self.held += sum(map(len, new))
        self.learn([w for w in new if len(w) <= LONGEST])
        self.known.update((w, self._word(w)) for w in new if len(w) > LONGEST)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, row)), dtype="<i4") for row in rows]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the pieces, without the space that encoding puts before it."""
        pieces = ids.tolist()
        line = b"".join(map(self.surface.__getitem__, pieces))
        first = next((i for i in pieces if self.surface[i]), None)
        return (line[1:] if first in self.spaced else line).decode("utf-8", "each_byte")

    def agrees(self, text: str, ids: np.ndarray, decoded: str) -> bool:
        """Whether the library gives the same ids and the same text."""
        return np.array_equal(self.library.encode_as_numpy(text), ids) and self.library.decode(ids.tolist()) == decoded


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column (ids, decoded, checked), and that column's name.

    ``checked`` says whether the library agrees with both. A null text counts
    as empty: no ids, and an empty decoded text. Repeated rows are encoded one
    by one; an empty table stays empty.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("ids array<int>, decoded string, checked boolean")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ours = _codec(model.value)
        for batch in batches:
            every = batch.to_pylist()
            for first, end in slices(every):
                texts = [text or "" for text in every[first:end]]
                ids = ours.encode(texts)
                decoded = [ours.decode(own) for own in ids]
                checked = [ours.agrees(*row) for row in zip(texts, ids, decoded, strict=True)]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))
                yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string()), pa.array(checked, pa.bool_())], ["ids", "decoded", "checked"])

    name = fresh_name(docs, "pieces")
    return docs.withColumn(name, encoded(F.col(text_col))), name


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text they decode to."""
    encoded, name = encode_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), default_model())
    pieces = F.col(name)
    return encoded.select(
        "doc_id",
        F.size(pieces["ids"]).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(pieces["ids"].cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(pieces["decoded"].cast("binary"), 256).alias("decoded_sha256"),
        pieces["checked"].alias("checked"),
    )
