"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's likelihood is the sum over all ways to cut it into pieces, found by
the forward algorithm; a text's score adds its words. Piece probabilities are
fitted by expectation maximisation on the commonest words of a bounded sample
of labelled texts.

Words are lower-cased, lose their punctuation and carry a leading space, which
the vocabulary's pieces use to mark a word's start. Words above 64 bytes are taken in
runs of 64 bytes. Pieces are looked up by a 64-bit hash of their bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from lendwatch.llm.common import WORD_PATTERN, fresh_name, id_remainder, slices, table, utf8

LONGEST_RUN = 64
#: Bytes of the words laid out at once.
BYTES_AT_ONCE = 128_000
#: Weight of each byte over the next one in a piece's hash, which wraps around at 64 bits.
HASH_STEP = 0x9E3779B97F4A7C15
#: Keeps the forward sums of long words inside the range of doubles; taken out again from the logarithm.
SCALE = 16.0
UNKNOWN = "und"
PUNCTUATION = b"!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~\0"
DIGIT = re.compile(rb"[0-9]")


def piece_hash(piece: bytes) -> int:
    return reduce(lambda value, byte: (value * HASH_STEP + byte) % (1 << 64), piece, 0)


def read_pieces(ranks_path: str) -> list[np.ndarray]:
    """Per piece length, the sorted hashes of a public vocabulary's lower-case pieces; single bytes are complete."""
    with open(ranks_path, "rb") as f:
        tokens = {base64.b64decode(line.split()[0]) for line in f}
    tokens = {t for t in tokens if t == t.lower()} | {bytes([b]) for b in range(256)}
    return [np.array(sorted(piece_hash(t) for t in tokens if len(t) == n), dtype=np.uint64) for n in range(1, max(map(len, tokens)) + 1)]


def by_length(words: list[bytes]) -> Iterator[np.ndarray]:
    """Places of words of like length, longest first, about ``BYTES_AT_ONCE`` together."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order, at = np.argsort(-lengths, kind="stable"), 0
    while at < len(order):
        some = max(1, BYTES_AT_ONCE // max(1, int(lengths[order[at]])))
        yield order[at : at + some]
        at += some


class Words:
    """Words laid out longest first, with the vocabulary's piece that ends at every byte, for every piece length."""

    def __init__(self, words: list[bytes], pieces: list[np.ndarray]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        self.width = int(self.lengths[0]) if len(words) else 0
        padded = np.array([words[i] for i in self.order], dtype=f"S{max(1, self.width)}")
        grid = padded.view(np.uint8).reshape(len(words), -1).astype(np.uint64)
        self.active = [int(np.searchsorted(-self.lengths, -t, side="right")) for t in range(self.width + 1)]
        first, none, weight = 0, sum(map(len, pieces)), 1
        self.ids, key = [], np.zeros_like(grid)
        for n, known in enumerate(pieces, start=1):
            if n > self.width:
                break
            key = key.copy()
            key[:, n - 1 :] += grid[:, : self.width - n + 1] * np.uint64(weight)
            weight = weight * HASH_STEP % (1 << 64)
            if len(known):
                at = np.minimum(np.searchsorted(known, key), len(known) - 1)
                self.ids.append(np.where(known[at] == key, first + at, none).astype(np.int32))
            else:
                self.ids.append(np.full(key.shape, none, dtype=np.int32))
            first += len(known)

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Scaled sums over all segmentations of each prefix: (prefix length, word, language)."""
        sums = np.zeros((self.width + 1, len(self.lengths), chance.shape[1]))
        sums[0] = 1.0
        for t in range(1, self.width + 1):
            n = self.active[t]
            for k in range(1, min(t, len(self.ids)) + 1):
                sums[t, :n] += sums[t - k, :n] * chance[self.ids[k - 1][:n, t - 1]] * SCALE**k
        return sums

    def scores(self, chance: np.ndarray) -> np.ndarray:
        """Log-likelihood of each word in each language, in the order the words were given."""
        totals = self.forward(chance)[self.lengths, np.arange(len(self.lengths))]
        out = np.empty_like(totals)
        out[self.order] = np.log(np.maximum(totals, 1e-300)) - self.lengths[:, None] * np.log(SCALE)
        return out

    def expected_counts(self, chance: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations, for one language."""
        ahead = self.forward(chance)[:, :, 0]
        behind = np.zeros_like(ahead)
        rows = np.arange(len(self.lengths))
        behind[self.lengths, rows] = weights[self.order] / np.maximum(ahead[self.lengths, rows], 1e-300)
        counts = np.zeros(len(chance))
        for t in range(self.width, 0, -1):
            n = self.active[t]
            for k in range(1, min(t, len(self.ids)) + 1):
                ids = self.ids[k - 1][:n, t - 1]
                step = chance[ids, 0] * SCALE**k * behind[t, :n]
                counts += np.bincount(ids, ahead[t - k, :n] * step, len(chance))
                behind[t - k, :n] += step
        return counts


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[np.ndarray]
    chance: np.ndarray

    def score(self, texts) -> tuple[list[str], np.ndarray]:
        """Language and its posterior (with equal priors) for each text; ``und`` and 0 where no letter is found."""
        names, certainty = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        for a, b in slices(texts):
            ids: dict[bytes, int] = {}
            rows = [[ids.setdefault(run, len(ids)) for word in plain_words(t) for run in runs(word)] for t in texts[a:b]]
            if not ids or not self.languages:
                continue
            words = list(ids)
            logs = np.empty((len(words), len(self.languages)))
            for places in by_length(words):
                logs[places] = Words([words[i] for i in places], self.pieces).scores(self.chance)
            for i, (text, row) in enumerate(zip(texts[a:b], rows, strict=True), start=a):
                if row and any(map(str.isalpha, text)):
                    total = logs[row].sum(axis=0)
                    best = int(total.argmax())
                    names[i], certainty[i] = self.languages[best], 1.0 / np.exp(total - total[best]).sum()
        return list(names), certainty


def runs(word: bytes) -> list[bytes]:
    return [word[at : at + LONGEST_RUN] for at in range(0, len(word), LONGEST_RUN)]


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words with a leading space, without ASCII punctuation; those with digits go unless all have some."""
    words = utf8((text or "").lower()).translate(None, PUNCTUATION).split()
    return [b" " + w for w in words if not DIGIT.search(w)] or [b" " + w for w in words]


def fit_language_model(
    labelled: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 3000,
    words_per_language: int = 20_000,
    steps: int = 4,
) -> LanguageModel:
    """Piece probabilities per language, from about ``docs_per_language`` texts and their commonest words.

    Rows with a null text or language teach nothing. The sample is drawn by a hash
    of the whole row, so that copies of a text under different ids are drawn apart.
    A language whose sample holds no word gives all pieces the same chance.
    With no labelled row at all, the model knows no language and calls every text ``und``.
    """
    plain = [f.name for f in labelled.schema.fields if isinstance(f.dataType, AtomicType)]
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(*plain).alias("draw")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, docs_per_language / n)]) if sizes else None
    if shares is None:
        return LanguageModel([], [], np.zeros((1, 0)))
    sample = rows.where(F.pmod("draw", F.lit(1 << 20)) < shares[F.col("lang")] * float(1 << 20))
    words = sample.select("lang", F.explode(F.regexp_extract_all("text", F.lit(f"({WORD_PATTERN})"))).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    common = counts.withColumn("rank", rank).where(F.col("rank") <= words_per_language).collect()

    pieces = read_pieces(ranks_path)
    lengths = np.concatenate([np.full(len(p), n) for n, p in enumerate(pieces, start=1)])
    columns = []
    for lang in sorted(sizes):
        uses_of = Counter()
        for row in common:
            if row["lang"] == lang:
                for word in plain_words(row["word"]):
                    for run in runs(word):
                        uses_of[run] += row["n"]
        words, weights = list(uses_of), np.array(list(uses_of.values()), dtype=float)
        seen = [(Words([words[i] for i in places], pieces), weights[places]) for places in by_length(words)]
        chance = np.append(0.02**lengths, 0.0)[:, None]
        for _ in range(steps):
            uses = sum((some.expected_counts(chance, own)[:-1] for some, own in seen), np.full(len(lengths), 0.02))
            chance = np.append(uses / uses.sum(), 0.0)[:, None]
        columns.append(chance)
    return LanguageModel(sorted(sizes), pieces, np.concatenate(columns, axis=1))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column (lang, score) of the likeliest language, and that column's name.

    Null and empty texts and those without a letter are ``und`` with score 0.
    Repeated rows get the same answer each; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        lang, score = shared.value.score(texts.array)
        return pd.DataFrame({"lang": lang, "score": score})

    name = fresh_name(docs, "language")
    return docs.withColumn(name, predicted(F.col(text_col))), name


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the four fifths of them that are not held out."""
    docs = table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    model = fit_language_model(docs.where(~held_out), default_pieces())
    found, name = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col(f"{name}.lang").alias("lang_pred"), F.col(f"{name}.score").alias("score"))
