"""Toxic spans by a linear-chain conditional random field.

Labels exist for documents only, so token labels are derived first: among the
word forms and beginnings that occur almost only in toxic documents, few that
explain each toxic document several times are chosen, one after the other; tokens
they match are labelled toxic. The field is then trained on short windows of labelled
tokens. Its features are a token's form and beginnings (hashed), and its
transitions let toxic words draw in their neighbours. Forward-backward gives each
token's probability. A document's score weighs its most toxic token, its expected
number of toxic tokens and its length, by a logistic fit on the training documents;
its spans are the runs of tokens above one half.

Each line of a text is one chain. Chains of a batch advance together, longest
first, so whole texts of any length take no padding.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import WORD_PATTERN, fresh_name, id_remainder, slices, table, utf8

FEATURE_BITS = 20
BEGINNINGS = range(3, 8)
WORD = re.compile(WORD_PATTERN)
EDGES = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
WINDOW = 4
#: Different words that should explain a toxic document, so that no toxic word is taken for a clean one.
EXPLANATIONS = 4


def forms(word: bytes) -> list[bytes]:
    """A word's features: its plain form and its beginnings (marked by a dash) of three to seven bytes."""
    plain = word.lower().strip(EDGES)
    return [plain, *(plain[:n] + b"-" for n in BEGINNINGS if n <= len(plain))]


def feature_ids(word: bytes) -> list[int]:
    ids = [zlib.crc32(f) & ((1 << FEATURE_BITS) - 1) for f in forms(word)]
    return ids + [1 << FEATURE_BITS] * (1 + len(BEGINNINGS) - len(ids))


def marginals(odds: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability of being toxic, and the expected number of each transition.

    ``odds`` holds the tokens' emission odds, chain after chain; ``step`` the
    2 x 2 transition factors (from, to).
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
    ahead, behind = np.empty(len(odds)), np.full(len(odds), 0.5)
    moves = np.zeros((2, 2))
    last = np.full(len(starts), 0.0)
    for t, n in enumerate(active):
        at = starts[:n] + t
        before = last[:n]
        toxic = (before * step[1, 1] + (1 - before) * step[0, 1]) * odds[at]
        last = toxic / (toxic + before * step[1, 0] + (1 - before) * step[0, 0])
        ahead[at] = last
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        toxic, clean = odds[at] * behind[at], 1 - behind[at]
        to_toxic, to_clean = step[1, 1] * toxic + step[1, 0] * clean, step[0, 1] * toxic + step[0, 0] * clean
        behind[at - 1] = to_toxic / (to_toxic + to_clean)
        from_toxic = ahead[at - 1]
        joint = np.stack([(1 - from_toxic) * step[0, 0] * clean, (1 - from_toxic) * step[0, 1] * toxic,
                          from_toxic * step[1, 0] * clean, from_toxic * step[1, 1] * toxic])
        moves += (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
    both = ahead * behind
    return both / (both + (1 - ahead) * (1 - behind)), moves


@dataclass
class ToxicTagger:
    weights: np.ndarray
    step: np.ndarray
    blend: np.ndarray

    def odds(self, words: list[bytes]) -> np.ndarray:
        ids = np.array([feature_ids(w) for w in words], dtype=np.int64).reshape(len(words), -1)
        return np.exp(np.clip(self.weights[ids].sum(axis=1) + self.weights[-1], -30, 30))

    def tag(self, texts) -> tuple[np.ndarray, list[list[dict]]]:
        """Score and toxic spans (character offsets) of each text; 0 and none for a text without words."""
        evidence, spans = self.read(texts)
        return np.where(evidence[:, 0] > 0, 1 / (1 + np.exp(-np.clip(evidence @ self.blend, -30, 30))), 0.0), spans

    def read(self, texts) -> tuple[np.ndarray, list[list[dict]]]:
        """What a text's score is made of (1, highest log-odds, logarithms of toxic and all tokens; else 0), and its spans."""
        evidence, spans = np.zeros((len(texts), 4)), [[] for _ in texts]
        for a, b in slices(texts):
            ids: dict[bytes, int] = {}
            row, lengths, counts = [], [], []
            for text in texts[a:b]:
                before = len(row)
                for line in utf8(text).split(b"\n"):
                    words = line.split()
                    if words:
                        row.extend([ids.setdefault(w, len(ids)) for w in words])
                        lengths.append(len(words))
                counts.append(len(row) - before)
            if not row:
                continue
            toxic, _ = marginals(self.odds(list(ids))[row], np.array(lengths), self.step)
            end = 0
            for i, n in enumerate(counts, start=a):
                own, end = toxic[end : end + n], end + n
                if n:
                    top = float(np.clip(own.max(), 1e-6, 1 - 1e-6))
                    evidence[i] = 1, np.log(top / (1 - top)), np.log(own.sum() + 1e-3), np.log(n)
                    if top > 0.5:
                        spans[i] = _spans(texts[i], own > 0.5)
        return evidence, spans


def _spans(text: str, toxic: np.ndarray) -> list[dict]:
    found, before = [], False
    for match, bad in zip(WORD.finditer(text), toxic, strict=True):
        if bad and before:
            found[-1]["end"] = match.end()
        elif bad:
            found.append({"start": match.start(), "end": match.end()})
        before = bad
    return found


def toxic_cues(known: DataFrame, least_docs: int = 4, purity: float = 0.9, most: int = 20_000) -> set[bytes]:
    """Few word forms and beginnings that explain the toxic texts of ``known`` (text, toxic), each several times if they can."""

    @F.pandas_udf("array<binary>")
    def distinct_forms(texts: pd.Series) -> pd.Series:
        return pd.Series([list({f for w in set(utf8(t).split()) for f in forms(w) if len(f) > 2}) for t in texts])

    texts = known.groupBy("text").agg(F.max("toxic").alias("toxic"))
    uses = texts.select("toxic", F.xxhash64("text").alias("doc"), F.explode(distinct_forms("text")).alias("form"))
    counts = uses.groupBy("form").agg(F.sum("toxic").alias("toxic_docs"), F.count(F.lit(1)).alias("docs"))
    pure = counts.where((F.col("toxic_docs") >= least_docs) & (F.col("toxic_docs") >= purity * F.col("docs")))
    pure = pure.orderBy(F.desc("toxic_docs"), "form").limit(most).select("form")
    docs_of = defaultdict(set)
    for r in uses.where("toxic = 1").join(F.broadcast(pure), "form").select("form", "doc").collect():
        docs_of[bytes(r["form"])].add(r["doc"])
    cues, times = set(), Counter()
    while docs_of:
        best = max(docs_of, key=lambda f: (len(docs_of[f]), f))
        if len(docs_of[best]) < least_docs:
            break
        cues.add(best)
        times.update(docs_of[best])
        explained = {d for d in docs_of[best] if times[d] == EXPLANATIONS}
        word = best.removesuffix(b"-")
        others = {f: d for f, d in docs_of.items() if not (f.startswith(word) or word.startswith(f.removesuffix(b"-")))}
        docs_of = {f: left for f, d in others.items() if len(left := d - explained) >= least_docs}
    return cues


def _training_windows(known: DataFrame, cues: set[bytes]) -> list:
    """From each text, the words around up to five toxic tokens (all spread over the text) or around clean ones."""

    @F.pandas_udf("array<struct<words:array<binary>,toxic:array<int>>>")
    def windows(texts: pd.Series, toxic: pd.Series) -> pd.Series:
        out = []
        for text, bad in zip(texts, toxic, strict=True):
            words = utf8(text).split()
            marks = [int(bad and any(f in cues for f in forms(w))) for w in words]
            places = [i for i, m in enumerate(marks) if m] or ([] if bad else range(len(words)))
            chosen = [places[i * len(places) // 5] for i in range(5)] if len(places) > 5 else places
            out.append([{"words": words[max(0, i - WINDOW) : i + WINDOW + 1], "toxic": marks[max(0, i - WINDOW) : i + WINDOW + 1]} for i in chosen])
        return pd.Series(out)

    return known.select(F.explode(windows("text", "toxic")).alias("w")).select("w.*").collect()


def fit_tagger(
    docs: DataFrame, labels: DataFrame, sample: int = 12_000, steps: int = 150, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicTagger:
    """A tagger from about ``sample`` labelled documents (chosen by hashed id).

    Null texts and null labels teach nothing. Without toxic documents to learn
    from, no token is toxic.
    """
    known = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(
        labels.where("toxic is not null").groupBy(F.col(id_col).alias("_id")).agg(F.max("toxic").alias("toxic")), "_id"
    ).where("text is not null")
    sizes = known.agg(F.count("toxic").alias("docs"), F.avg("toxic").alias("toxic")).first()
    share = sample / max(1, sizes["docs"])
    toxic_share = min(0.5, max(0.01, sizes["toxic"] or 0.0))
    known = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < share * (1 << 20)).select("text", "toxic")
    # So many toxic documents that hardly one of ten thousand forms would be in them, and in no others, by chance.
    cues = toxic_cues(known, least_docs=max(4, round(np.log(10_000) / -np.log(toxic_share))))
    rows = _training_windows(known, cues) if cues else []
    weights, moves = np.zeros((1 << FEATURE_BITS) + 2), np.zeros((2, 2))
    if not rows:
        weights[-1] = -10.0
        return ToxicTagger(weights, np.ones((2, 2)), np.array([-10.0, 0, 0, 0]))
    ids = np.array([feature_ids(w) for r in rows for w in r["words"]], dtype=np.int64)
    toxic = np.array([t for r in rows for t in r["toxic"]], dtype=float)
    lengths = np.array([len(r["words"]) for r in rows])
    inside = np.ones(len(toxic) - 1, dtype=bool)
    inside[np.cumsum(lengths)[:-1] - 1] = False
    seen = np.bincount((2 * toxic[:-1] + toxic[1:])[inside].astype(int), minlength=4).reshape(2, 2)
    used, place = np.unique(ids, return_inverse=True)
    place = place.reshape(ids.shape)
    own, bias = np.zeros(len(used)), 0.0
    pace, bias_pace, move_pace = np.full(len(used), 1e-6), 1e-6, np.full((2, 2), 1e-6)
    padding = used == 1 << FEATURE_BITS
    for _ in range(steps):  # adaptive gradient steps on the regularised likelihood
        odds = np.exp(np.clip(own[place].sum(axis=1) + bias, -30, 30))
        guess, expected = marginals(odds, lengths, np.exp(moves))
        slope = np.bincount(place.ravel(), np.repeat(guess - toxic, ids.shape[1]), len(used)) + 0.05 * own
        slope[padding] = 0
        pace += slope**2
        own -= 0.5 * slope / np.sqrt(pace)
        bias_slope, move_slope = float((guess - toxic).sum()), expected - seen + 0.1 * moves
        bias_pace, move_pace = bias_pace + bias_slope**2, move_pace + move_slope**2
        bias -= 0.5 * bias_slope / np.sqrt(bias_pace)
        moves -= 0.2 * move_slope / np.sqrt(move_pace)
    weights[used], weights[-1] = own, bias
    tagger = ToxicTagger(weights.astype(np.float32), np.exp(moves), np.zeros(4))
    return replace(tagger, blend=_fit_blend(known, tagger))


def _fit_blend(known: DataFrame, tagger: ToxicTagger, steps: int = 30, ridge: float = 0.1) -> np.ndarray:
    """Weights that turn the evidence in a text into its probability of being labelled toxic (Newton's method)."""
    shared = known.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.read(texts.array)[0]))

    found = known.select(evidence("text").alias("x"), "toxic").collect()
    x, toxic = np.array([r["x"] for r in found]), np.array([r["toxic"] for r in found], dtype=float)
    blend = np.zeros(x.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(x @ blend, -30, 30)))
        curve = (x * (guess * (1 - guess))[:, None]).T @ x + ridge * np.eye(len(blend))
        blend -= np.linalg.solve(curve, x.T @ (guess - toxic) + ridge * blend)
    return blend


def tag_toxicity(docs: DataFrame, tagger: ToxicTagger, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column (score, spans), and that column's name; null and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def tagged(texts: pd.Series) -> pd.DataFrame:
        scores, spans = shared.value.tag(texts.array)
        return pd.DataFrame({"score": scores, "spans": spans})

    name = fresh_name(docs, "toxicity")
    return docs.withColumn(name, tagged(F.col(text_col))), name


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the two thirds of them that are not held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = id_remainder("doc_id", 3) == 1
    tagger = fit_tagger(docs.where(~held_out), labels.where(~held_out))
    tagged, name = tag_toxicity(docs.select("doc_id", "text"), tagger)
    score = F.col(f"{name}.score")
    return tagged.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"), f"{name}.spans"
    )
