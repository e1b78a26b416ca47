import os
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendwatch.llm import language, packing, quality, toxicity
from tests.llm.conftest import prose


def test_packing_round_trip(odd_docs, odd_rows, no_docs):
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(odd_docs, packing.default_ranks(), window=256).cache()
    rows = pieces.collect()
    ends, line = {}, {}
    for r in rows:
        assert r["length"] * 4 == len(r["ids"]) and zlib.crc32(r["ids"]) == r["ids_crc32"]
        line[r["sequence_id"] * 256 + r["offset"]] = r
    at, tokens = 0, []
    for place in sorted(line):
        assert place == at
        at += line[place]["length"]
        tokens.append(np.frombuffer(line[place]["ids"], "<u4"))
        ends.setdefault(line[place]["doc_id"], []).append(line[place])
    documents = np.split(np.concatenate(tokens), np.flatnonzero(np.concatenate(tokens) == 1) + 1)[:-1]
    expected = sorted([*reader.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in odd_rows)
    assert sorted(d.tolist() for d in documents) == expected
    windows = packing.packed_sequences(pieces).collect()
    assert sum(len(w["ids"]) for w in windows) == 4 * at and all(len(w["ids"]) == 1024 for w in windows if w["sequence_id"] < at // 256)
    assert packing.pack_documents(no_docs, packing.default_ranks()).count() == 0


def test_special_tokens_in_texts_are_single_ids(spark):
    """Texts made up for the test, with the special token at either end, doubled, inside a word and cut short."""
    texts = ["<|endoftext|>", "one <|endoftext|> two", "a<|endoftext|><|endoftext|>\n b", "<|endoftext| >", "end  <|endoftext|>"]
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), packing.default_ranks())
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in pieces.collect()}
    assert found == {i: [*reader.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert found[0] == [50256, 1]


def test_very_long_white_space(spark):
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    gaps = [" " * 2_000_000, "\n" * 1_200_000, " \n\u00a0" * 400_000]
    texts = [t for gap in gaps for t in (f"one{gap}two", f"{gap}!", f"end {gap}", f"a{gap}<|endoftext|>{gap}")]
    encoder = packing._encoder(open(packing.default_ranks(), "rb").read())
    for text in texts:
        assert packing.token_ids(encoder, text) == reader.encode(text, add_special_tokens=False).ids


def test_languages(odd_docs, no_docs):
    model = language.fit_language_model(odd_docs, language.default_pieces())
    found, name = language.identify(odd_docs, model)
    rows = {r["doc_id"]: r[name] for r in found.collect()}
    assert all(rows[i]["lang"] == ("fr" if i % 3 else "en") for i in range(40) if i != 5)
    assert [rows[i]["lang"] for i in (300, 301, 302, None)] == ["und"] * 4 and rows[401]["lang"] in ("en", "fr")
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert language.fit_language_model(no_docs, language.default_pieces()).score(["the"])[0] == ["und"]


def test_languages_with_hardly_a_word(spark):
    """A language of dots only, and one that has a single text under many ids."""
    rows = [(i, prose(i, 20, "fr"), "fr") for i in range(20)] + [(100, "...", "dots")] + [(i, prose(7, 30), "en") for i in range(200, 800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs, language.default_pieces(), docs_per_language=50)
    assert model.languages == ["dots", "en", "fr"] and model.score([prose(7, 30), prose(3, 20, "fr")])[0] == ["en", "fr"]


def test_forward_sums_all_segmentations():
    pieces = language.read_pieces(language.default_pieces())
    chance = np.append(np.random.default_rng(0).random(sum(map(len, pieces))), 0)[:, None] / 100
    known = {int(k): chance[i, 0] for i, k in enumerate(np.concatenate(pieces))}

    def total(word):
        return sum(known.get(language.piece_hash(word[:n]), 0) * total(word[n:]) for n in range(1, len(word) + 1)) if word else 1.0

    words = [b" the", b" weather", b"x", "é".encode(), b" nothing", b" international"]
    assert np.allclose(language.Words(words, pieces).scores(chance)[:, 0], np.log([total(w) for w in words]))


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]


def test_quality_counts(odd_rows):
    texts = [r[1] for r in odd_rows if len(r[1] or "") < 3000] + ["a a a", "a a a a", "a b c a b c", "x\nx\n \n \nx #|", "é\x0b\x0cé\r\nb"]
    for text in texts:
        assert quality.statistics(text)[0] == plain_counts(text)


def test_trees_keep_directions():
    draw = np.random.default_rng(4)
    rows = draw.random((3000, 2))
    good = ((rows[:, 0] < 0.5) ^ (draw.random(3000) < 0.1) ^ (np.abs(rows[:, 0] - 0.8) < 0.05)).astype(float)
    model = quality.fit_trees(rows, good, [-1, 0])
    line = model.probability(np.stack([np.linspace(0, 1, 500), np.full(500, 0.5)], axis=1))
    assert (np.diff(line) <= 1e-12).all() and line[0] > 0.8 > 0.3 > line[-1]


def test_quality_rules(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(40)] + [(7, None)], "doc_id long, quality int")
    judged, name = quality.judge(odd_docs, quality.fit_quality_model(odd_docs, labels))
    rows = {r["doc_id"]: r[name] for r in judged.collect()}
    assert all(r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"]) for r in rows.values())
    assert not any(r["kept"] and r["base_failed"] for r in rows.values())
    assert quality.judge(no_docs, quality.fit_quality_model(no_docs, labels))[0].count() == 0
    # One Python worker a core: each further step in Python keeps one more.
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_marginals_match_enumeration():
    odds, step = np.array([0.5, 3.0, 0.2, 2.0, 1.5]), np.array([[2.0, 0.5], [0.7, 1.8]])
    expected = []
    for own in (odds[:3], odds[3:]):
        paths = {}
        for code in range(2 ** len(own)):
            path = [code >> i & 1 for i in range(len(own))]
            weight = np.prod([o**y for o, y in zip(own, path, strict=True)]) * step[0, path[0]]
            paths[tuple(path)] = weight * np.prod([step[a, b] for a, b in zip(path, path[1:], strict=False)])
        total = sum(paths.values())
        expected += [sum(w for p, w in paths.items() if p[i]) / total for i in range(len(own))]
    assert np.allclose(toxicity.marginals(odds, np.array([3, 2]), step)[0], expected)


def test_toxicity(spark, no_docs):
    """Insults are made up for the test: any word that starts with 'zork'."""
    texts = [prose(i, 80) + (f" zork{prose(i, 1)} you zorkly " if i % 4 == 0 else " ") + prose(i + 500, 40) for i in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, prose(3, 30_000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("toxicity", F.lit(1))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 200) if i % 5], "doc_id long, toxic int")
    tagged, name = toxicity.tag_toxicity(docs, toxicity.fit_tagger(docs, labels))
    found = {r["doc_id"]: (r["text"], r[name]) for r in tagged.collect()}
    assert all((found[i][1]["score"] >= 0.7) == (i % 4 == 0) for i in range(200))
    text, first = found[0]
    assert "zork" in text[first["spans"][0]["start"] : first["spans"][0]["end"]]
    assert [found[i][1]["score"] < 0.5 for i in (900, 901, 902)] == [True] * 3
    assert toxicity.tag_toxicity(no_docs, toxicity.fit_tagger(no_docs, labels))[0].count() == 0
