import re
from collections import Counter, defaultdict

from lendwatch.llm.divergence import compare_sources


def by_hand(rows, least_docs=10, top=10):
    """All differences, term by term."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, source in uses:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(counts, kept=kept):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (size + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own, whole = shares(uses[lang, source]), shares(sum((c for (x, _), c in uses.items() if x == lang), Counter()))
        pairs = [(-sum(apart(own[t], q) for t, q in shares(c).items()), s.encode()) for (x, s), c in uses.items() if x == lang and s != source]
        telling = [(-apart(own[t], whole[t]), t.encode()) for t in kept if uses[lang, source][t] and own[t] > whole[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(telling)[:top])):
            out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, start=1)]
    return sorted(out)


def found(result):
    return sorted(tuple(r[c] for c in ("lang", "source", "part", "item", "value", "rank")) for r in result.collect())


def test_differences_match_the_sums_over_all_terms(odd_docs, odd_rows):
    rows = [(r[2], r[3], r[1]) for r in odd_rows]
    assert found(compare_sources(odd_docs)) == by_hand(rows)
    assert found(compare_sources(odd_docs, least_docs=2, top_terms=3)) == by_hand(rows, 2, 3)


def test_many_trees_and_flushes_change_nothing(odd_docs, odd_rows, monkeypatch):
    monkeypatch.setattr("lendwatch.llm.divergence.ROWS_A_TREE", 3)
    assert found(compare_sources(odd_docs, least_docs=1)) == by_hand([(r[2], r[3], r[1]) for r in odd_rows], 1)


def test_no_documents_and_no_kept_terms(no_docs, spark):
    assert compare_sources(no_docs).count() == 0
    few = spark.createDataFrame([("en", "a", "One word"), ("en", "b", None), (None, None, "7")], "lang string, source string, text string")
    assert found(compare_sources(few)) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
