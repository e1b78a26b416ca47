import zlib
from collections import Counter, defaultdict

import numpy as np

from lendwatch.llm.mixing import mix_sources, mixed_documents, source_targets
from lendwatch.llm.shards import assign_shards, minimax_cuts

NAMES = ("words", "all", "target", "copies", "finish")


def smallest_capacity(sizes, shards):
    """Brute force over all capacities."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, left = 1, capacity
        for size in sizes:
            if size > left:
                used, left = used + 1, capacity
            left -= size
        if used <= shards:
            return capacity


def test_cuts_are_minimax(spark):
    draw = np.random.default_rng(5)
    for shards, spread in ((3, 40), (7, 400)):
        sizes = {f"{draw.integers(1 << 62):032x}"[::-1]: int(draw.integers(1, spread)) for _ in range(150)}
        keyed = spark.createDataFrame(list(sizes.items()), "key string, size long")
        cuts = minimax_cuts(keyed, shards)
        totals = Counter()
        for key, size in sizes.items():
            totals[sum(key > c for c in cuts)] += size
        assert max(totals.values()) == smallest_capacity([sizes[k] for k in sorted(sizes)], shards)


def test_shards_hold_every_row_once(odd_docs, odd_rows, no_docs):
    rows = assign_shards(odd_docs, 6).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r[0] for r in odd_rows)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        homes[r["text_crc32"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(6))
    assert all(len(h) == 1 for h in homes.values())
    text = next(r[1] for r in odd_rows if r[0] == 402)
    assert {(r["size"], r["text_crc32"]) for r in rows if r["doc_id"] == 402} == {(len(text.encode()) + 8, zlib.crc32(text.encode()))}
    assert assign_shards(no_docs, 4).count() == 0


def test_targets_share_the_excess():
    targets = source_targets([("b", 10), (None, 1000), ("a", 1000)], lambda rank: 1 + rank % 3, 3)
    assert [t[0] for t in targets] == ["a", "b", None]
    assert [round(t[2], 6) for t in targets] == [495.0, 30.0, 1485.0]


def test_mix_meets_targets(odd_docs, odd_rows, no_docs):
    mix = mix_sources(odd_docs, names=NAMES)
    rows = mix.collect()
    assert len(rows) == len(odd_rows)
    taken, largest, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r["copies"] <= 3 and r["words"] == len((r["text"] or "").encode().split())
        taken[r["source"]] += r["copies"] * r["words"]
        largest[r["source"]] = max(largest[r["source"]], r["words"])
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    again = {(r["doc_id"], r["words"], r["copies"]) for r in mix_sources(odd_docs.repartition(7), names=NAMES).collect()}
    assert again == {(r["doc_id"], r["words"], r["copies"]) for r in rows}
    mixed = mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert mix_sources(no_docs).count() == 0
