import tracemalloc

import numpy as np
import xxhash

from lendwatch.llm import components
from lendwatch.llm.components import connected_components
from lendwatch.llm.simhash import bucket_links, fingerprint, fingerprint_links, near_duplicates
from lendwatch.llm.vectors import near_duplicate_vectors
from lendwatch.session import cut


def roots(nodes, pairs):
    """Smallest reachable node, by plain propagation."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def plain_fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components(spark):
    draw = np.random.default_rng(1)
    pairs = [(int(a), int(b)) for a, b in draw.integers(0, 300, (200, 2))] + [(i, i + 1) for i in range(400, 440)] + [(999, i) for i in range(500, 600)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    assert found == {n: r for n, r in roots(linked, [p for p in pairs if p[0] != p[1]]).items()}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_an_ordered_chain_takes_few_steps(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "cut", lambda df: stored.append(df) or cut(df))
    rows = connected_components(spark.range(10_000).selectExpr("id as a", "id + 1 as b")).collect()
    assert len(rows) == 10_001 and {r["root"] for r in rows} == {0} and len(stored) <= 2 * 30


def test_links_join_all_prints_within_the_distance(spark):
    draw = np.random.default_rng(2)
    centres = [int(x) for x in draw.integers(0, 1 << 63, 60)]
    prints = {c ^ sum({1 << int(b) for b in draw.integers(0, 64, int(draw.integers(0, 5)))}) for c in centres for _ in range(8)} | {0, (1 << 64) - 1}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    near = [(signed[a], signed[b]) for a in prints for b in prints if (a ^ b).bit_count() <= 4]
    rows = spark.createDataFrame([(p,) for p in signed.values()], "fp long")
    links = [(r["a"], r["b"]) for r in fingerprint_links(rows, 4).collect()]
    assert set(links) <= set(near) and roots(signed.values(), links) == roots(signed.values(), near)


def test_large_buckets_are_dealt_further(monkeypatch):
    prints = np.array([1 << i for i in range(64)] + [0b111, 0b11111], dtype=np.uint64)

    def joined():
        a, b = (np.concatenate(x) for x in zip(*[bucket_links(prints, p, 4, 2) for p in range(16)], strict=True))
        return roots(prints.tolist(), zip(a.tolist(), b.tolist(), strict=True))

    whole = joined()
    monkeypatch.setattr("lendwatch.llm.simhash.VARIANTS_AT_ONCE", 500)
    assert joined() == whole


def test_comparing_variants_takes_little_memory():
    prints = np.random.default_rng(6).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    tracemalloc.start()
    bucket_links(prints, 3, 4, 2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 50e6


def test_near_duplicate_documents(odd_docs, odd_rows, no_docs):
    table, fp, component, first = near_duplicates(odd_docs)
    rows = table.collect()
    assert len(rows) == len(odd_rows) and {"component_id", "size"} <= set(table.columns)
    assert all(int(r[fp], 16) == fingerprint(r["text"], 4) for r in rows)
    assert all(fingerprint(r[1], 4) == plain_fingerprint(r[1]) for r in odd_rows if len(r[1] or "") < 9000)
    by_component = {}
    for r in rows:
        by_component.setdefault(r[component], []).append(r)
    # Two different texts carry the id 5, so two components have it.
    assert all(sum(r[first] for r in own) == 1 + (c == 5) for c, own in by_component.items())
    assert all(c == min((r["doc_id"] for r in own if r["doc_id"] is not None), default=None) for c, own in by_component.items())
    assert len(by_component[100]) == 20 and {r["doc_id"] for r in by_component[200]} == {200, 201}
    assert near_duplicates(no_docs)[0].count() == 0


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(300, 16))
    points = np.concatenate([base, base[:60] + draw.normal(scale=0.12, size=(60, 16)), base[:1] + draw.normal(scale=0.08, size=(80, 16)), base[:5]])
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points.astype(np.float32))]
    strange = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0]), (905, [float("inf")] + [1.0] * 15)]
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows + strange, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([p for _, p in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    true = linked.sum(axis=1) - 1
    got = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (got == true).all()
    root = roots(range(len(rows)), list(zip(*np.nonzero(linked), strict=True)))
    assert all(found[i]["component_id"] == root[i] for i in root)
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i, _ in strange)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def near_copies(draw, groups, size, width=16):
    """Unit vectors made up for the test: groups of distinct vectors, with cosines far above the limit within each."""
    centres = np.linalg.qr(draw.normal(size=(width, groups)))[0].T
    points = (centres[:, None] + draw.normal(scale=0.01, size=(groups, size, width))).reshape(-1, width)
    return [(i, [float(x) for x in p]) for i, p in enumerate(points)]


def test_a_group_over_many_clusters_keeps_all_links(spark, monkeypatch):
    monkeypatch.setattr("lendwatch.llm.vectors.CLUSTER_SIZE", 20)
    monkeypatch.setattr("lendwatch.llm.vectors.QUERY_VALUES", 16 * 700, raising=False)
    rows = near_copies(np.random.default_rng(4), 1, 2000)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == 2000 and {(r["n_links"], r["component_id"]) for r in found} == {(1999, 0)}


def test_groups_without_a_bridge_keep_all_links(spark):
    rows = near_copies(np.random.default_rng(5), 6, 100)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == 600 and all((r["n_links"], r["component_id"]) == (99, r["vec_id"] // 100 * 100) for r in found)
