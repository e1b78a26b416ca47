"""Which sources of a language differ most in their words, and by which words.

Each source spreads a fixed total over the language's kept terms, by its smoothed
counts; two sources differ by the sum of (p - q)^2 / (p + q) over all terms.
Comparing every pair of sources at every term would repeat the same sums: most
terms are missing from most sources, and rare ones have the same few counts.

So each pair starts as if no term occurred anywhere. Terms that occur in one of
the two are corrected by how often each count occurs in a source. Terms that
occur in both come from a frequent-pattern tree: a term's nonzero counts, in the
order of the sources, are a path from the root, and equal beginnings share their
nodes. A node and one of its ancestors give one correction, times the terms
that pass through the node. Trees may be split anywhere: their corrections add up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.llm.common import table
from lendwatch.session import cut

#: The total that a source spreads over the terms.
TOTAL = 1_000_000_000
#: Letters A to Z in lower case and all bytes of other scripts stay; everything else parts terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(128)).lower() + bytes(range(128, 256))
#: Counted terms that a task holds before it passes them on, and rows of counts in one tree.
TERMS_HELD, ROWS_A_TREE = 200_000, 2000


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, uses, docs) over all rows of ``docs`` (lang, source, text), whole texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, docs_with, held = defaultdict(Counter), defaultdict(Counter), 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in uses.items():
                found = docs_with[lang, source]
                names = pa.array(terms.keys(), pa.binary()).cast(pa.string())
                groups = (pa.repeat(pa.scalar(x, pa.string()), len(terms)) for x in (lang, source))
                numbers = (pa.array(x, pa.int64()) for x in (terms.values(), map(found.__getitem__, terms)))
                yield pa.RecordBatch.from_arrays([*groups, names, *numbers], ["lang", "source", "term", "uses", "docs"])
            uses.clear()
            docs_with.clear()

        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
                terms, group = text.as_py().translate(TERM_BYTES).split(), (lang, source)
                before = len(uses[group])
                uses[group].update(terms)
                docs_with[group].update(set(terms))
                held += len(uses[group]) - before
                if held > TERMS_HELD:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    rows = docs.mapInArrow(counted, "lang string, source string, term string, uses long, docs long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))


def share(uses: Column, size: Column, terms: Column) -> Column:
    """What a source gives a term used ``uses`` times: one more than its part of the total, rounded down."""
    wide = uses.cast("decimal(20,0)") + F.lit(2).cast("decimal(1,0)")
    return F.call_function("div", wide * F.lit(TOTAL).cast("decimal(10,0)"), (size + 2 * terms).cast("decimal(20,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def tree_corrections(at: np.ndarray, p: np.ndarray, zero: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, value) for the pairs of sources on the paths of one tree.

    Row i of the sorted paths passes ``at[i]`` (numbers of sources, rising),
    with the shares ``p[i]`` and the shares ``zero[i]`` those sources give an
    unused term, for ``times[i]`` terms.
    """
    depths = np.fromiter(map(len, at), np.int64, len(at))
    filled = np.arange(depths.max(initial=0)) < depths[:, None]
    places, shares, unused = (np.zeros(filled.shape, dtype=np.int64) for _ in range(3))
    for grid, values in ((places, at), (shares, p), (unused, zero)):
        grid[filled] = np.concatenate(values)
    step_differs = ((places[1:] != places[:-1]) | (shares[1:] != shares[:-1]) | (filled[1:] != filled[:-1])).cumsum(axis=1) > 0
    passed = np.concatenate([[0], times.cumsum()])
    sources, compact = np.unique(places[filled], return_inverse=True)
    places[filled] = compact
    sums = np.zeros((len(sources), len(sources)), dtype=np.int64)

    def apart(x, y):
        return (x - y) ** 2 // (x + y)

    for depth in range(1, filled.shape[1]):
        # A node starts where any step so far differs from the row before.
        starts = np.concatenate([[0], np.flatnonzero(step_differs[:, depth]) + 1])
        terms = passed[np.append(starts[1:], len(at))] - passed[starts]
        real = filled[starts, depth]
        nodes, terms = starts[real], terms[real]
        b, pb, zb = places[nodes, depth], shares[nodes, depth], unused[nodes, depth]
        for above in range(depth):
            a, pa, za = places[nodes, above], shares[nodes, above], unused[nodes, above]
            np.add.at(sums, (a, b), terms * (apart(pa, pb) - apart(pa, zb) - apart(za, pb) + apart(za, zb)))
    a, b = np.nonzero(sums)
    return sources[a].astype(np.int32), sources[b].astype(np.int32), sums[a, b]


def _grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        changes = np.flatnonzero(langs[1:] != langs[:-1]) + 1
        for start, end in zip([0, *changes], [*changes, len(langs)], strict=True):
            for first in range(start, end, ROWS_A_TREE):
                part = batch.slice(first, min(ROWS_A_TREE, end - first))
                found = tree_corrections(*(part.column(c).to_numpy(zero_copy_only=False) for c in ("at", "p", "zero", "times")))
                lang = pa.repeat(pa.scalar(langs[first], pa.string()), len(found[0]))
                yield pa.RecordBatch.from_arrays([lang, *map(pa.array, found)], ["lang", "a", "b", "value"])


def compare_sources(
    docs: DataFrame, least_docs: int = 10, top_terms: int = 10, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` ranks all other sources of the language by their difference;
    part ``term`` ranks the ``top_terms`` terms that the source uses more than
    the language as a whole. Terms in fewer than ``least_docs`` of a language's
    documents are left out. Null languages, sources and texts count as empty
    texts. Repeated rows count each time. A source without terms is compared like any other; with
    no kept term all differences are 0. An empty table gives an empty result.

    Memory grows with the number of sources in a language, squared, as the result does.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    by_source = F.array_sort(F.collect_list(F.struct("source", "uses")))
    terms = cut(count_terms(rows).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), by_source.alias("path")).where(F.col("docs") >= least_docs))

    # One row for each source of a language: numbered by name, with its size and its share for an unused term.
    found = terms.select("lang", F.explode("path").alias("use")).groupBy("lang", F.col("use.source").alias("source")).agg(F.sum("use.uses").alias("size"))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    sources = rows.select("lang", "source").distinct().join(found, ["lang", "source"], "left").join(kept, "lang", "left")
    size, n_terms = F.coalesce("size", F.lit(0)), F.coalesce("terms", F.lit(0))
    zero = F.when(n_terms > 0, share(F.lit(0), size, n_terms)).otherwise(1)
    sources = cut(
        sources.select("lang", "source", size.alias("size"), n_terms.alias("terms"), zero.alias("zero"))
        .withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("source")))
    )

    info = F.map_from_entries(F.collect_list(F.struct("source", F.struct("at", "size", "zero"))))
    langs = sources.groupBy("lang").agg(F.first("terms").alias("terms"), F.sum("size").alias("total"), info.alias("sources"))
    patterns = terms.groupBy("lang", "path").agg(F.count(F.lit(1)).alias("times")).join(langs, "lang")
    known = F.transform("path", lambda use: F.element_at("sources", use["source"]))
    paths = patterns.select("lang", "times", "path", "terms", known.alias("known")).select(
        "lang",
        F.col("known.at").alias("at"),
        F.zip_with("path", "known", lambda use, of: share(use["uses"], of["size"], F.col("terms"))).alias("p"),
        F.col("known.zero").alias("zero"),
        "times",
    )
    shared = paths.sortWithinPartitions("lang", "at", "p").mapInArrow(_grow_trees, "lang string, a int, b int, value long")
    # The corrections for both, and for either one: a count's difference from an unused term in the other source.
    uses = terms.select("lang", F.explode("path").alias("use")).select("lang", "use.*")
    counts = uses.groupBy("lang", "source", "uses").agg(F.count(F.lit(1)).alias("times")).join(sources, ["lang", "source"])
    other = sources.select("lang", F.col("at").alias("b"), F.col("zero").alias("other_zero"))
    p = share(F.col("uses"), F.col("size"), F.col("terms"))
    alone = counts.join(other, "lang").where("at <> b").select(
        "lang", F.col("at").alias("a"), "b", (F.col("times") * (difference(p, F.col("other_zero")) - difference(F.col("zero"), F.col("other_zero")))).alias("value")
    )
    base = sources.select("lang", F.col("at").alias("a"), "zero", "terms").join(other, "lang").where("a < b")
    base = base.select("lang", "a", "b", (F.col("terms") * difference(F.col("zero"), F.col("other_zero"))).alias("value"))
    sums = shared.unionByName(alone).unionByName(base).groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value"))
    both = cut(sums)
    both = both.unionByName(both.select("lang", F.col("a").alias("b"), F.col("b").alias("a"), "value"))
    named = sources.select("lang", F.col("at").alias("a"), "source"), sources.select("lang", F.col("at").alias("b"), F.col("source").alias("item"))
    pairs = both.join(named[0], ["lang", "a"]).join(named[1], ["lang", "b"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    in_lang = terms.join(langs.select("lang", "terms", "total"), "lang").select(
        "lang", F.col("term").alias("item"), F.explode("path").alias("use"), "terms", share(F.aggregate("path", F.lit(0).cast("long"), lambda s, u: s + u["uses"]), F.col("total"), F.col("terms")).alias("q")
    )
    in_source = in_lang.select("lang", "item", "q", F.col("use.source").alias("source"), F.col("use.uses").alias("uses")).join(sources, ["lang", "source"])
    telling = in_source.withColumn("p", p).where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", difference(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the words that tell each source."""
    return compare_sources(table(spark, data_dir, "documents"))
