"""Running totals and as-of lookups against plain Python, with extreme values among the rows."""

import bisect
import itertools

import pytest

from lendwatch.operators import cumulative as C


@pytest.fixture(scope="module")
def balances(spark):
    """2,000 small balances in each of two groups, two extreme ones in the first; a third group has one row."""
    rows = [(f"g{i % 2}", float(i // 2), i % 7) for i in range(4000)]
    rows += [("g0", 1e15, 3), ("g0", -1e12, 5), ("lone", 4.0, 1)]
    return rows, spark.createDataFrame(rows, "g string, v double, n int")


@pytest.mark.parametrize("groups", [["g"], []])
def test_running_totals_match_a_plain_sum(balances, groups):
    rows, df = balances
    if not groups:
        rows = [r for r in rows if r[0] == "g0"]
        df = df.where("g = 'g0'")
    wanted = {}
    for g, own in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        total = 0
        for _, v, n in own:
            total += n
            wanted[g, v] = total
    found = C.running_totals(df, groups, "v", ["n"], with_next=True).collect()
    assert {(r["g"], r["v"]): r["cum_n"] for r in found} == wanted
    values = sorted(v for g, v, _ in rows if g == "g0")
    after = dict(zip(values, [*values[1:], None], strict=True))
    assert {r["v"]: r["next_v"] for r in found if r["g"] == "g0"} == after


@pytest.mark.parametrize("groups", [["g"], []])
def test_lookup_finds_the_last_value_at_or_below(spark, balances, groups):
    rows, df = balances
    own = sorted((v, n) for g, v, n in rows if g == "g0")
    points = [-1e13, -1e12, -5.0, 0.0, 0.5, 17.0, 1999.5, 5e14, 1e15, 1e16]
    asked = spark.createDataFrame([("g0", p) for p in points], "g string, p double")
    found = C.asof_lookup(asked, df.where("g = 'g0'"), groups, "p", "v", ["n"]).collect()
    for r in found:
        at = bisect.bisect_right(own, (r["p"], 99)) - 1
        assert (r["asof_value"], r["asof_n"]) == (own[at] if at >= 0 else (None, None))
    assert len(found) == len(points)
