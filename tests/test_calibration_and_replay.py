"""Calibrated rates against a brute-force fit, and replayed decisions of applicants decided many times."""

import random
from datetime import datetime, timedelta
from fractions import Fraction

from lendwatch.operators.calibration import calibrate
from lendwatch.operators.replay import latest_before


def best_fit(rows):
    """Rate of each score: the largest over starts of the smallest over ends of the mean between them."""
    scores = sorted({p for p, _ in rows})
    counts = [(sum(p == s for p, _ in rows), sum(y for p, y in rows if p == s)) for s in scores]

    def mean(i, j):
        return Fraction(sum(d for _, d in counts[i : j + 1]), sum(n for n, _ in counts[i : j + 1]))

    last = len(scores)
    return {s: max(min(mean(i, j) for j in range(k, last)) for i in range(k + 1)) for k, s in enumerate(scores)}


def test_calibration_equals_brute_force(spark):
    draw = random.Random(5)
    rows = [(p, int(draw.random() < p)) for p in (round(draw.random(), 2) for _ in range(150))]
    want = best_fit(rows)
    for copies in (1, 3):
        found = calibrate(spark.createDataFrame(rows * copies, "prob_default double, actual_default int")).orderBy("score_from").collect()
        assert sum(r["count_used"] for r in found) == len(rows) * copies
        assert [r["default_rate"] for r in found] == sorted({float(rate) for rate in want.values()})
        for r in found:
            assert {float(rate) for s, rate in want.items() if r["score_from"] <= s <= r["score_to"]} == {r["default_rate"]}
            assert r["decision"] == ("DECLINE" if r["default_rate"] > 0.35 else "APPROVE")


def test_calibration_of_one_class_and_of_nothing(spark):
    schema = "prob_default double, actual_default int"
    assert [tuple(r) for r in calibrate(spark.createDataFrame([(0.2, 1), (0.9, 1)], schema)).collect()] == [(0.2, 0.9, 1.0, 2, 2, "DECLINE")]
    assert calibrate(spark.createDataFrame([], schema)).count() == 0


def test_latest_before_over_days(spark):
    draw, start = random.Random(3), datetime(2024, 1, 1)

    def moment():
        return start + timedelta(hours=draw.randrange(24 * 9))

    states = sorted({(k, moment()) for k in "aab" * 6})
    events = [(k, moment()) for k in "aaaabc" * 25] + [(None, start), ("a", None), ("a", states[0][1])]
    found = latest_before(
        spark.createDataFrame(events, "id string, seen timestamp_ntz"),
        spark.createDataFrame([(*s, i) for i, s in enumerate(states)] + [(None, start, -1)], "id string, since timestamp_ntz, n int"),
        "id", "seen", "since", ["since", "n"],
    )
    want = []
    for key, seen in events:
        known = [(since, n) for n, (k, since) in enumerate(states) if k == key and seen is not None and since <= seen]
        want.append((key, seen, *max(known, default=(None, None))))
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, want))
