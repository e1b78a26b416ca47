"""Re-scoring on new bureau files."""

import tempfile

import pytest

from lendwatch import schema as S
from lendwatch.operators.scorecard import Scorecard
from lendwatch.plans import refresh
from lendwatch.plans.refresh import rescore_on_bureau_refresh, rescore_on_new_files

CARD = Scorecard("v1", 0.0, (("fico_score", -0.01, 600.0), ("num_open_trades", 0.5, 5.0)))
LINES = "file_name string, line_no int, line string"


@pytest.fixture
def current(spark):
    rows = [(i, 500 + 100 * n, 5) for n, i in enumerate("ABC")]
    others = ", ".join(f"cast(null as {S.feature_type(f).simpleString()}) as {f}" for f in S.FEATURES_MODEL_ORDER if f not in ("fico_score", "num_open_trades"))
    return spark.createDataFrame(rows, "applicant_id string, fico_score int, num_open_trades int").selectExpr("*", *others.split(", "))


def found(df):
    return {r["applicant_id"]: (r["file_name"], r["line_no"], r["decision_before"], r["decision_after"], r["changed"]) for r in df.collect()}


def test_each_file_is_used_once_and_the_newest_record_counts(spark, current):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = "applicant_id,FICO_SCORE,num_open_trades"
    day2 = [("f2", 1, header), ("f2", 2, "A,900,"), ("f2", 3, "A,950,x"), ("f2", 4, "Z,700,5"), ("f2", 5, ",700,5")]
    day1 = [("f1", 1, header), ("f1", 2, "A,300,1"), ("f1", 3, "B,800,5"), ("f1", 4, "B,,9")]

    def run(rows):
        return found(rescore_on_new_files(spark, spark.createDataFrame(rows, LINES), current, CARD, state))

    # A keeps its stored trades, since the record has none; its second line is rejected.
    assert run(day2) == {"A": ("f2", 2, "DECLINE", "APPROVE", True)}
    assert run(day2) == {}
    # An earlier file that lands late covers A too, whose newest record stays that of the later file.
    assert run(day2 + day1) == {"A": ("f2", 2, "DECLINE", "APPROVE", True), "B": ("f1", 4, "DECLINE", "DECLINE", False)}


def test_a_stopped_run_is_repeated(spark, current, monkeypatch):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.createDataFrame([("f1", 1, "applicant_id,fico_score"), ("f1", 2, "C,350")], LINES)
    monkeypatch.setattr(refresh, "compare_on_fresh_values", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        rescore_on_new_files(spark, lines, current, CARD, state)
    monkeypatch.undo()
    assert found(rescore_on_new_files(spark, lines, current, CARD, state)) == {"C": ("f1", 2, "APPROVE", "DECLINE", True)}
