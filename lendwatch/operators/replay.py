"""Repeat past decisions with what was known and in production at that moment.

Each decision needs its applicant's latest application up to then. Both tables
are laid on one time line per applicant and cut into days, so that an
applicant who is decided all the time spreads over many tasks; the last
application of the earlier days enters each day as its first row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.functions.columns import norm_name
from lendwatch.functions.policy import decision
from lendwatch.operators.scorecard import load_scorecard

#: Assignments of one alias that a replay accepts; they become one expression.
MAX_ASSIGNMENTS = 500


def alias_history(aliases: DataFrame, alias: str) -> list[tuple[datetime, str]]:
    """(set_at, version in lower case) of an alias, latest first; of equal times the greater version name holds."""
    own = aliases.where((norm_name("alias") == F.lit(alias.strip().lower())) & F.col("set_at").isNotNull())
    rows = own.groupBy("set_at").agg(F.max(norm_name("model_version")).alias("v")).limit(MAX_ASSIGNMENTS + 1).collect()
    if len(rows) > MAX_ASSIGNMENTS:
        raise ValueError(f"alias {alias!r} has more than {MAX_ASSIGNMENTS} assignments")
    return sorted(((r["set_at"], r["v"]) for r in rows), reverse=True)


def version_at(history: Sequence[tuple[datetime, str]], at: Column) -> Column:
    """The version in force at a time, null before the first assignment."""
    version = F.lit(None).cast("string")
    for set_at, name in reversed(history):
        version = F.when(at >= F.lit(set_at.isoformat(sep=" ")).cast("timestamp_ntz"), F.lit(name)).otherwise(version)
    return version


def latest_before(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str, payload: Sequence[str]) -> DataFrame:
    """``events`` with the ``payload`` columns of their key's latest state at or before their time.

    Events with a null key or time, or without an earlier state, get nulls.
    ``states`` of the same key and time must be equal.
    """
    kept = F.struct(*[F.col(c) for c in events.columns]).alias("event")
    found = F.struct(*[F.col(c) for c in payload])
    state = states.select(F.col(key).alias("key"), F.col(state_time).alias("at"), found.alias("state")).where("key IS NOT NULL AND at IS NOT NULL")
    state_type, placed = state.schema["state"].dataType, F.col(key).isNotNull() & F.col(event_time).isNotNull()
    event = events.where(placed).select(
        F.col(key).alias("key"), F.to_date(event_time).alias("day"), F.col(event_time).alias("at"), F.lit(None).cast(state_type).alias("state"), kept
    )
    event_type = event.schema["event"].dataType

    last = state.groupBy("key", F.to_date("at").alias("day")).agg(F.max_by("state", "at").alias("state"))
    days = last.unionByName(event.select("key", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("key", "day").agg(F.first("state", ignorenulls=True).alias("state"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("key", "day", F.lit(None).cast("timestamp_ntz").alias("at"), F.last("state", ignorenulls=True).over(earlier).alias("state"))

    known = carried.unionByName(state.withColumn("day", F.to_date("at"))).withColumn("event", F.lit(None).cast(event_type))
    line = Window.partitionBy("key", "day").orderBy(F.col("at").asc_nulls_first(), F.col("event").isNotNull())
    line = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = known.unionByName(event).withColumn("state", F.last("state", ignorenulls=True).over(line)).where("event IS NOT NULL")
    unplaced = events.where(~placed).select(F.lit(None).cast(state_type).alias("state"), kept)
    return filled.select("state", "event").unionByName(unplaced).select("event.*", *[F.col(f"state.{c}").alias(c) for c in payload])


def replay_decisions(log: DataFrame, apps: DataFrame, weights: DataFrame, aliases: DataFrame, alias: str = "production") -> DataFrame:
    """Every logged decision beside the one its application and version give.

    Applications are scored once with every version the alias ever had, so
    only their probabilities travel to the decisions.
    """
    history = alias_history(aliases, alias)
    cards = {version: load_scorecard(weights, version) for version in sorted({v for _, v in history})}
    scores = {f"p{i}": (v, card) for i, (v, card) in enumerate(cards.items()) if card is not None}
    scored = apps.select("applicant_id", "submitted_at", *[card.probability().alias(name) for name, (_, card) in scores.items()])
    decided = latest_before(
        log.select("applicant_id", "scored_at", "decision"), scored, "applicant_id", "scored_at", "submitted_at", ["submitted_at", *scores]
    ).withColumn("model_version", version_at(history, F.col("scored_at")))
    own = F.coalesce(*[F.when(F.col("model_version") == v, F.col(name)) for name, (v, _) in scores.items()], F.lit(None).cast("double"))
    replayed = decided.withColumn("prob_replayed", own).withColumn("decision_replayed", decision("prob_replayed"))
    return replayed.select(
        "applicant_id", "scored_at", "decision", "submitted_at", "model_version", "prob_replayed", "decision_replayed",
        (F.col("decision") == F.col("decision_replayed")).alias("reproduced"),
    )
