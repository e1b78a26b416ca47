"""Business rules that turn a default probability into decisions and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.functions.columns import band, clean_number, col


def decision(prob: str | Column, threshold: float = S.DECISION_THRESHOLD) -> Column:
    """'DECLINE' when the probability is strictly above the threshold, else
    'APPROVE'; null (or NaN) probability gives null."""
    p = clean_number(prob)
    return F.when(p > F.lit(threshold), F.lit("DECLINE")).when(p.isNotNull(), F.lit("APPROVE"))


def predicted_class(prob: str | Column, threshold: float = S.DECISION_THRESHOLD) -> Column:
    """1 when the probability is strictly above the threshold, else 0; null stays null."""
    p = clean_number(prob)
    return F.when(p.isNotNull(), (p > F.lit(threshold)).cast("int"))


def outcome_text(label: str | Column) -> Column:
    x = col(label)
    return F.when(x == 1, F.lit("Defaulted")).when(x == 0, F.lit("No Default"))


def report_tier(prob: str | Column) -> Column:
    """Five risk tiers where an edge value goes to the higher tier."""
    return band(prob, S.TIER_EDGES, S.REPORT_TIER_LABELS, closed="left")


def screen_tier(prob: str | Column) -> Column:
    """Five risk tiers where an edge value goes to the lower tier."""
    return band(prob, S.TIER_EDGES, S.SCREEN_TIER_LABELS, closed="right")


def six_band(score: str | Column) -> Column:
    return band(score, S.SIX_BAND_EDGES, S.SIX_BAND_LABELS, closed="left")


def four_band(score: str | Column) -> Column:
    return band(score, S.FOUR_BAND_EDGES, S.FOUR_BAND_LABELS, closed="left")

