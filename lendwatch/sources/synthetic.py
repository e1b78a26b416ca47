"""Synthetic applicant generator.

It imitates how a credit file comes about. An applicant has a discipline and a
need for credit. Time with credit and need decide how many accounts were opened;
need and discipline decide how far limits are used and how often payments are
missed; serious arrears follow from earlier ones. Scores are then read off the
file, as a bureau would, and the chance of default follows from the file and from
strain that the file does not show.

Every draw depends on the applicant's key alone, so the table is the same at any
partitioning. The generator is a chain of projections without a shuffle and
scales with the key table it is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.functions.columns import clamp, col, normal_draw, uniform_draw


def _waiting_time(mean: Column | float, draw: Column) -> Column:
    """An exponential time with the given mean."""
    return -F.log(draw) * mean


def _events(rate: Column, draw: Column) -> Column:
    """A count with mean ``rate`` and a long tail (geometric)."""
    return F.floor(F.log(draw) / F.log(rate / (1 + rate)))


def _share(strength: Column) -> Column:
    return 1 / (1 + F.exp(-strength))


def synthetic_applicants(keys: DataFrame, key: str = "key", id_prefix: str = "APP_") -> DataFrame:
    """One synthetic applicant per row of ``keys`` (a non-negative integer key)."""
    chance, bell = (lambda name: uniform_draw(key, name)), (lambda name: normal_draw(key, name))
    discipline, need = F.col("_discipline"), F.col("_need")
    files = keys.select(col(key).alias(key)).withColumn("_discipline", bell("discipline"))
    files = files.withColumn("_need", 0.9 * bell("need") - 0.4 * discipline)
    value = {
        "months_since_oldest_trade": 6 + _waiting_time(130.0, chance("first account")),
        "revolving_utilization_pct": F.round(100 * _share(0.9 * need - 0.5 * discipline - 0.3), 1),
        "num_inquiries_6m": _events(0.8 * F.exp(0.6 * need), chance("inquiries")),
        "num_delinq_30_12m": _events(0.35 * F.exp(0.5 * need - 0.9 * discipline), chance("late")),
        "payment_velocity_trend": F.round(0.45 * discipline + 0.3 * bell("pace"), 2),
        "balance_trend_12m": F.round(0.3 * need + 0.3 * bell("balance"), 2),
    }
    files = files.withColumns({name: _within(name, v) for name, v in value.items()})

    age, late = F.col("months_since_oldest_trade"), F.col("num_delinq_30_12m")
    value = {
        "num_trades_ever": 2 + age / 14 * F.exp(0.35 * need) * chance("accounts"),
        "months_since_newest_trade": F.least(age, _waiting_time(14 * F.exp(-0.5 * need), chance("last account"))),
        "num_delinq_60_12m": F.floor(late * chance("later")),
        "num_delinq_90_ever": _events((0.1 + 0.4 * late) * F.sqrt(age / 130), chance("arrears")),
        "bankruptcy_flag": (chance("bankruptcy") < 0.02 + 0.04 * late).cast("int"),
    }
    files = files.withColumns({name: _within(name, v) for name, v in value.items()})

    used, bankrupt = F.col("revolving_utilization_pct"), F.col("bankruptcy_flag")
    points = 760 + age / 8 - 1.3 * used - 32 * late - 14 * F.col("num_delinq_90_ever") - 70 * bankrupt - 5 * F.col("num_inquiries_6m")
    open_trades = 1 + F.col("num_trades_ever") * (0.2 + 0.6 * chance("open"))
    value = {
        "fico_score": points + 12 * bell("first bureau"),
        "vantage_score": points - 8 + 14 * bell("second bureau"),
        "vendor_bankruptcy_score": 1.6 * points - 500 + 60 * bell("vendor"),
        "num_open_trades": open_trades,
        "total_revolving_balance": F.round(used * open_trades * F.exp(3.2 + 0.5 * bell("limits"))),
        "total_installment_balance": F.round(F.exp(9.6 + 0.4 * need + 0.8 * bell("loans"))),
    }
    files = files.withColumns({name: _within(name, v) for name, v in value.items()})

    strain = 0.55 * late + 0.015 * used + 0.9 * bankrupt + 0.12 * F.col("num_inquiries_6m") - age / 400 + 0.8 * bell("unseen strain")
    return files.select(
        F.format_string(id_prefix + "%010d", col(key).cast("long")).alias("applicant_id"),
        *S.FEATURES_TABLE_ORDER,
        (chance("default") < _share(strain - 1.4)).cast("int").alias(S.LABEL),
    )


def _within(feature: str, value: Column) -> Column:
    """The value in the feature's allowed range and type."""
    low, high = S.FEATURE_RANGES[feature]
    return clamp(value, low, high).cast("double" if isinstance(low, float) else "int")
