"""The whole monitor on any model's scored table, by naming its columns.

Roles say which columns hold id, time, score, class and actual; every other
column is a feature. Numeric features drift over the baseline's deciles, string
features over their labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwatch import schema as S
from lendwatch.operators import drift as DR
from lendwatch.operators import monitor as M
from lendwatch.session import cut


def features_by_kind(df: DataFrame, roles: dict[str, str]) -> tuple[list[str], list[str]]:
    """Numeric and string feature columns; a column of any other type fails, as it cannot be monitored."""
    kinds = {f.name: f.dataType for f in df.schema.fields if f.name not in roles}
    numeric = [c for c, t in kinds.items() if isinstance(t, M.NUMERIC)]
    texts = [c for c, t in kinds.items() if isinstance(t, T.StringType)]
    if others := set(kinds) - set(numeric) - set(texts):
        raise ValueError(f"columns {sorted(others)} are neither numbers nor strings; drop or convert them")
    return numeric, texts


def monitor_report(source: DataFrame, baseline: DataFrame, roles: dict[str, str], days: int = 1) -> DataFrame:
    """(window_start, family, column_name, metric, metric_value, count_used) for windows of ``days`` days.

    ``roles`` maps column names to id, timestamp, score, class and actual, as in
    ``monitored_table``; the baseline needs no timestamp. Windows are aligned to 1970-01-01.
    """
    M.check_roles(source, roles)
    timeless = {name: role for name, role in roles.items() if role != "timestamp"}
    M.check_roles(baseline, timeless)
    numeric, texts = features_by_kind(source, roles)
    own = M.monitored_table(source, roles)
    base = M.monitored_table(baseline.select(*timeless, *numeric, *texts), timeless)
    window = F.window("scored_at", f"{int(days)} days").start
    numbers = [*numeric, "prob_default", *(["actual_default"] if "actual" in roles.values() else [])]

    performance = M.performance(own, window, key_name="day").withColumn("column_name", F.lit(None).cast("string"))
    shares = DR.binned_shares(DR.window_values(own, numbers, time_key=window), cut(DR.baseline_values(base, numbers)))
    drift, stats = DR.psi(shares), DR.stat_report(own, numbers, window)
    if texts:
        drift = drift.unionByName(DR.psi(DR.category_shares(own, base, texts, window)))
        stats = stats.unionByName(DR.text_stat_report(own, texts, window))
    families = {"performance": performance, "drift": drift.withColumn("metric", F.lit("POPULATION_STABILITY_INDEX")), "stat": stats}
    named = {standard: name for name, role in roles.items() for standard, r in S.MONITOR_ROLES.items() if r == role and r in ("score", "actual")}
    own_name = F.coalesce(*[F.when(F.col("column_name") == standard, F.lit(name)) for standard, name in named.items()], F.col("column_name"))
    stacked = None
    for family, rows in families.items():
        rows = rows.select(F.col("day").alias("window_start"), F.lit(family).alias("family"), own_name.alias("column_name"), "metric", "metric_value", "count_used")
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked
