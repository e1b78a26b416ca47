"""Model monitor: column roles, source health, audits and performance windows.

A monitor binds roles to the source's columns (id, timestamp, score, class,
actual, segments); every other column is a feature. Rows that would break the
monitor (missing id or time, an invalid score or class) are quarantined, and
metrics read only the good rows. Null features and null actuals are allowed:
labels arrive late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwatch import schema as S
from lendwatch.functions.columns import norm_label, uniform_draw
from lendwatch.operators.cumulative import _join_on_groups
from lendwatch.operators.ranking import auc_ks, class_metrics, confusion, roc_points

PERFORMANCE_METRICS = ["ROC_AUC", "PRECISION", "RECALL", "F1_SCORE", "CLASSIFICATION_ACCURACY"]

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def column_roles(df: DataFrame, roles: dict[str, str] = S.MONITOR_ROLES) -> DataFrame:
    """One row per source column: name, role, SQL type and whether the type fits the role."""
    spark = df.sparkSession
    lower_roles = {k.lower(): v for k, v in roles.items()}
    rows = []
    for field in df.schema.fields:
        name = field.name.lower()
        role = lower_roles.get(name, "feature")
        t = field.dataType
        if role == "timestamp":
            valid = isinstance(t, (T.TimestampType, T.TimestampNTZType))
        elif role in ("score", "class", "actual", "feature"):
            valid = isinstance(t, NUMERIC)
        elif role == "segment":
            valid = isinstance(t, T.StringType)
        else:
            valid = True
        rows.append((name, role, t.simpleString(), valid))
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("role", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("valid", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def feature_columns(df: DataFrame, roles: dict[str, str] = S.MONITOR_ROLES) -> list[str]:
    lower = {k.lower() for k in roles}
    return [c for c in df.columns if c.lower() not in lower]


def check_roles(df: DataFrame, roles: dict[str, str]) -> None:
    """Fail, naming them all, for columns that are missing or whose type does not fit their role."""
    if missing := set(roles) - set(df.columns):
        raise ValueError(f"columns {sorted(missing)} are missing")
    found = column_roles(df.select(*roles), roles).where("not valid").collect()  # one row per role
    if found:
        raise ValueError(f"columns of the wrong type: {', '.join(f'{r.column_name} ({r.role}) is {r.data_type}' for r in found)}")


def monitored_table(df: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Any model's scored table under the column names that the monitor's metrics read.

    ``roles`` maps the table's own id, timestamp, score, class and actual columns
    to these roles. Without an actual column, no outcome is known yet; a baseline
    has no timestamp. All other columns keep their names: pass the features among
    them as ``columns`` to the drift and statistics functions.
    """
    own = {role: name for name, role in roles.items()}
    if missing := {"id", "score", "class"} - own.keys():
        raise ValueError(f"no column for {sorted(missing)}")
    standard = {role: name for name, role in S.MONITOR_ROLES.items() if role != "segment"}
    renamed = {own[role]: name for role, name in standard.items() if role in own}
    kept = {c.lower() for c in df.columns if c not in renamed}
    if clash := kept & set(standard.values()):
        raise ValueError(f"columns {sorted(clash)} need another name or a role")
    out = df.withColumnsRenamed(renamed)
    return out if "actual" in own else out.withColumn(standard["actual"], F.lit(None).cast("int"))


def failed_rules(has_timestamp: bool = True) -> Column:
    """Names of the monitor rules a row breaks (empty array for a good row)."""
    p = F.col("prob_default")
    cls = F.col("predicted_default")
    act = F.col("actual_default")
    rules = [
        ("id_missing", F.col("applicant_id").isNull()),
        ("score_invalid", p.isNull() | F.isnan(p) | (p < 0) | (p > 1)),
        ("class_invalid", cls.isNull() | ~cls.isin(0, 1)),
        ("actual_invalid", act.isNotNull() & ~act.isin(0, 1)),
    ]
    if has_timestamp:
        rules.insert(1, ("timestamp_missing", F.col("scored_at").isNull()))
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(arr, lambda x: x.isNotNull())


def good_rows(df: DataFrame) -> DataFrame:
    """Rows passing the monitor's rules."""
    return df.where(F.size(failed_rules("scored_at" in df.columns)) == 0)


def quarantine(df: DataFrame) -> DataFrame:
    """Rows breaking a rule, with the rules they break."""
    flagged = df.withColumn("failed_rules", failed_rules("scored_at" in df.columns))
    return flagged.where(F.size("failed_rules") > 0)


def health_status(df: DataFrame, roles: dict[str, str] = S.MONITOR_ROLES) -> DataFrame:
    """Status row: OK or DEGRADED, row and bad-row counts, features, last error."""
    n_features = len(feature_columns(df, roles))
    flagged = df.select(failed_rules("scored_at" in df.columns).alias("r"))
    rule_names = ["id_missing", "timestamp_missing", "score_invalid", "class_invalid", "actual_invalid"]
    counts = flagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.size("r") > 0).alias("n_bad"),
        *[F.count_if(F.array_contains("r", name)).alias(name) for name in rule_names],
    )
    parts = [F.when(F.col(name) > 0, F.concat(F.lit(f"{name}: "), F.col(name).cast("string"), F.lit(" rows"))) for name in rule_names]
    last_error = F.when(F.col("n_bad") > 0, F.concat_ws("; ", *parts))
    return counts.select(
        F.when(F.col("n_bad") == 0, F.lit("OK")).otherwise(F.lit("DEGRADED")).alias("status"),
        "n_rows",
        "n_bad",
        F.lit(n_features).alias("n_features"),
        last_error.alias("last_error"),
    )


def audit(df: DataFrame) -> DataFrame:
    """One-row audit: rows, null/NaN/out-of-range scores, null actuals and times, days."""
    p = F.col("prob_default")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(p.isNull()).alias("null_prob"),
        F.count_if(F.isnan(p)).alias("nan_prob"),
        F.count_if(p.isNotNull() & ~F.isnan(p) & ((p < 0) | (p > 1))).alias("out_of_range"),
        F.count_if(F.col("actual_default").isNull()).alias("null_actual"),
        F.count_if(F.col("scored_at").isNull()).alias("null_ts"),
        F.count_distinct(F.to_date("scored_at")).alias("distinct_days"),
    )


def baseline_key(df: DataFrame) -> Column:
    """Key text of a scored row: id, '|', and the scoring time to the microsecond."""
    return F.concat(F.col("applicant_id"), F.lit("|"), F.date_format("scored_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def baseline_sample(source: DataFrame, fraction: float = 0.3, salt: str = "baseline") -> DataFrame:
    """A repeatable sample: rows whose key draw is below the fraction.

    The draw depends on the row's key only, so copies go together and the
    sample is the same at any partitioning. The timestamp is dropped.
    """
    u = uniform_draw(baseline_key(source), salt)
    return source.where(F.col("scored_at").isNotNull() & (u < F.lit(fraction))).drop("scored_at")


MAX_SEGMENTS = 5


def check_segments(df: DataFrame, segments: Sequence[str]) -> None:
    """Segments are string columns, at most five of them (bucket numbers first)."""
    if len(segments) > MAX_SEGMENTS:
        raise ValueError(f"at most {MAX_SEGMENTS} segment columns, got {len(segments)}")
    for s in segments:
        if not isinstance(df.schema[s].dataType, T.StringType):
            raise ValueError(f"segment column {s!r} must be a string column; band numeric columns first")


def performance(
    df: DataFrame, time_key: Column, groups: Sequence[str] = (), key_name: str = "day"
) -> DataFrame:
    """Classification metrics per time key (and segment), long format.

    Good rows with a known actual are used.
    """
    check_segments(df, groups)
    return performance_of(rows_with_outcome(df).withColumn(key_name, time_key), [key_name, *groups])


def rows_with_outcome(df: DataFrame) -> DataFrame:
    return good_rows(df).where(F.col("actual_default").isNotNull())


def performance_of(used: DataFrame, keys: Sequence[str], weight: str | None = None) -> DataFrame:
    """The metrics of used rows, or of their counts where ``weight`` says how many rows each one stands for.

    AUC comes from exact class counts per distinct score; the four class metrics
    from one confusion aggregate. Both are tiny per group and are joined back on
    the group keys.
    """
    ranks = auc_ks(roc_points(used, keys, weight=weight), keys).select(*keys, "auc")
    conf = confusion(used, F.col("predicted_default"), "actual_default", keys, weight)
    both = _join_on_groups(conf, ranks, keys)
    metrics = class_metrics(both)
    metrics = {"ROC_AUC": F.col("auc"), **metrics}
    rows = F.array(
        *[F.struct(F.lit(m).alias("metric"), metrics[m].cast("double").alias("metric_value")) for m in PERFORMANCE_METRICS]
    )
    return both.select(*keys, F.inline(rows), F.col("n").alias("count_used"))


def in_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Rows with start <= column < end (either bound optional)."""
    out = df
    if start is not None:
        out = out.where(F.col(column) >= F.lit(start))
    if end is not None:
        out = out.where(F.col(column) < F.lit(end))
    return out


def daily_performance(source: DataFrame, start=None, end=None) -> DataFrame:
    src = source
    if start is not None or end is not None:
        src = in_range(src.withColumn("_d", F.to_date("scored_at")), "_d", start, end).drop("_d")
    return performance(src, F.to_date("scored_at"))


def segment_performance(source: DataFrame, segment: str = "product_type") -> DataFrame:
    seg = source.withColumn(segment, norm_label(segment))
    return performance(seg, F.to_date("scored_at"), [segment])


def windowed_performance(source: DataFrame, days: int = 7, start=None, end=None) -> DataFrame:
    """Metrics over tumbling windows of whole days, aligned to the epoch."""
    src = in_range(source, "scored_at", start, end)
    return performance(src, F.window("scored_at", f"{int(days)} days").start, key_name="window_start")
