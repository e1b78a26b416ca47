"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def clean_number(c: str | Column) -> Column:
    """The value as a double, with NaN turned into null."""
    x = as_double(c)
    return F.when(~F.isnan(x), x)


def is_used(c: str | Column) -> Column:
    """True for a value that is neither null nor NaN."""
    x = as_double(c)
    return x.isNotNull() & ~F.isnan(x)


def is_finite(c: str | Column) -> Column:
    x = as_double(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def norm_label(c: str | Column) -> Column:
    """Trim spaces and tabs and upper-case; null stays null."""
    return F.upper(F.regexp_replace(col(c), r"^[\s]+|[\s]+$", ""))


def norm_name(c: str | Column) -> Column:
    """Trim white space and lower-case (alias and version names)."""
    return F.lower(F.trim(col(c)))


def band(value: str | Column, edges: Sequence[float], labels: Sequence[str], closed: str = "left") -> Column:
    """Label of the band a value falls in.

    edges are ascending and len(labels) == len(edges) + 1. With closed="left" an
    edge value belongs to the band above it (value < edge picks the lower
    band); with closed="right" it belongs to the band below (value <= edge).
    A null or NaN value gives null.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    v = clean_number(value)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        cond = v < F.lit(edge) if closed == "left" else v <= F.lit(edge)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def clamp(value: str | Column, low, high) -> Column:
    """Clip into [low, high]; null stays null (greatest/least would skip it)."""
    v = col(value)
    return F.when(v.isNull(), v).otherwise(F.least(F.greatest(v, F.lit(low)), F.lit(high)))


def uniform_draw(key: str | Column, salt: str) -> Column:
    """Deterministic uniform number in (0, 1) from a key and a salt.

    u = (h + 0.5) / 2^32 where h is the first eight hex digits of the MD5 of
    'salt:key', read as an unsigned integer. It depends on the key only, never
    on partitioning or row order.
    """
    text = F.concat(F.lit(salt + ":"), col(key).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(4294967296.0)


def normal_draw(key: str | Column, name: str) -> Column:
    """Standard normal draw by Box-Muller over two uniform draws."""
    u1 = uniform_draw(key, name + "_a")
    u2 = uniform_draw(key, name + "_b")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is zero or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def json_field(text: str | Column, key: str, type_name: str = "double") -> Column:
    """A field of JSON text (such as a model's prediction object), null when
    the text is not JSON or the key is missing, never a made-up zero."""
    return F.try_variant_get(F.try_parse_json(col(text)), f"$.{key}", type_name)


def struct_field(obj: str | Column, key: str) -> Column:
    """A field of a prediction struct."""
    return col(obj).getField(key)
