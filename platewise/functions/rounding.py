"""Exact one-decimal rounding and exact sums of one-decimal values.

Spark's ``round`` and ``bround`` work on the decimal text of a double, so they
round 0.15 up to 0.2 although the stored binary value is 0.1499999...  The
rule used for every measure here is the one of Python's ``round(x, 1)``: take
the exact binary value, round it to the nearest tenth, and send true ties (odd
multiples of 0.25, the only doubles exactly halfway) to the even digit.

``10 * x`` is split into its rounded value ``s`` and exact error ``e`` with the
Fast2Sum step (Dekker, 1971): ``8x`` and ``2x`` are exact, ``s = 8x + 2x`` and
``e = 2x - (s - 8x)``.  The fraction ``s - floor(s)`` then decides, with ``e``
breaking apparent ties.

The expressions are written as SQL text over column names, so building them
costs one call into the JVM each, whatever their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# From 2**49 up the spacing of doubles is at least 1/8, so the double nearest
# to the rounded tenth is the value itself.
EXACT_LIMIT_SQL = "562949953421312D"


def _name(c) -> str:
    if not isinstance(c, str):
        raise TypeError("pass a column name; use with_rounded for computed values")
    return "`" + c.replace("`", "``") + "`"


def _special_sql(x: str) -> str:
    return f"(isnan({x}) OR abs({x}) >= {EXACT_LIMIT_SQL})"


def _tenths_sql(x: str, s: str | None = None) -> str:
    """Whole tenths of finite, moderate ``x``; ``s`` names a column holding 8x + 2x."""
    s = s or f"({x} * 8D + {x} * 2D)"
    e = f"({x} * 2D - ({s} - {x} * 8D))"
    f = f"floor({s})"
    return (f"CASE WHEN {s} - {f} > 0.5D THEN {f} + 1 WHEN {s} - {f} < 0.5D THEN {f} "
            f"WHEN {e} > 0D THEN {f} + 1 WHEN {e} < 0D THEN {f} ELSE {f} + pmod({f}, 2) END")


def _round1_sql(x: str, t: str) -> str:
    """Rounded double from ``x`` and its tenths ``t`` (zero keeps the sign of ``x``)."""
    return (f"CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {_special_sql(x)} THEN {x} "
            f"WHEN {t} = 0 THEN {x} * 0D ELSE {t} / 10D END")


def tenths(c: str) -> Column:
    """Column ``c`` rounded to one decimal, as a whole number of tenths (bigint).

    Null for null, NaN, infinite or very large (|x| >= 2**49) input.
    """
    x = _name(c)
    return F.expr(f"CASE WHEN {x} IS NULL OR {_special_sql(x)} THEN CAST(NULL AS BIGINT) "
                  f"ELSE {_tenths_sql(x)} END")


def round1(c: str) -> Column:
    """Column ``c`` rounded to one decimal exactly as Python's ``round(x, 1)``.

    The result is the double nearest the rounded decimal; the sign of zero is
    kept (-0.04 gives -0.0), NaN and infinities pass through.
    """
    x = _name(c)
    return F.expr(_round1_sql(x, f"({_tenths_sql(x)})"))


def exact_sum1(c: str) -> Column:
    """Aggregate: exact sum of the one-decimal roundings of column ``c``.

    Values are summed as whole tenths in 64-bit integers, so the total is the
    double nearest the exact decimal sum whatever the row order or
    partitioning.  Nulls are skipped and an empty input gives 0.0.  If a NaN,
    infinite or huge value is present the plain double sum of the roundings
    is returned instead.
    """
    x = _name(c)
    t = f"(CASE WHEN {x} IS NULL OR {_special_sql(x)} THEN CAST(NULL AS BIGINT) ELSE {_tenths_sql(x)} END)"
    return F.expr(f"CASE WHEN max(CASE WHEN {_special_sql(x)} THEN 1 ELSE 0 END) = 1 "
                  f"THEN sum({_round1_sql(x, f'({_tenths_sql(x)})')}) "
                  f"ELSE coalesce(sum({t}), 0) / 10D END")


def exact_sum_tenths(c: str) -> Column:
    """Aggregate over a tenths column (see ``tenths``): total as a double."""
    return F.expr(f"coalesce(sum({_name(c)}), 0) / 10D")


def exact_mean(c: str) -> Column:
    """Aggregate: mean of the non-null values, independent of row order.

    The values are summed as decimals (exact for the decimal text of each
    double), so the result does not depend on partitioning.  Null when there
    is no value; NaN when a NaN is present.
    """
    x = _name(c)
    ok = f"({x} IS NOT NULL AND NOT isnan({x}))"
    return F.expr(f"CASE WHEN max(CASE WHEN isnan({x}) THEN 1 ELSE 0 END) = 1 THEN CAST('NaN' AS DOUBLE) "
                  f"ELSE CAST(sum(CASE WHEN {ok} THEN CAST({x} AS DECIMAL(38,18)) END) "
                  f"/ count(CASE WHEN {ok} THEN 1 END) AS DOUBLE) END")


def with_rounded(df: DataFrame, exprs: dict, tenths_suffix: str | None = None) -> DataFrame:
    """Add one-decimal roundings of ``exprs`` (name -> Column) to ``df``.

    The value, ``10 x`` and the rounding are computed in successive
    projections over plain columns, so a large input expression (a weight
    formula, say) is evaluated once per row and the generated code stays small
    even under operators that do not generate code, such as collecting
    aggregates.  With ``tenths_suffix`` each value is also added as whole
    tenths under ``<name><suffix>``.
    """
    names = list(exprs)
    xs = {n: f"__x_{n}" for n in names}
    staged = df.withColumns({xs[n]: exprs[n].cast("double") for n in names})
    staged = staged.select("*", *[F.expr(f"{_name(xs[n])} * 8D + {_name(xs[n])} * 2D AS `__s_{n}`")
                                  for n in names])
    staged = staged.select("*", *[
        F.expr(f"CASE WHEN {_name(xs[n])} IS NULL OR {_special_sql(_name(xs[n]))} THEN CAST(NULL AS BIGINT) "
               f"ELSE {_tenths_sql(_name(xs[n]), _name('__s_' + n))} END AS `__t_{n}`")
        for n in names])
    final = {}
    for n in names:
        final[n] = F.expr(_round1_sql(_name(xs[n]), _name(f"__t_{n}")))
        if tenths_suffix:
            final[f"{n}{tenths_suffix}"] = F.col(f"__t_{n}")
    staged = staged.withColumns(final)
    return staged.drop(*xs.values(), *[f"__s_{n}" for n in names], *[f"__t_{n}" for n in names])
