"""Tail probabilities of the t and F distributions, for use on aggregated rows.

Spark SQL has no built-ins for these, but Spark ships Apache Commons Math. Calling its incomplete
beta function keeps a significance test in a single lazy plan, with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripclock.functions.sqltext import literal, quoted

# Smaller p-values are dominated by rounding error and are reported as 0.
SMALLEST_P_VALUE = 1e-9

# Degrees-of-freedom cap: above it the distributions match their limits to six digits and rounding error dominates.
_LARGEST_DF = 1e9
_BISECTION_ITERATIONS = 56


def _beta_sql(x: str, a: str, b: str) -> str:
    method = "'org.apache.commons.math3.special.Beta', 'regularizedBeta'"
    return f"double(reflect({method}, {x}, {a} / 2, {b} / 2))"


def _upper_tail_sql(f_value: str, df_model: str, df_error: str) -> str:
    """Return SQL for P(F > f_value), computed from whichever tail loses less precision."""
    df1 = f"double({df_model})"
    df2 = f"least(double({df_error}), {literal(_LARGEST_DF)})"
    scaled_f = f"({df1} * {f_value})"
    return (
        f"CASE WHEN NOT ({f_value} >= 0 AND {df_model} > 0 AND {df_error} > 0) IS TRUE THEN NULL"
        f" WHEN {f_value} < 3 THEN 1 - {_beta_sql(f'{scaled_f} / ({df2} + {scaled_f})', df1, df2)}"
        f" ELSE {_beta_sql(f'{df2} / ({df2} + {scaled_f})', df2, df1)} END"
    )


def _zero_small_p_value(p_value: str) -> Column:
    return F.expr(f"if({p_value} < {literal(SMALLEST_P_VALUE)}, 0D, {p_value})")


def f_p_value(f_value: str, df_model: str, df_error: str) -> Column:
    """Return the p-value of an F statistic, or null if it or either degrees-of-freedom value is missing."""
    return _zero_small_p_value(
        _upper_tail_sql(quoted(f_value), quoted(df_model), quoted(df_error))
    )


def t_p_value(t_value: str, df: str) -> Column:
    """Return the two-sided p-value of a t statistic; the degrees of freedom ``df`` may be fractional."""
    return _zero_small_p_value(
        _upper_tail_sql(f"pow({quoted(t_value)}, 2)", "1", quoted(df))
    )


def t_critical_value(df: str, confidence: float = 0.95) -> Column:
    """Return the critical t value for a two-sided confidence interval."""
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, got {confidence}")
    # Bisect on arctan(t), which is bounded at any confidence level.
    next_angle = "(angle + pi() / pow(2, step + 1))"
    tail_prob = _upper_tail_sql(f"pow(tan({next_angle}), 2)", "1", quoted(df))
    angle = (
        f"aggregate(sequence(1, {_BISECTION_ITERATIONS}), 0D,"
        f" (angle, step) -> if({tail_prob} > {literal(1 - confidence)}, {next_angle}, angle))"
    )
    return F.expr(f"if({quoted(df)} > 0, tan({angle}), NULL)")
