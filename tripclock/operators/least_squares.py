"""Ordinary least squares (OLS) with t-tests and F-tests, for feature selection.

Models are fitted from :class:`~tripclock.operators.moments.Moments`, so nested models share one pass
over the data. Unlike MLlib's fits, they still report standard errors when some terms are collinear.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.sqltext import literal, quoted
from tripclock.functions.tails import f_p_value, t_p_value
from tripclock.operators.moments import Moments, triangular_factor
from tripclock.operators.tables import create_local_table

INTERCEPT = "intercept"

# Relative tolerance for floating-point representation and arithmetic error: a few hundred ULPs.
_ROUNDING_TOLERANCE = 1e-13
# Above this leverage, a row determines its own fitted value and its Cook's distance is undefined.
MAX_LEVERAGE = 1 - 1e-9


@dataclass(frozen=True)
class OlsFit:
    """An OLS fit of ``label`` on ``terms``, the first of which is the intercept.

    A term that is a linear combination of earlier terms is dropped and has no estimate.
    """

    label: str
    terms: tuple[str, ...]
    n: int
    estimates: Mapping[str, float]
    std_errors: Mapping[str, float]
    total_squares: float
    residual_squares: float

    @property
    def df_residual(self) -> int:
        return self.n - len(self.estimates)

    @property
    def t_values(self) -> dict[str, float]:
        """The t-statistic of each estimate; empty if the fit has no residual variance."""
        return {
            term: self.estimates[term] / std_error
            for term, std_error in self.std_errors.items()
            if std_error > 0
        }

    def residual(self) -> Column:
        """Return an expression for the label minus the fitted value. Requires a column for each term."""
        term_exprs = (
            (
                literal(weight)
                if term == INTERCEPT
                else f"{literal(weight)} * {quoted(term)}"
            )
            for term, weight in self.estimates.items()
        )
        return F.expr(
            f"{quoted(self.label)} - ({' + '.join(term_exprs) or 'double(NULL)'})"
        )


def _is_linear_combination(moments: Moments, column: str, terms: Sequence[str]) -> bool:
    """Check if ``column`` is a linear combination of an intercept and independent ``terms``, within tolerance."""
    joint_moments = moments.select([*terms, column])
    r_factor = triangular_factor(joint_moments.root)
    weights = np.linalg.solve(r_factor[:-1, :-1], r_factor[:-1, -1])
    norms = np.hypot(joint_moments.lengths, math.sqrt(moments.n) * joint_moments.mean)
    tolerance = _ROUNDING_TOLERANCE * (np.append(abs(weights), 1) @ norms)
    return len(terms) >= moments.n - 1 or not abs(r_factor[-1, -1]) > tolerance


def find_independent_terms(moments: Moments, terms: Sequence[str]) -> list[str]:
    """Return the ``terms`` that are linearly independent of the intercept and earlier terms."""
    independent_terms: list[str] = []
    for term in moments.varying(terms):
        if not _is_linear_combination(moments, term, independent_terms):
            independent_terms.append(term)
    return independent_terms


def fit_ols(moments: Moments, label: str, terms: Sequence[str]) -> OlsFit:
    """Regress ``label`` on an intercept and ``terms``."""
    all_terms = (INTERCEPT, *terms)
    if moments.n == 0:
        return OlsFit(label, all_terms, 0, {}, {}, 0.0, 0.0)

    independent_terms = find_independent_terms(moments, terms)
    joint_moments = moments.select([*independent_terms, label])
    r_factor = triangular_factor(joint_moments.root)
    means = joint_moments.mean[:-1]
    r_inv = np.linalg.inv(r_factor[:-1, :-1])
    weights = r_inv @ r_factor[:-1, -1]
    estimates = dict(
        zip(
            (INTERCEPT, *independent_terms),
            map(float, (joint_moments.mean[-1] - weights @ means, *weights)),
        )
    )

    df_residual = moments.n - len(estimates)
    rss = (
        0.0
        if _is_linear_combination(moments, label, independent_terms)
        else float(r_factor[-1, -1] ** 2)
    )
    std_errors = {}
    if df_residual > 0:
        unscaled_variances = (
            1 / moments.n + np.sum((means @ r_inv) ** 2),
            *np.sum(r_inv**2, axis=1),
        )
        variance = rss / df_residual
        std_errors = {
            term: math.sqrt(variance * unscaled)
            for term, unscaled in zip(estimates, unscaled_variances)
        }
    return OlsFit(
        label,
        all_terms,
        moments.n,
        estimates,
        std_errors,
        float(joint_moments.lengths[-1] ** 2),
        rss,
    )


def with_influence(rows: DataFrame, moments: Moments, fit: OlsFit) -> DataFrame:
    """Add ``leverage`` (the hat matrix diagonal) and ``cooks_distance`` to the training rows.

    Both are native Spark SQL expressions. Cook's distance is null where leverage exceeds
    ``MAX_LEVERAGE``. The result is empty if the fit has no residual variance or degrees of freedom.
    """
    predictors = moments.select(list(fit.estimates)[1:])
    # Multiplying by the inverse triangular factor orthonormalises the centred predictors.
    r_inv = np.linalg.inv(triangular_factor(predictors.root))
    centred = [
        f"({quoted(name)} - {literal(mean)})"
        for name, mean in zip(predictors.names, predictors.mean)
    ]
    projections = (
        " + ".join(
            f"{literal(coef)} * {sql}" for coef, sql in zip(coefs, centred) if coef
        )
        for coefs in r_inv.T
    )
    leverage_sql = " + ".join(
        [literal(1 / max(fit.n, 1)), *(f"pow({sql}, 2)" for sql in projections)]
    )
    scale = literal(len(fit.estimates) * fit.residual_squares / max(fit.df_residual, 1))
    distance_sql = (
        f"try_divide(pow(residual, 2) * leverage, {scale} * pow(1 - leverage, 2))"
    )
    return (
        rows.where(F.lit(fit.residual_squares > 0))
        .withColumns(
            {
                "leverage": F.expr(f"least({leverage_sql}, 1D)"),
                "residual": fit.residual(),
            }
        )
        .withColumn(
            "cooks_distance",
            F.expr(f"if(leverage > {literal(MAX_LEVERAGE)}, NULL, {distance_sql})"),
        )
        .drop("residual")
    )


def coefficient_table(spark: SparkSession, fits: Mapping[str, OlsFit]) -> DataFrame:
    """Return the estimate, standard error, t-statistic and two-sided p-value for each term of each fit.

    Only the estimate is reported for fits with no residual degrees of freedom or residual variance.
    """
    rows = []
    for name, fit in fits.items():
        t_values = fit.t_values
        for term in fit.terms:
            test_stats = (
                (fit.std_errors[term], t_values[term])
                if term in t_values
                else (None, None)
            )
            rows.append(
                (name, term, fit.estimates.get(term), *test_stats, fit.df_residual)
            )
    schema = "feature_set string, term string, estimate double, std_error double, t_value double, df bigint"
    return (
        create_local_table(spark, rows, schema)
        .withColumn("p_value", t_p_value("t_value", "df"))
        .drop("df")
    )


def fit_table(spark: SparkSession, fits: Mapping[str, OlsFit]) -> DataFrame:
    """Return each fit's R-squared and F-test against the intercept-only model. Undefined statistics are null."""
    rows = [
        (name, fit.n, fit.df_residual, fit.total_squares, fit.residual_squares)
        for name, fit in fits.items()
    ]
    schema = "feature_set string, n bigint, df_residual bigint, total double, residual double"
    return (
        create_local_table(spark, rows, schema)
        .selectExpr(
            "*",
            "n - 1 - df_residual AS df_model",
            "try_divide(residual, df_residual) AS variance",
            "sqrt(variance) AS residual_se",
            "1 - try_divide(residual, total) AS r2",
            "1 - try_divide(variance * (n - 1), total) AS adjusted_r2",
            "try_divide(total - residual, df_model * variance) AS f_value",
        )
        .withColumn("f_p_value", f_p_value("f_value", "df_model", "df_residual"))
        .drop("total", "residual", "df_model", "variance")
    )


def eliminate_backward(
    spark: SparkSession,
    moments: Moments,
    label: str,
    terms: Sequence[str],
    alpha: float = 0.05,
) -> DataFrame:
    """Drop the least significant term and refit until all remaining terms are significant at ``alpha``.

    Returns one row per term with the round in which it was removed (null if retained) and its
    statistics from the last fit that included it. Collinear terms are removed in round 0 with null
    statistics. Ties are broken by removing the later term first.
    """
    remaining = find_independent_terms(moments, terms)
    results = {term: (0, None, None) for term in terms}
    for step in range(1, len(remaining) + 1):
        fit = fit_ols(moments, label, remaining)
        t_values = fit.t_values
        results.update(
            {
                term: (None, fit.estimates[term], t_values.get(term))
                for term in remaining
            }
        )
        if not t_values:
            break
        least_significant = min(
            reversed(remaining), key=lambda term: abs(t_values[term])
        )
        t_test = create_local_table(
            spark,
            [(t_values[least_significant], fit.df_residual)],
            "t double, df bigint",
        )
        if t_test.select(t_p_value("t", "df")).first()[0] <= alpha:
            break
        results[least_significant] = (step, *results[least_significant][1:])
        remaining.remove(least_significant)
    rows = [(term, *result) for term, result in results.items()]
    return create_local_table(
        spark,
        rows,
        "term string, removed_in_round int, estimate double, t_value double",
    )
