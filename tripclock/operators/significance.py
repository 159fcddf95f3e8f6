"""Two-sided t-tests of means, computed from summary statistics that Spark aggregates to one row per sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.sqltext import literal, quoted
from tripclock.functions.tails import t_critical_value, t_p_value
from tripclock.operators.tables import aggregate_by_column, nullify_non_finite

_TEST_COLUMNS = ("t_value", "df", "p_value", "ci_low", "ci_high")


def _compute_sample_stats(
    samples_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``mean`` and ``mean_variance`` over the finite values of each group and column."""

    def build_aggs(column: str) -> dict[str, str]:
        # Rounding error can give a constant sample a tiny variance, which would make any difference significant.
        variance_sql = f"if(min({column}) = max({column}), 0, var_samp({column}))"
        return {
            "n": f"count({column})",
            "mean": f"avg({column})",
            "mean_variance": f"if(count({column}) < 2, NULL, {variance_sql} / count({column}))",
        }

    return aggregate_by_column(
        nullify_non_finite(samples_df, columns, by),
        {name: build_aggs(quoted(name)) for name in columns},
        by,
    )


def _with_t_test(estimates_df: DataFrame, confidence: float) -> DataFrame:
    """Add the ``_TEST_COLUMNS``, computed from the ``difference``, ``std_error`` and ``df`` columns."""
    return (
        estimates_df.selectExpr("*", "difference / std_error AS t_value")
        .withColumns(
            {
                "p_value": t_p_value("t_value", "df"),
                "reach": t_critical_value("df", confidence),
            }
        )
        .selectExpr(
            "*",
            "difference - reach * std_error AS ci_low",
            "difference + reach * std_error AS ci_high",
        )
    )


def welch_tests(
    samples_df: DataFrame,
    columns: Sequence[str],
    sample_col: str,
    labels: tuple[str, str],
    by: Sequence[str] = (),
    confidence: float = 0.95,
) -> DataFrame:
    """Run Welch's t-test on each column, comparing the two samples identified by ``labels`` in ``sample_col``.

    Returns one row per group and ``column_name``, with ``n_<label>`` and ``mean_<label>`` for each sample.
    The t-statistic and confidence interval are for the first sample minus the second. Test results
    are null if either sample has fewer than two values or both samples are constant.
    """
    group_keys = [*by, "column_name"]

    def pivot_stat(stat: str, label: str) -> str:
        return f"max({stat}) FILTER (WHERE {quoted(sample_col)} = {literal(label)})"

    first_label, second_label = labels
    count_cols = [quoted(f"n_{label}") for label in labels]
    mean_cols = [quoted(f"mean_{label}") for label in labels]
    pivoted_df = (
        _compute_sample_stats(samples_df, columns, [*by, sample_col])
        .groupBy(*group_keys)
        .agg(
            *(
                F.expr(f"coalesce({pivot_stat('n', label)}, 0) AS {alias}")
                for label, alias in zip(labels, count_cols)
            ),
            *(
                F.expr(f"{pivot_stat('mean', label)} AS {alias}")
                for label, alias in zip(labels, mean_cols)
            ),
            F.expr(f"{pivot_stat('mean_variance', first_label)} AS v1"),
            F.expr(f"{pivot_stat('mean_variance', second_label)} AS v2"),
        )
    )
    estimates_df = pivoted_df.selectExpr(
        "*",
        f"{mean_cols[0]} - {mean_cols[1]} AS difference",
        "nullif(v1 + v2, 0) AS variance",
        "sqrt(variance) AS std_error",
        f"""if(variance IS NULL, NULL,
               1 / (pow(v1 / variance, 2) / ({count_cols[0]} - 1) + pow(v2 / variance, 2) / ({count_cols[1]} - 1))) AS df""",
    )
    return _with_t_test(estimates_df, confidence).selectExpr(
        *map(quoted, group_keys), *count_cols, *mean_cols, *_TEST_COLUMNS
    )


def paired_tests(
    differences_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    confidence: float = 0.95,
) -> DataFrame:
    """Run a paired t-test for a zero mean on each column of pairwise differences.

    Returns one row per group and ``column_name``, with ``n`` and ``mean_difference``. Test results
    are null if there are fewer than two differences or all are equal.
    """
    estimates_df = _compute_sample_stats(differences_df, columns, by).selectExpr(
        "*",
        "mean AS difference",
        "sqrt(nullif(mean_variance, 0)) AS std_error",
        "if(std_error IS NULL, NULL, double(n - 1)) AS df",
    )
    return _with_t_test(estimates_df, confidence).selectExpr(
        *map(quoted, by), "column_name", "n", "mean AS mean_difference", *_TEST_COLUMNS
    )
