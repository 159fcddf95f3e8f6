"""End-to-end profiling and feature selection job that needs only the two sources' raw files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.operators import cleaning, factors
from tripclock.operators.histograms import histogram
from tripclock.operators.least_squares import coefficient_table, fit_table
from tripclock.operators.summaries import summarize_tables
from tripclock.operators.tables import (
    fill_missing_groups,
    create_local_table,
    union_labeled,
)
from tripclock.plans import profiling
from tripclock.plans.selection import (
    CANDIDATE_FEATURES,
    FEATURE_SETS,
    WEEKDAY,
    fit_feature_sets,
)
from tripclock.plans.steps import run_together
from tripclock.sources import inputs
from tripclock.sources.layouts import CONTEST_PICKUP, DURATION, METER_PICKUP
from tripclock.sources.scratch import materialize, scoped
from tripclock.sources.store import Store

SUMMARIES = "source_summaries"

_PICKUP_COLUMNS = {"meter": METER_PICKUP, "contest": CONTEST_PICKUP}


def _with_weekday_code(trips: DataFrame) -> DataFrame:
    """Encode the weekday as its alphabetical rank among the distinct names present (at most seven)."""
    weekdays = trips.agg(F.sort_array(F.collect_set(WEEKDAY))).first()[0]
    return trips.withColumn(WEEKDAY, factors.level_code(WEEKDAY, weekdays))


@scoped
def run_feature_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile both sources' raw files and evaluate the candidate features for feature selection.

    Returns each candidate's median per source and its t-statistic in the three nested regressions
    of meter trip duration. Also writes ``source_summaries``, ``calendar_top_levels``,
    ``duration_histograms``, ``banded_duration_histograms``, ``feature_estimates`` and ``feature_set_fits``.
    """
    store = Store(spark, output_dir)
    meter_df = cleaning.prepare_uncapped_trips(
        inputs.records(spark, data_dir, "meter_lines", store)
    )
    contest_df = inputs.records(spark, data_dir, "contest_train_lines", store)
    parsed_dfs = {
        "meter": meter_df,
        "contest": contest_df.withColumns(cleaning.calendar_features(CONTEST_PICKUP)),
    }
    # Materialize so that later passes do not parse the raw lines again.
    trips = run_together(
        spark, {source: partial(materialize, df) for source, df in parsed_dfs.items()}
    )
    fits = fit_feature_sets(trips["meter"])
    durations_df = profiling.source_durations(**trips)

    def summarize_sources() -> DataFrame:
        tables = {
            source: (_with_weekday_code(df), [*CANDIDATE_FEATURES, DURATION])
            for source, df in trips.items()
        }
        return summarize_tables(tables, "source", tally=True)

    def compute_top_levels() -> DataFrame:
        levels_by_source = {
            source: profiling.top_calendar_levels(trips[source], column)
            for source, column in _PICKUP_COLUMNS.items()
        }
        return union_labeled(levels_by_source, "source")

    report_builders = {
        SUMMARIES: summarize_sources,
        "calendar_top_levels": compute_top_levels,
        "duration_histograms": partial(histogram, durations_df, DURATION, ["source"]),
        "banded_duration_histograms": partial(
            profiling.banded_histograms, durations_df
        ),
        "feature_estimates": partial(coefficient_table, spark, fits),
        "feature_set_fits": partial(fit_table, spark, fits),
    }

    def save_report(name: str) -> None:
        store.save_table(name, report_builders[name]())

    run_together(spark, {name: partial(save_report, name) for name in report_builders})
    medians_df = (
        store.table(SUMMARIES)
        .groupBy(F.col("column_name").alias("term"))
        .agg(
            *(
                F.expr(
                    f"max(median) FILTER (WHERE source = '{source}') AS {source}_median"
                )
                for source in inputs.SOURCES
            )
        )
    )
    t_columns = [f"t_{name}" for name in FEATURE_SETS]
    rows = [
        (index, term, *(fit.t_values.get(term) for fit in fits.values()))
        for index, term in enumerate(CANDIDATE_FEATURES)
    ]
    t_values_df = create_local_table(
        spark,
        rows,
        f"place int, term string, {', '.join(f'{name} double' for name in t_columns)}",
    )
    return (
        fill_missing_groups(medians_df, t_values_df, [])
        .orderBy("place")
        .select("term", "meter_median", "contest_median", *t_columns)
    )
