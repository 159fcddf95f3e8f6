"""Match records for the same trip across two sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.numbers import finite_sql
from tripclock.functions.sqltext import literal, quoted
from tripclock.operators.cleaning import HAS_COORDINATES, with_duration
from tripclock.operators.prefilter import prefilter_by_keys
from tripclock.operators.tables import union_labeled
from tripclock.sources.layouts import (
    CONTEST_PICKUP,
    COORDINATES,
    DURATION,
    METER_PICKUP,
    PREDICTION,
    TRIP_ID,
)
from tripclock.sources.scratch import materialize_with_metrics

PAIR_VALUES = (DURATION, "prediction_meter", "prediction_contest")
IS_PAIRED = "meter_rows > 0 AND contest_rows > 0"

# One bucket per bit of the 64-bit salt bitmask.
_SALT_BUCKETS = 64


def union_score_exports(meter: DataFrame, contest: DataFrame) -> DataFrame:
    """Union the two score exports, with each row populating only its own model's columns."""
    meter_df = meter.withColumnsRenamed({PREDICTION: "prediction_meter"})
    contest_df = contest.withColumnsRenamed(
        {PREDICTION: "prediction_contest", DURATION: "other_duration"}
    )
    return meter_df.selectExpr(
        "*", "1L AS meter_rows", "0L AS contest_rows"
    ).unionByName(
        contest_df.selectExpr("*", "0L AS meter_rows", "1L AS contest_rows"),
        allowMissingColumns=True,
    )


def merge_scores_by_trip(scores_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`union_score_exports` to one row per trip, summing the row counts.

    Within an export, rows with the same id must be exact duplicates, so ``max`` returns their shared value.
    """
    count_exprs = (f"sum({name}) AS {name}" for name in ("meter_rows", "contest_rows"))
    value_exprs = (
        f"max({name}) AS {name}" for name in (*PAIR_VALUES, "other_duration")
    )
    return scores_df.groupBy(TRIP_ID).agg(*map(F.expr, [*count_exprs, *value_exprs]))


def pair_scores(meter: DataFrame, contest: DataFrame) -> DataFrame:
    """Return both predictions for each trip scored by both models, deduplicated by trip id.

    ``trip_duration`` comes from the meter export; ``same_label`` flags whether the contest export agrees.
    A single aggregation deduplicates and pairs the rows, so a heavily duplicated trip can't cause skew.
    """
    return (
        merge_scores_by_trip(union_score_exports(meter, contest))
        .where(IS_PAIRED)
        .selectExpr(
            TRIP_ID, *PAIR_VALUES, f"{DURATION} <=> other_duration AS same_label"
        )
    )


def match_meter_records(contest: DataFrame, meter: DataFrame) -> DataFrame:
    """Match each contest trip to meter records on exact pickup time and coordinates.

    ``matches`` is the match count, ``meter_trip_id`` is the smallest matching id and ``meter_duration``
    is that record's duration. Null, zero and non-finite values never match.

    Duplicate trips on either side can't skew the join. Meter records are partially aggregated before
    their only shuffle. Contest trips are salted, the same aggregation builds a bitmask of the salts
    used by each join key, and each match is replicated once per used salt before being joined back.
    """
    join_keys = [CONTEST_PICKUP, *COORDINATES]
    salted_df = contest.selectExpr(
        "*", f"int(pmod(xxhash64({TRIP_ID}), {_SALT_BUCKETS})) AS salt"
    )
    meter_df = with_duration(meter).selectExpr(
        f"{METER_PICKUP} AS {CONTEST_PICKUP}", *COORDINATES, TRIP_ID, DURATION
    )
    matches_df = (
        meter_df.unionByName(
            salted_df.selectExpr(*join_keys, "shiftleft(1L, salt) AS salts"),
            allowMissingColumns=True,
        )
        .where(
            f"{CONTEST_PICKUP} IS NOT NULL AND {HAS_COORDINATES} AND {finite_sql(*COORDINATES)}"
        )
        .groupBy(*join_keys)
        .agg(
            F.expr(f"count({TRIP_ID}) AS matches"),
            F.expr(f"min({TRIP_ID}) AS meter_trip_id"),
            F.expr(f"min_by({DURATION}, {TRIP_ID}) AS meter_duration"),
            F.expr("bit_or(salts) AS salts"),
        )
        .where("matches > 0 AND salts IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS salt")
        .where("bit_get(salts, salt) = 1")
    )
    return (
        salted_df.join(matches_df, [*join_keys, "salt"], "left")
        .drop("salt", "salts")
        .fillna(0, ["matches"])
    )


def count_duplicates(
    sample_df: DataFrame, other_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each sampled trip's duplicates in ``other_dfs``, adding a column named after each table.

    A duplicate has the same pickup time and finite coordinates. The other tables are prefiltered
    map-side on the sample's keys, and the remaining rows are partially aggregated before the shuffle.
    """
    join_keys = [METER_PICKUP, *COORDINATES]
    sample_df, (sample_size,) = materialize_with_metrics(sample_df, "count(*)")
    candidates_df = union_labeled(
        {name: df.select(*join_keys) for name, df in other_dfs.items()}, "holder"
    )
    duplicate_counts_df = (
        prefilter_by_keys(candidates_df, sample_df, join_keys, size=sample_size)
        .where(f"{METER_PICKUP} IS NOT NULL AND {finite_sql(*COORDINATES)}")
        .groupBy(*join_keys)
        .agg(
            *(
                F.expr(f"count_if(holder = {literal(name)}) AS {quoted(name)}")
                for name in other_dfs
            )
        )
    )
    return sample_df.join(duplicate_counts_df, join_keys, "left").fillna(
        0, list(other_dfs)
    )
