"""Audit overlap between document filters: what each removes, and the labelled documents lost, in every filter order.

What a step removes depends only on the set of preceding filters, not on their order. Failing documents
are therefore stored as one sorted posting list per corpus part and filter. A step removes its filter's
list minus the union of the preceding lists. The lists are partitioned into id ranges, which are merged
in separate tasks regardless of part size, and the per-range counts are summed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.sqltext import quoted
from tripclock.llm.postings import difference, union
from tripclock.llm.salting import with_duplicate_aggregates
from tripclock.llm.tasks import Batches, map_batches, repartition_small_input
from tripclock.operators.tables import create_local_table
from tripclock.sources.scratch import materialize, scoped

# SQL predicates over `text` and `words` that are true when a document fails the rule.
TEXT_RULES = {
    "short": "size(words) < 50",
    "repetitive": "100L * size(array_distinct(words)) < 65L * size(words)",
    "shouting": "100L * (octet_length(text) - octet_length(regexp_replace(text, '[A-Z]+', ''))) > 5L * length(text)",
    "symbols": "text RLIKE '[#$%&*|]'",
}
DUPLICATE = "duplicate"
# SQL predicates over the labels that select the documents whose removal is reported.
LABEL_PREDICATES = {"good": "quality = 1", "toxic": "toxic = 1"}

# An id range holds at most 2^16 documents, which bounds memory usage per merge.
RANGE_BITS = 16
# Every step of every permutation is broadcast: 322,560 rows at this limit.
MAX_FILTERS = 8


@scoped
def flag_documents(
    docs: DataFrame,
    labels: DataFrame,
    part: str = "source",
    rules: Mapping[str, str] = TEXT_RULES,
    marks: Mapping[str, str] = LABEL_PREDICATES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and boolean flags for ``rules``, ``duplicate`` and ``marks``.

    Rules are evaluated on the untruncated text and its words, split on ASCII whitespace. A row is a
    ``duplicate`` if a smaller id in any part has the same text. A null text or part is treated as empty,
    and a rule that evaluates to null passes. Repeated rows don't count as duplicates of each other, and a
    null id matches no duplicate or label. A label predicate in ``marks`` is flagged if any label row for
    the id satisfies it. Other columns are ignored.
    """
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"nvl(CAST({quoted(part)} AS STRING), '') AS part",
        "nvl(CAST(text AS STRING), '') AS text",
    )
    words = r"array_remove(split(regexp_replace(text, r'[\x09-\x0D]', ' '), ' '), '') AS words"
    fails = f"array({', '.join(f'boolean({rule})' for rule in rules.values()) or 'false'}) AS fails"
    digest = "unhex(sha2(text, 256)) AS digest"
    rule_flags = (
        repartition_small_input(texts)
        .selectExpr("*", words)
        .selectExpr("doc_id", "part", digest, fails)
    )
    label_flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.array(
            *(F.expr(f"bool_or({predicate})") for predicate in marks.values())
        ).alias("marks")
    )
    joined = with_duplicate_aggregates(
        materialize(rule_flags), "digest", "min(doc_id) AS first_id"
    ).join(label_flags, "doc_id", "left")
    flag_exprs = {
        **{name: f"fails[{i}]" for i, name in enumerate(rules)},
        DUPLICATE: "doc_id > first_id",
        **{name: f"marks[{i}]" for i, name in enumerate(marks)},
    }
    columns = (
        f"nvl({sql}, false) AS {quoted(name)}" for name, sql in flag_exprs.items()
    )
    return materialize(joined.selectExpr("doc_id", "part", *columns))


def posting_lists(flags: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the ``documents`` count and one posting list per flag (``lists``) for each ``part`` and ``id_range``.

    Rows get surrogate ids in (``part``, ``doc_id``) order, which are dense and unique regardless of the input keys.
    """
    rows = flags.select("part", "doc_id", F.array(*map(quoted, names)).alias("flags"))
    ordered = rows.repartitionByRange("part", "doc_id").sortWithinPartitions(
        *rows.columns
    )
    list_exprs = ", ".join(
        f"sort_array(collect_list(IF(flags[{i}], id, NULL)))" for i in range(len(names))
    )
    return (
        materialize(ordered.withColumn("id", F.monotonically_increasing_id()))
        .groupBy("part", F.expr(f"shiftright(id, {RANGE_BITS}) AS id_range"))
        .agg(F.expr("count(*) AS documents"), F.expr(f"array({list_exprs}) AS lists"))
    )


def _step_sizes(
    documents: int,
    filter_postings: Sequence[list[int]],
    label_postings: Sequence[list[int]],
) -> Iterator[list[int]]:
    """Yield one id range's step counts for each set of preceding filters (a bitmask) and each remaining filter."""
    filter_indices = range(len(filter_postings))
    full_mask = 2 ** len(filter_postings) - 1
    removed_by_mask = [
        union([filter_postings[n] for n in filter_indices if mask >> n & 1])
        for mask in range(full_mask)
    ]
    for filter_idx, failed_ids in enumerate(filter_postings):
        unique_fails = len(
            difference(failed_ids, removed_by_mask[full_mask - 2**filter_idx])
        )
        failed_by_label = [
            difference(failed_ids, difference(failed_ids, ids))
            for ids in label_postings
        ]
        for mask in (mask for mask in range(full_mask) if not mask >> filter_idx & 1):
            removed, *lost = (
                len(difference(ids, removed_by_mask[mask]))
                for ids in (failed_ids, *failed_by_label)
            )
            kept = documents - len(removed_by_mask[mask]) - removed
            yield [
                mask,
                filter_idx,
                kept,
                removed,
                len(failed_ids) - removed,
                unique_fails,
                *lost,
            ]


@scoped
def audit_filters(
    flags: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()
) -> DataFrame:
    """Apply the boolean columns ``filters`` of ``flags`` in every order, within each ``part``.

    Returns one row per ``part``, ``filter_order`` (an array of names) and one-based ``step``, with the
    step's ``filter`` and the following document counts, including zeros:

    - ``kept`` after the step, and ``removed`` by it;
    - ``redundant``: fail this filter but were removed by an earlier step;
    - ``unique_fails``: fail only this filter;
    - ``<mark>_lost`` for each boolean column in ``marks``: removed by this step with that flag set;
    - ``shapley``: removed by this filter, summed over all orders. Dividing by the number of orders
      gives the filter's Shapley value, its share of the total removed.

    Every row is counted, including duplicates and rows with a null ``doc_id``. Null flags are treated as
    false, and null parts form one group. Empty input produces no rows. Other columns are ignored.
    """
    if not 1 <= len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(f"need 1 to {MAX_FILTERS} different filters")
    metrics = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *(f"{label}_lost" for label in marks),
    ]
    n_filters = len(filters)
    columns = ["earlier", "number", *metrics]

    def merge_postings(batches: Batches) -> Batches:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            id_lists = row["lists"][0].as_py()
            steps = list(
                _step_sizes(
                    row["documents"][0].as_py(),
                    id_lists[:n_filters],
                    id_lists[n_filters:],
                )
            )
            yield pa.record_batch(
                [row["part"].take([0] * len(steps)), *zip(*steps)], ["part", *columns]
            )

    postings = posting_lists(
        flags.withColumn("part", F.col("part").cast("string")), [*filters, *marks]
    )
    range_counts = map_batches(
        postings,
        merge_postings,
        f"part string, {', '.join(f'{quoted(name)} long' for name in columns)}",
    )
    totals = range_counts.groupBy("part", "earlier", "number").agg(
        *(F.sum(quoted(name)).alias(name) for name in metrics)
    )
    steps = [
        (
            sum(2**n for n in order[:position]),
            filter_idx,
            [filters[n] for n in order],
            position + 1,
            filters[filter_idx],
        )
        for order in permutations(range(n_filters))
        for position, filter_idx in enumerate(order)
    ]
    schema = (
        "earlier long, number long, filter_order array<string>, step int, filter string"
    )
    shapley = "sum(removed) OVER (PARTITION BY part, number) AS shapley"
    report = totals.join(
        F.broadcast(create_local_table(flags.sparkSession, steps, schema)),
        ["earlier", "number"],
    )
    return report.selectExpr(
        "part", "filter_order", "step", "filter", *map(quoted, metrics), shapley
    )
