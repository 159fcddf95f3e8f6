"""URL classification using allow and block rules stored as memory-mapped arrays of sorted digests.

Spark builds the arrays from a rules table. Each executor keeps one copy on local disk, which all
its workers memory-map, so the URLs are never shuffled and a large rule list uses no heap memory.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.llm.mapped import broadcast_tables, open_tables
from tripclock.llm.tasks import Batches, map_batches, slice_batches

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

# Target size of one shard file, and maximum size of the index copied to each executor's disk.
SHARD_BYTES = 1 << 26
MAX_INDEX_BYTES = 1 << 34

_HOST_AND_PATH = "(?s)://([^/?#]*)([^?#]*)"
_ENTRY_BYTES = 16


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (from the first ``://`` up to ``/``, ``?`` or ``#``) and the path.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return _lower_ascii(host), path


class DigestArray:
    """Rules sorted by 64-bit digest, stored with their full text."""

    def __init__(self, entries: pa.RecordBatch) -> None:
        self._digests = entries["digest"].to_numpy()
        self._rules = entries["rule"]
        self._blocks = entries["blocks"]

    def probe(
        self, keys: pa.Array, digests: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys that match a rule, and whether each match is a block rule."""
        matches = [np.empty(0, np.int64)]
        is_blocked = [np.empty(0, bool)]
        pending = np.arange(len(digests))
        slots = np.searchsorted(self._digests, digests)
        # Rules with the same digest are adjacent; compare the stored text to resolve hash collisions.
        while len(pending):
            same_digest = (slots < len(self._digests)) & (
                self._digests.take(slots, mode="clip") == digests[pending]
            )
            pending = pending[same_digest]
            slots = slots[same_digest]
            is_match = pc.equal(self._rules.take(slots), keys.take(pending)).to_numpy(
                zero_copy_only=False
            )
            matches.append(pending[is_match])
            is_blocked.append(
                self._blocks.take(slots[is_match]).to_numpy(zero_copy_only=False)
            )
            pending = pending[~is_match]
            slots = slots[~is_match] + 1
        return np.concatenate(matches), np.concatenate(is_blocked)


@dataclass(frozen=True)
class RuleIndex:
    """The shard files of a rule list, with the host label count and path lengths that bound the lookup keys."""

    files: list[str]
    shards: int
    max_labels: int
    path_lengths: Sequence[int]

    @classmethod
    def build(cls, rules: DataFrame) -> RuleIndex:
        """Build an index from a table of ``host``, ``path`` and ``verdict``, and distribute it to the executors.

        A null or empty path matches every URL on the host; any other path must start with ``/``.
        Rules without a host or a valid verdict are ignored. If rules conflict, block takes precedence.
        """
        host = _lower_ascii(F.col("host"))
        path = F.coalesce("path", F.lit(""))
        valid_rules = rules.select(
            host.alias("host"), path.alias("path"), "verdict"
        ).where(
            f"host RLIKE '^[^/]+$' AND (path = '' OR path LIKE '/%') AND verdict IN ('{ALLOW}', '{BLOCK}')"
        )
        size_bytes, max_labels, path_lengths = valid_rules.selectExpr(
            f"coalesce(sum(octet_length(host || path) + {_ENTRY_BYTES}), 0)",
            "coalesce(max(size(split(host, '[.]'))), 0)",
            "sort_array(collect_set(length(path)))",
        ).first()
        if size_bytes > MAX_INDEX_BYTES:
            raise ValueError(
                f"the rules take {size_bytes} bytes; at most {MAX_INDEX_BYTES} are sent to an executor"
            )
        num_shards = 1 + size_bytes // SHARD_BYTES
        entries = (
            valid_rules.groupBy(F.expr("host || path AS rule"))
            .agg(F.expr(f"bool_or(verdict = '{BLOCK}') AS blocks"))
            .withColumn("digest", F.xxhash64("rule"))
            .repartitionById(num_shards, F.expr(f"int(pmod(digest, {num_shards}))"))
            .sortWithinPartitions("digest")
        )
        return cls(
            broadcast_tables(entries, lambda shard: shard),
            num_shards,
            max_labels,
            path_lengths,
        )

    def with_keys(self, parsed_urls: DataFrame) -> DataFrame:
        """Add the lookup ``keys`` (host suffix plus path prefix, longest host first) and their ``digests``."""
        suffix = f"(host, dropped) -> substring_index(host, '.', dropped - {self.max_labels})"
        hosts = f"array_distinct(transform(array_repeat(host, {self.max_labels}), {suffix}))"
        lengths = f"CAST(array({', '.join(map(str, self.path_lengths))}) AS array<int>)"
        rules = f"transform(filter({lengths}, n -> n <= length(path)), n -> suffix || left(path, n))"
        keyed_urls = parsed_urls.withColumn(
            "keys", F.expr(f"flatten(transform({hosts}, suffix -> {rules}))")
        )
        return keyed_urls.withColumn(
            "digests", F.expr("transform(keys, key -> xxhash64(key))")
        )

    def judge(self, batches: Batches, default: str) -> Batches:
        """Replace the columns added by :meth:`with_keys` with the longest matching ``rule`` and the ``verdict``."""
        arrays = {
            table["digest"][0].as_py() % self.shards: DigestArray(table)
            for table in open_tables(self.files)
        }
        for batch in slice_batches(batches, "path"):
            keys = batch["keys"].flatten()
            digests = batch["digests"].flatten().to_numpy()
            key_rows = np.repeat(
                np.arange(len(batch)), batch["keys"].value_lengths().to_numpy()
            )
            is_match = np.zeros(len(keys), bool)
            is_blocked = np.full(len(keys) + 1, default == BLOCK)
            shard_ids = digests % self.shards
            for shard_id, array in arrays.items():
                key_indices = np.flatnonzero(shard_ids == shard_id)
                hits, hit_is_blocked = array.probe(
                    keys.take(key_indices), digests[key_indices]
                )
                is_match[key_indices[hits]], is_blocked[key_indices[hits]] = (
                    True,
                    hit_is_blocked,
                )
            matches = np.flatnonzero(is_match)
            longest_first = matches[
                np.argsort(
                    -pc.utf8_length(keys.take(matches)).to_numpy(), kind="stable"
                )
            ]
            matched_rows, first_indices = np.unique(
                key_rows[longest_first], return_index=True
            )
            best_match = np.full(len(batch), len(keys))
            best_match[matched_rows] = longest_first[first_indices]
            rules = keys.take(pa.array(best_match, mask=best_match == len(keys)))
            verdicts = pc.if_else(pa.array(is_blocked[best_match]), BLOCK, ALLOW)
            result = batch.drop_columns(["keys", "digests"])
            yield result.append_column("rule", rules).append_column("verdict", verdicts)


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Classify each page's ``url``, returning ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    wins, with ties broken by the longer host. If no rule matches (e.g. a null URL), the rule is null and
    the verdict is ``default``. Rows are classified independently, including duplicates, very long URLs
    and null ids. An empty input returns no rows, and other columns are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}, got {default!r}")
    host, path = host_and_path(F.col("url"))
    parsed_urls = pages.select(
        F.col("page_id").cast("long"), host.alias("host"), path.alias("path")
    )
    schema = "page_id long, host string, path string, rule string, verdict string"
    return map_batches(
        index.with_keys(parsed_urls),
        lambda batches: index.judge(batches, default),
        schema,
    )
