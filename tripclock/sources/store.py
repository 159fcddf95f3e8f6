"""Versioned storage for named tables and models under one output folder.

Spark's overwrite mode deletes the old data before writing the new, so a job that loses its
executors mid-write loses both. A store never deletes data. Each write goes to a staging folder and
is committed by a small marker file. It is then promoted to a visible folder, and the data it
replaces is archived::

    <root>/<name>/version=00000002/...     current data: plain Parquet, CSV or JSON
    <root>/<name>/_commits/00000002        commit marker with the write mode and label
    <root>/<name>/_staged/                 in-progress and interrupted writes
    <root>/<name>/_superseded/             replaced data, safe to delete at any time

Any reader of ``<root>/<name>`` therefore sees one copy, and a restarted job can use the labels to
identify completed steps. Each name supports one writer at a time.

Documents are never moved. They stay in ``<root>/<name>/_versions/`` with the files they describe,
and the latest marker identifies the current one. Models and published tables are stored this way.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripclock.functions.sqltext import quoted
from tripclock.sources.files import FileSystem, generate_work_path

_SCHEMA_FILE = "_schema.json"
_DOCUMENT_FILE = "document.json"
_NO_LABEL = "unlabeled"

# Write modes: overwrite all data, append, or overwrite only the partitions present in the write.
REPLACE = "replace"
APPEND = "append"
PATCH = "patch"
IN_PLACE = "in_place"


class Version(NamedTuple):
    """Metadata for a committed write, including the name of its staging folder."""

    number: int
    mode: str
    label: str
    staged: str


class Store:
    """Versioned outputs under ``root``, which defaults to a new path in the cluster's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else generate_work_path(spark)
        self.files = FileSystem(spark, self.root)
        self._last_seen: dict[str, int] = {}

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def _marker(self, name: str, number: int) -> str:
        return self.path(name, "_commits", f"{number:08d}")

    def version(self, name: str, number: int) -> Version:
        return Version(
            number, *self.files.read_text(self._marker(name, number)).split()
        )

    def last_version(self, name: str) -> Version | None:
        """Return the latest committed version, if any, using an exponential search over the commit markers."""
        number, step = self._last_seen.get(name, 0), 1
        while step:
            if self.files.exists(self._marker(name, number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._last_seen[name] = number
        return self.version(name, number) if number else None

    def versions(self, name: str) -> list[Version]:
        """Return all committed versions of ``name``, oldest first."""
        latest = self.last_version(name)
        return [
            self.version(name, number + 1)
            for number in range(latest.number if latest else 0)
        ]

    def has(self, name: str, label: str | None = None) -> bool:
        """Return whether ``name`` exists and, if ``label`` is given, its latest commit has that label."""
        latest = self._settled(name)
        return latest is not None and label in (None, latest.label)

    def _visible(self, name: str) -> list[str]:
        return [
            self.path(name, entry)
            for entry in self.files.names(self.path(name))
            if entry.startswith("version=")
        ]

    def _settled(self, name: str) -> Version | None:
        """Return the latest version, completing any pending or interrupted promotion. Every step is idempotent."""
        latest = self.last_version(name)
        if latest is None or not self.files.exists(
            staging_folder := self.path(name, "_staged", latest.staged)
        ):
            return latest
        superseded_folder = self.path(name, "_superseded", latest.staged)
        if latest.mode == PATCH:
            current_folder = self._visible(name)[-1]
            for partition in (
                entry for entry in self.files.names(staging_folder) if "=" in entry
            ):
                if self.files.exists(f"{current_folder}/{partition}"):
                    self.files.move(
                        f"{current_folder}/{partition}",
                        f"{superseded_folder}/{partition}",
                    )
                self.files.move(
                    f"{staging_folder}/{partition}", f"{current_folder}/{partition}"
                )
            self.files.move(staging_folder, f"{superseded_folder}/_markers")
            return latest
        for folder in self._visible(name) if latest.mode == REPLACE else ():
            self.files.move(folder, f"{superseded_folder}/{folder.rpartition('/')[2]}")
        self.files.move(staging_folder, self.path(name, f"version={latest.number:08d}"))
        return latest

    def current_version(self, name: str) -> Version:
        latest = self._settled(name)
        if latest is None:
            raise FileNotFoundError(f"nothing is stored as {name!r} in {self.root}")
        return latest

    def written_folder(self, name: str, version: Version) -> str:
        return self.path(
            name, "_versions" if version.mode == IN_PLACE else "_staged", version.staged
        )

    def current_folder(self, name: str) -> str:
        """Return the folder containing the latest write of the table or export ``name``."""
        latest = self.current_version(name)
        if latest.mode == IN_PLACE:
            raise ValueError(
                f"{name!r} is a document or a published table; open the latter through a Catalog"
            )
        return (
            self._visible(name)[-1]
            if latest.mode == PATCH
            else self.path(name, f"version={latest.number:08d}")
        )

    @contextmanager
    def new_version(
        self, name: str, label: str | None = None, mode: str = REPLACE
    ) -> Iterator[str]:
        """Yield a new folder to write to, and commit it if the block exits without an error."""
        label = label or _NO_LABEL
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label consists of letters, digits, '_' and '-', got {label!r}"
            )
        latest = self._settled(name)
        number = latest.number + 1 if latest else 1
        staging_id = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        yield self.written_folder(name, Version(number, mode, label, staging_id))
        temp_marker = self.path(name, "_staged", f"{staging_id}.marker")
        self.files.write_text(temp_marker, f"{mode} {label} {staging_id}")
        self.files.move(temp_marker, self._marker(name, number))
        self._settled(name)

    def create_table(self, name: str, schema: StructType) -> None:
        """Create an empty table ``name`` if it does not already exist."""
        if not self.has(name):
            with self.new_version(name) as folder:
                self.files.write_text(f"{folder}/{_SCHEMA_FILE}", schema.json())

    def save_table(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        append: bool = False,
        label: str | None = None,
    ) -> None:
        """Write ``df`` to the table ``name``, overwriting it unless ``append`` is set."""
        with self.new_version(name, label, APPEND if append else REPLACE) as folder:
            df.write.parquet(folder, partitionBy=list(partition_by))
            self.files.write_text(f"{folder}/{_SCHEMA_FILE}", df.schema.json())

    def replace_parts(
        self, name: str, df: DataFrame, partition_column: str, label: str | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df``, in a table created by :meth:`create_table`."""
        with self.new_version(name, label, PATCH) as folder:
            df.write.parquet(folder, partitionBy=partition_column)

    def _schema(self, folder: str) -> StructType:
        return StructType.fromJson(
            json.loads(self.files.read_text(f"{folder}/{_SCHEMA_FILE}"))
        )

    def parts(
        self, name: str, partition_column: str, values: Iterable[int]
    ) -> DataFrame:
        """Read the partitions that :meth:`replace_parts` wrote for ``values``, without listing any others."""
        folder = self.current_folder(name)
        existing_paths = [
            path
            for value in values
            if self.files.exists(path := f"{folder}/{partition_column}={value}")
        ]
        return self.spark.read.schema(self._schema(folder)).parquet(*existing_paths)

    def table(self, name: str) -> DataFrame:
        """Read the table ``name`` and register it as a temporary view with the same name.

        As with any Spark overwrite, the returned DataFrame can't be read once the table has been replaced.
        """
        schema = self._schema(self.current_folder(name))
        df = (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*map(quoted, schema.names))
        )
        df.createOrReplaceTempView(name)
        return df

    @contextmanager
    def new_document(
        self, name: str, document: dict[str, Any], label: str | None = None
    ) -> Iterator[str]:
        """Yield a folder for the files associated with a small JSON document, and commit both as ``name``."""
        with self.new_version(name, label, IN_PLACE) as folder:
            self.files.write_text(
                f"{folder}/{_DOCUMENT_FILE}", json.dumps(document, indent=1)
            )
            yield folder

    def save_document(
        self, name: str, document: dict[str, Any], label: str | None = None
    ) -> None:
        """Save a small JSON document, such as a model, as the current version of ``name``."""
        with self.new_document(name, document, label):
            pass

    def document(self, name: str, version: Version | None = None) -> dict[str, Any]:
        folder = self.written_folder(name, version or self.current_version(name))
        return json.loads(self.files.read_text(f"{folder}/{_DOCUMENT_FILE}"))
