"""Versioned output folders with atomic multi-table commits.

Each change writes its data files to a new version folder, then adds a small commit file that lists each table's
paths::

    <output>/v000001-3fa85f64/rates/part-*.parquet
    <output>/_commits/000001.json

Readers use the latest commit, so a job that fails midway leaves the previous state intact and is safe to rerun. The
paths listed in a commit contain each of the table's rows exactly once, so any tool can read them directly.

Exports and snapshots serve readers that need a fixed path. Their commits also list the renames that move the data to
that path. The renames run after the commit; if the job fails in between, they are completed when the folder is next
opened.

Output is never deleted; :meth:`OutputFolder.superseded_paths` lists what a retention job can safely remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from macroloom.functions.nested import record
from macroloom.functions.numbers import finite
from macroloom.functions.sql import literal, alias_expressions, quoted
from macroloom.operators.partitioning import scratch_tables
from macroloom.operators.reshape import with_columns
from macroloom.session import new_work_dir, run_concurrently
from macroloom.sources.filesystem import Location
from macroloom.sources.tables import empty_table

# Config key for the maximum rows per file in a keyed table. Updating a key rewrites the whole file that contains it.
FILE_ROWS_SETTING = "spark.macroloom.fileRows"
# Files that are less than a quarter full are compacted once a table has more than this many of them.
MAX_SMALL_FILES = 8

# The subfolder that holds the latest edition (snapshot), and the name of its metadata file.
CURRENT_EDITION = "current"
EDITION_METADATA = "metadata.json"

# JSON preserves explicit nulls, and CSV round-trips strings exactly.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False, "mode": "FAILFAST"},
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "FAILFAST",
    },
}


class MissingOutputError(FileNotFoundError):
    """Raised when an expected output table or its files are missing."""


@dataclass(frozen=True)
class Table:
    """Definition of a table in an output folder.

    A table with ``keys`` supports upserts. It is range-partitioned by key into small files, so the first key should be
    the one that co-locates rows that are updated together. An incoming row replaces existing rows with the same keys
    (compared null-safely), unless ``merge`` is given to combine the existing and incoming rows for each key.
    """

    name: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None


class _StagedMove(NamedTuple):
    """A pending rename from ``staged`` to ``fixed``. Any existing data at ``fixed`` is first moved to ``retired``."""

    staged: str
    fixed: str
    retired: str | None


class _TableReader:
    """Read access to the tables of one version."""

    def __init__(self, spark: SparkSession, path: str, entries: dict[str, dict]):
        self.spark = spark
        self.path = path
        self._entries = entries

    def table_names(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(self._entries)

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this version."""
        return table.name in self._entries

    def paths(self, table: Table) -> list[str]:
        """Return the paths of the table's data folders or files."""
        return [f"{self.path}/{path}" for path in self._entry(table)["paths"]]

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows using the schema they were written with."""
        return self._scan(table, self._entry(table)["paths"])

    def read_lines(self, table: Table) -> DataFrame:
        """Read a JSON table as raw text, with one record per row in the ``line`` column."""
        return self.spark.read.text(self.paths(table)).toDF("line")

    def parse_lines(self, table: Table, lines: DataFrame) -> DataFrame:
        """Parse rows from :meth:`read_lines` into the form that :meth:`read` returns."""
        schema = StructType.fromJson(self._entry(table)["schema"])
        return lines.select(
            F.inline(F.array(F.from_json("line", schema, FORMAT_OPTIONS["json"])))
        )

    def look_up(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Return the rows of a keyed table that match ``lookup_df``, whose columns are all keys or a prefix of them."""
        return _null_safe_join(
            self._key_range(table, lookup_df), lookup_df, lookup_df.columns, "left_semi"
        )

    def _key_range(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Read rows whose first key is null or within the min/max range of ``lookup_df``, skipping other files."""
        leading_key = F.col(table.keys[0])
        return self.read(table).where(
            leading_key.isNull()
            | leading_key.between(
                *lookup_df.agg(F.min(leading_key), F.max(leading_key)).first()
            )
        )

    def _entry(self, table: Table) -> dict:
        if not self.has(table):
            raise MissingOutputError(f"{self.path} holds no table {table.name}.")
        return self._entries[table.name]

    def _at(self, path: str) -> Location:
        return Location(self.spark, f"{self.path}/{path}")

    def _scan(self, table: Table, paths: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"])
        return _read_files(
            self.spark, table, schema, [f"{self.path}/{path}" for path in paths]
        )


class Version(_TableReader):
    """An uncommitted transaction. It reads its own writes, and unmodified tables carry over."""

    def __init__(
        self, spark: SparkSession, path: str, entries: dict[str, dict], number: int
    ):
        super().__init__(spark, path, entries)
        self._folder = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
        self._moves: list[_StagedMove] = []

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        self._write(table, df, kept={})
        return self.read(table)

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Run :meth:`replace` concurrently for several independent tables."""
        return run_concurrently(
            self.spark,
            *(partial(self.replace, table, df) for table, df in tables.items()),
        )

    def replace_split(
        self,
        df: DataFrame,
        condition: str,
        matched_table: Table,
        unmatched_table: Table,
    ) -> list[DataFrame]:
        """Overwrite two plain Parquet tables by splitting ``df`` on ``condition``, computing ``df`` only once."""
        folder = f"{self._folder}/{matched_table.name}_and_{unmatched_table.name}"
        routed_df = with_columns(
            df,
            {
                "part": f"if({condition}, {literal(matched_table.name)}, {literal(unmatched_table.name)})"
            },
        )
        routed_df.write.partitionBy("part").parquet(self._at(folder).path)
        for table in (matched_table, unmatched_table):
            paths = {
                f"{folder}/{name}": None
                for name in self._at(folder).names()
                if name == f"part={table.name}"
            }
            self._entries[table.name] = {
                "schema": df.schema.jsonValue(),
                "paths": paths,
            }
        return [self.read(matched_table), self.read(unmatched_table)]

    def upsert(self, table: Table, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must already be reduced by key, into a keyed table.

        A semi-join on just the key columns finds the files that contain an incoming key. Only those files (and any due
        for compaction) are rewritten, so write volume scales with the updates rather than with the size of the table.
        """
        with scratch_tables(self.spark) as scratch:
            updates_df, files = scratch(updates_df), (
                self._entry(table)["paths"] if self.has(table) else {}
            )
            if not files:
                self._write(table, updates_df, kept={})
                return
            files_to_rewrite = self._files_holding(
                table, updates_df
            ) | self._small_files(files)
            existing_df = self._scan(table, sorted(files_to_rewrite))
            unchanged_df, matched_df = (
                _null_safe_join(existing_df, updates_df, table.keys, how)
                for how in ("left_anti", "left_semi")
            )
            merged_df = (
                table.merge(matched_df.unionByName(updates_df))
                if table.merge
                else updates_df
            )
            self._write(
                table,
                merged_df.unionByName(unchanged_df),
                {path: files[path] for path in files.keys() - files_to_rewrite},
            )

    def upsert_all(self, updates_by_table: Mapping[Table, DataFrame]) -> None:
        """Run :meth:`upsert` concurrently for several independent tables."""
        run_concurrently(
            self.spark,
            *(
                partial(self.upsert, table, updates_df)
                for table, updates_df in updates_by_table.items()
            ),
        )

    def fix_path(self, table: Table) -> None:
        """Schedule a table replaced in this version to be moved to ``<output>/<name>`` after the commit."""
        self._plan_move(f"{self._folder}/{table.name}", table.name)

    def fix_as_edition(self, metadata: Mapping[str, object]) -> None:
        """Schedule one rename of this version's output to ``CURRENT_EDITION``. Other tables do not carry over."""
        self._entries = {
            name: self._entries[name] for name in self._at(self._folder).names()
        }
        schemas = {name: entry["schema"] for name, entry in self._entries.items()}
        metadata_json = json.dumps({**metadata, "schemas": schemas}, allow_nan=False)
        self._at(f"{self._folder}/{EDITION_METADATA}").create_text(metadata_json)
        self._plan_move(self._folder, CURRENT_EDITION)

    def as_commit(self) -> dict[str, object]:
        """Return the commit payload: the planned moves, and the table entries with their post-move paths."""

        def resolve_final_path(path: str) -> str:
            for staged_path, target_path, _ in self._moves:
                if f"{path}/".startswith(f"{staged_path}/"):
                    return target_path + path.removeprefix(staged_path)
            return path

        tables = {
            name: {
                **entry,
                "paths": {
                    resolve_final_path(path): entry["paths"][path]
                    for path in sorted(entry["paths"])
                },
            }
            for name, entry in self._entries.items()
        }
        return {"tables": tables, "moves": self._moves}

    def _plan_move(self, staged_path: str, target_path: str) -> None:
        archive_path = (
            f"_superseded/{target_path}-before-{self._folder}"
            if self._at(target_path).exists()
            else None
        )
        self._moves.append(_StagedMove(staged_path, target_path, archive_path))

    def _files_holding(self, table: Table, updates_df: DataFrame) -> set[str]:
        existing_keys_df = self._key_range(table, updates_df).select(
            *table.keys, "_metadata.file_name"
        )
        matched_files_df = (
            _null_safe_join(existing_keys_df, updates_df, table.keys, "left_semi")
            .select("file_name")
            .distinct()
        )
        file_names = {name for (name,) in matched_files_df.collect()}
        return {
            path for path in self._entry(table)["paths"] if basename(path) in file_names
        }

    def _small_files(self, files: Mapping[str, int]) -> set[str]:
        min_rows = _get_rows_per_file(self.spark) / 4
        small_files = {path for path, n_rows in files.items() if n_rows < min_rows}
        return small_files if len(small_files) > MAX_SMALL_FILES else set()

    def _write(self, table: Table, df: DataFrame, kept: Mapping[str, int]) -> None:
        """Write ``df`` to a new folder. For a keyed table, record each data file along with its row count."""
        folder = f"{self._folder}/{table.name}"
        options = FORMAT_OPTIONS[table.format]
        target, schema = self._at(folder), df.schema
        if table.format != "parquet":
            df = _nullify_non_finite(df)
        if table.keys:
            df = df.repartitionByRange(*table.keys).sortWithinPartitions(*table.keys)
            options = {**options, "maxRecordsPerFile": _get_rows_per_file(self.spark)}
        df.write.format(table.format).options(**options).partitionBy(
            *table.partition_by
        ).save(target.path)
        if not target.exists():
            raise MissingOutputError(
                f"Writing table {table.name} left nothing at {target.path}."
            )
        paths = {folder: None}
        if table.keys:
            row_counts_df = (
                _read_files(self.spark, table, schema, [target.path])
                .groupBy("_metadata.file_name")
                .count()
            )
            paths = {
                **kept,
                **{
                    f"{folder}/{name}": n_rows
                    for name, n_rows in row_counts_df.collect()
                },
            }
        self._entries[table.name] = {"schema": schema.jsonValue(), "paths": paths}


class OutputFolder(_TableReader):
    """The committed state of an output folder. Defaults to a new folder in the shared work directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(
            spark, str(path).rstrip("/") if path else new_work_dir(spark, "output"), {}
        )
        commit_matches = (
            re.fullmatch(r"(\d+)\.json", name) for name in self._at("_commits").names()
        )
        self.version = max(
            (int(match[1]) for match in commit_matches if match), default=0
        )
        self.metadata: Mapping[str, object] = {}
        if self.version:
            self._adopt(json.loads(self._commit_file(self.version).read_text()))

    @contextmanager
    def new_version(
        self, metadata: Mapping[str, object] | None = None
    ) -> Iterator[Version]:
        """Stage writes, and commit them atomically with ``metadata`` if the block exits without an error."""
        version = Version(self.spark, self.path, dict(self._entries), self.version + 1)
        yield version
        commit = {
            "metadata": self.metadata if metadata is None else metadata,
            **version.as_commit(),
        }
        self._commit_file(self.version + 1).create_text(
            json.dumps(commit, allow_nan=False)
        )
        self.version += 1
        self._adopt(commit)

    @contextmanager
    def new_edition(self, metadata: Mapping[str, object]) -> Iterator[Version]:
        """Start a :meth:`new_version` whose tables and ``metadata`` replace the contents of ``<output>/current``.

        Readers of that path never see a mix of editions, although the path is briefly absent between the two renames.
        """
        with self.new_version(metadata) as version:
            yield version
            version.fix_as_edition(metadata)

    def export(self, table: Table, df: DataFrame) -> DataFrame:
        """Publish ``df`` at ``<output>/<name>`` for readers that need a fixed path, and return the data read back.

        The previous export stays in place until the new one is complete.
        """
        with self.new_version() as version:
            version.replace(table, df)
            version.fix_path(table)
        return self.read(table)

    def superseded_paths(self) -> list[str]:
        """Return the paths that the current commit does not reference: replaced data and output of failed runs."""
        referenced_paths = {
            path for entry in self._entries.values() for path in entry["paths"]
        }
        ancestor_folders = {
            folder
            for path in referenced_paths
            for folder in (dirname(path), dirname(dirname(path)))
        }

        def find_unreferenced(path: str) -> list[str]:
            if path not in ancestor_folders:
                return [] if path in referenced_paths else [f"{self.path}/{path}"]
            names = (
                name for name in self._at(path).names() if not name.startswith("_")
            )
            return [
                stale_path
                for name in names
                for stale_path in find_unreferenced(f"{path}/{name}")
            ]

        version_matches = (
            re.fullmatch(r"v(\d+)-\w+", name)
            for name in Location(self.spark, self.path).names()
        )
        version_folders = (
            match[0]
            for match in version_matches
            if match and int(match[1]) <= self.version
        )
        archived_folders = (
            f"_superseded/{name}" for name in self._at("_superseded").names()
        )
        return [
            stale_path
            for folder in (*version_folders, *archived_folders)
            for stale_path in find_unreferenced(folder)
        ]

    def _adopt(self, commit: Mapping) -> None:
        """Load a commit and complete its pending renames. All old folders are archived before any new one is moved."""
        self._entries, self.metadata = commit["tables"], commit["metadata"]
        pending_moves = [
            move
            for move in map(_StagedMove._make, commit["moves"])
            if self._at(move.staged).exists()
        ]
        for move in pending_moves:
            if (
                move.retired
                and self._at(move.fixed).exists()
                and not self._at(move.retired).exists()
            ):
                self._at(move.fixed).move_to(self._at(move.retired))
        for move in pending_moves:
            if self._at(move.staged).exists():
                self._at(move.staged).move_to(self._at(move.fixed))

    def _commit_file(self, number: int) -> Location:
        return self._at(f"_commits/{number:06d}.json")


def _get_rows_per_file(spark: SparkSession) -> int:
    return int(spark.conf.get(FILE_ROWS_SETTING, "50000"))


def _read_files(
    spark: SparkSession, table: Table, schema: StructType, paths: list[str]
) -> DataFrame:
    if not paths:
        return empty_table(spark, schema.toDDL())
    try:
        return (
            spark.read.schema(schema)
            .options(**FORMAT_OPTIONS[table.format])
            .format(table.format)
            .load(paths)
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingOutputError(
            f"Files of table {table.name} are absent: {error.getMessageParameters()}."
        ) from error


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Iterable[str], how: str
) -> DataFrame:
    """Perform a semi or anti join that treats null keys as equal."""
    join_key = {"whole_key": record(keys)}
    return (
        with_columns(left_df, join_key)
        .join(right_df.selectExpr(*alias_expressions(join_key)), "whole_key", how)
        .drop("whole_key")
    )


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, since text formats have no portable representation for them."""
    double_columns = {
        field.name for field in df.schema if field.dataType == DoubleType()
    }
    return df.selectExpr(
        *alias_expressions(
            {
                c: finite(quoted(c)) if c in double_columns else quoted(c)
                for c in df.columns
            }
        )
    )
