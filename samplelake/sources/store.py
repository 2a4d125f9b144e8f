"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it before the replacement exists, and a job cannot overwrite the
folder it reads. Each write therefore goes to a new folder, and a numbered JSON manifest then records which
folders make up each table. A job that fails before writing the manifest leaves the tables unchanged.

Tables are always plain Parquet files. Upserts and deletes rewrite only the files containing a matching key.
"""

import json
import posixpath
import re
import threading
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from samplelake.operators.frames import empty_frame
from samplelake.operators.joins import join_null_safe
from samplelake.sources.filesystem import Folder, join_path, qualify_path
from samplelake.workspace import run_concurrently, scratch_location

# Tiered compaction threshold: this many parts of one generation are merged into one part of the next. This keeps
# both the part count and write amplification low as batches accumulate.
MERGE_PARTS = 32

KeyedRows = tuple[DataFrame, Sequence[str]]

_COMMIT_LOCK = threading.Lock()


class Store:
    """Versioned tables under one root. Supports concurrent readers but only one writing application at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(root)
        self._versions = Folder(join_path(self.root, "_versions"))
        self._known_version = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in scratch space."""
        return cls(spark, scratch_location(spark, "store"))

    def version(self) -> int:
        """Return the latest committed version, or 0 for an empty store."""
        if (version := self._known_version) is None:
            file_names = self._versions.names()
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in file_names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while self._versions.size(f"{version + 1:08d}.json") is not None:
            version += 1
        self._known_version = version
        return version

    def names(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._state()["tables"])

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables by name, read from the same version."""
        return {
            name: self._frame(entry)
            for name, entry in sorted(self._state()["tables"].items())
        }

    def read(
        self, name: str, *, version: int | None = None, or_empty: str | None = None
    ) -> DataFrame:
        """Read a table at ``version``, or at the latest version by default.

        If the table does not exist and ``or_empty`` is given, return an empty DataFrame with that schema.
        """
        entry = self._state(version)["tables"].get(name)
        if entry is not None:
            return self._frame(entry)
        if or_empty is None:
            raise LookupError(f"the store at {self.root} has no table {name!r}")
        return empty_frame(self.spark, or_empty)

    def mark(self, name: str, default=None):
        """Return a progress marker saved by an earlier commit, or ``default`` if it is not set."""
        return self._state()["marks"].get(name, default)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return the stored result. ``df`` may read from the same table."""
        self.commit(replace={name: df})
        return self.read(name)

    def commit(
        self,
        *,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        upsert: Mapping[str, KeyedRows] | None = None,
        delete: Mapping[str, KeyedRows] | None = None,
        marks: Mapping[str, object] | None = None,
        reset: bool = False,
    ) -> int:
        """Atomically commit changes to multiple tables and progress markers, and return the new version.

        ``upsert`` maps a table name to new rows and their key columns; the new rows replace all existing rows
        with matching keys. ``delete`` only removes the matching rows. ``reset`` drops all tables and markers
        not included in this commit.
        """
        current_tables = {} if reset else self._state()["tables"]
        writes = {
            name: partial(self._replaced, name, df)
            for name, df in (replace or {}).items()
        }
        for name, df in (append or {}).items():
            writes[name] = partial(self._appended, name, current_tables.get(name), df)
        for name, (df, keys) in (upsert or {}).items():
            writes[name] = partial(
                self._upserted, name, current_tables.get(name), df, list(keys)
            )
        for name, (df, keys) in (delete or {}).items():
            if name in current_tables:
                writes[name] = partial(
                    self._without, name, current_tables[name], df, list(keys)
                )
        entries = dict(zip(writes, run_concurrently(self.spark, *writes.values())))
        return self._publish(entries, marks or {}, reset)

    def attach(self, locations: Mapping[str, str]) -> "Store":
        """Register existing Parquet tables without copying them. Later commits never modify their files."""

        def build_entry(location: str) -> dict:
            return {
                "schema": self.spark.read.parquet(location).schema.jsonValue(),
                "parts": [{"folder": location}],
            }

        entries = run_concurrently(
            self.spark,
            *(partial(build_entry, qualify_path(path)) for path in locations.values()),
        )
        self._publish(dict(zip(locations, entries)), {}, reset=False)
        return self

    def superseded(self) -> list[str]:
        """List folders referenced only by earlier versions. The store never deletes them; cleanup is up to the owner."""

        def get_referenced_folders(version: int) -> set[str]:
            entries = self._state(version)["tables"].values()
            return {part["folder"] for entry in entries for part in entry["parts"]}

        latest_version = self.version()
        unused_folders = set().union(
            *map(get_referenced_folders, range(1, latest_version))
        ) - get_referenced_folders(latest_version)
        return sorted(
            join_path(self.root, folder)
            for folder in unused_folders
            if "://" not in folder
        )

    def _state(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        if version == 0:
            return {"tables": {}, "marks": {}}
        return json.loads(self._versions.read(f"{version:08d}.json"))

    def _publish(
        self, entries: Mapping[str, dict], marks: Mapping[str, object], reset: bool
    ) -> int:
        with _COMMIT_LOCK:
            version = self.version()
            manifest = self._state(0 if reset else version)
            manifest["tables"].update(entries)
            manifest["marks"].update(marks)
            self._versions.create().write(
                f"{version + 1:08d}.json", json.dumps(manifest).encode()
            )
        return version + 1

    def _location(self, part: dict) -> str:
        return (
            part["folder"]
            if "://" in part["folder"]
            else join_path(self.root, part["folder"])
        )

    def _frame(self, entry: dict, parts: Sequence[dict] | None = None) -> DataFrame:
        """Read a table or a subset of its parts. A part is a folder, optionally restricted to its listed ``files``."""
        parts, schema = entry["parts"] if parts is None else parts, StructType.fromJson(
            entry["schema"]
        )
        locations = [
            self._location(part) + file
            for part in parts
            for file in part.get("files", [""])
        ]
        return self.spark.read.schema(schema).parquet(*locations)

    def _write(self, name: str, df: DataFrame) -> dict:
        part = {"folder": f"{name}/{uuid.uuid4().hex}"}
        df.write.parquet(self._location(part))
        return part

    def _write_more(self, name: str, entry: dict, df: DataFrame) -> dict:
        schema = StructType.fromJson(entry["schema"])
        if {field.name: field.dataType.simpleString() for field in schema} != dict(
            df.dtypes
        ):
            raise ValueError(
                f"rows of {df.schema.simpleString()} do not fit {name}: {schema.simpleString()}"
            )
        return self._write(name, df)

    def _replaced(self, name: str, df: DataFrame) -> dict:
        return {"schema": df.schema.jsonValue(), "parts": [self._write(name, df)]}

    def _appended(self, name: str, entry: dict | None, df: DataFrame) -> dict:
        if entry is None:
            return self._replaced(name, df)
        return self._with_part(name, entry, self._write_more(name, entry, df))

    def _upserted(
        self, name: str, entry: dict | None, df: DataFrame, keys: list[str]
    ) -> dict:
        if entry is None:
            return self._replaced(name, df)
        part = self._write_more(name, entry, df)
        return self._with_part(
            name, self._without(name, entry, self._frame(entry, [part]), keys), part
        )

    def _with_part(
        self, name: str, entry: dict, new_part: dict, generation: int = 0
    ) -> dict:
        generation_parts = [
            part for part in entry["parts"] if part.get("generation") == generation
        ]
        if len(generation_parts) + 1 < MERGE_PARTS:
            return {
                **entry,
                "parts": [*entry["parts"], {**new_part, "generation": generation}],
            }
        remaining_entry = {
            **entry,
            "parts": [part for part in entry["parts"] if part not in generation_parts],
        }
        return self._with_part(
            name,
            remaining_entry,
            self._write(name, self._frame(entry, [*generation_parts, new_part])),
            generation + 1,
        )

    def _without(self, name: str, entry: dict, df: DataFrame, keys: list[str]) -> dict:
        """Delete rows whose keys appear in ``df`` and return the updated manifest entry.

        Only the key columns are read from files with no matching rows.
        """
        delete_keys_df = df.select(*keys).distinct()
        existing_keys_df = self._frame(entry).select(
            *keys, col("_metadata.file_path").alias("_file")
        )
        flagged_df = join_null_safe(
            existing_keys_df,
            delete_keys_df.withColumn("_doomed", lit(True)),
            keys,
            "left",
        )
        match_counts = {
            _normalize_location(unquote(file)): count
            for file, count in flagged_df.groupBy("_file")
            .agg(F.count("_doomed"))
            .collect()
        }
        if not any(match_counts.values()):
            return entry
        unchanged_parts, parts_to_rewrite = [], []
        for part in entry["parts"]:
            base_path = _normalize_location(self._location(part))
            part_match_counts = {
                file.removeprefix(base_path): count
                for file, count in match_counts.items()
                if f"{file}/".startswith(f"{base_path}/")
            }
            if any("=" in file for file in part_match_counts):
                # Rewrite partitioned folders in full: reading their files individually drops the partition columns.
                parts_to_rewrite.append(part)
                continue
            unchanged_parts.append(
                {
                    **part,
                    "files": sorted(
                        file for file, count in part_match_counts.items() if not count
                    ),
                }
            )
            parts_to_rewrite.append(
                {
                    **part,
                    "files": sorted(
                        file for file, count in part_match_counts.items() if count
                    ),
                }
            )
        rewritten_part = self._write(
            name,
            join_null_safe(
                self._frame(entry, parts_to_rewrite), delete_keys_df, keys, "left_anti"
            ),
        )
        return self._with_part(
            name,
            {**entry, "parts": [part for part in unchanged_parts if part["files"]]},
            rewritten_part,
        )


def _normalize_location(location: str) -> str:
    """Strip the URI scheme and normalize the path, since Spark may report it in a different form than it was given."""
    return posixpath.normpath(re.sub(r"^\w+:/+", "", location))
