"""Publish a job's tables atomically.

A run writes standard Parquet folders under `<output>/data/<run>/`, then commits a small manifest to
`<output>/releases/`. Readers use the latest manifest. A rejected or interrupted run therefore has
no visible effect, a rerun replaces the earlier tables, and no file is ever overwritten.

A table is simply the union of its folders, so any Parquet reader gets the same rows.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollbook.errors import StorageError
from tollbook.functions.columns import with_columns
from tollbook.sources.files import Folder
from tollbook.sources.scratch import new_scratch_path, temporary_scratch

_DEFAULT_PARTITION = "all"


class Release(Mapping[str, DataFrame]):
    """The latest tables published to an output folder, keyed by name. Empty if there are none.

    `notes` holds release metadata, such as the next available IDs. If `number` is given, that
    release is opened directly, without listing the other manifests.
    """

    def __init__(self, spark: SparkSession, output: str, number: int | None = None):
        self.spark = spark
        self._root = Folder(spark, output)
        manifest_name = (
            f"{number:010d}.json"
            if number
            else self._root.last_match("releases/*.json")
        )
        manifest = (
            json.loads(self._root.read_text(f"releases/{manifest_name}"))
            if manifest_name
            else {}
        )
        self.number: int = manifest.get("number", 0)
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._attachments: dict[str, str] = manifest.get("attachments", {})

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions, such as ledger months."""
        table = self._tables[name]
        reader = self.spark.read
        if table.get("by"):
            reader = reader.option(
                "basePath", self._path(table["partitions"][_DEFAULT_PARTITION])
            )
        schema = StructType.fromJson(table["schema"])
        df = reader.schema(schema).parquet(*self.folders(name, partitions))
        # Restore the column order, as Spark puts the partition column last. Other tables use toDF
        # because their column names may not be valid in a SQL expression.
        return (
            df.selectExpr(*schema.names) if table.get("by") else df.toDF(*schema.names)
        )

    def folders(self, name: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return a table's Parquet folders. Passing `partitions` requires a partitioned table."""
        partition_paths = self._tables[name]["partitions"]
        by = self._tables[name].get("by")
        if partitions is not None and _DEFAULT_PARTITION in partition_paths:
            if not by:
                raise StorageError(f"{name} is not stored in partitions")
            subfolders = (
                f"{partition_paths[_DEFAULT_PARTITION]}/{by}={value}"
                for value in sorted(set(partitions))
            )
            return [
                self._path(subfolder)
                for subfolder in subfolders
                if self._root.has(subfolder)
            ]
        requested = None if partitions is None else set(map(str, partitions))
        labels = (
            label
            for label in partition_paths
            if requested is None or label.split("@")[0] in requested
        )
        return [self._path(partition_paths[label]) for label in sorted(labels)]

    @property
    def attachments(self) -> dict[str, str]:
        """The folders of artifacts published with the tables, such as CSV files, keyed by name."""
        return {name: self._path(folder) for name, folder in self._attachments.items()}

    def _path(self, folder: str) -> str:
        return f"{self._root.path}/{folder}"


class Draft(Release):
    """The next release, invisible to readers until committed. Unchanged tables are carried over.

    Methods that write a single table return it as read back from its files.
    """

    def __init__(self, spark: SparkSession, output: str, after: int | None = None):
        super().__init__(spark, output, after)
        self.number += 1
        self._data = f"data/{self.number:010d}-{uuid4().hex[:12]}"

    def write(self, name: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Replace a table. The optional partition column `by` must be a date or number."""
        folder = self._store(name, rows, [by] if by else [])
        return self._register(name, rows.schema, {_DEFAULT_PARTITION: folder}, by)

    def write_routed(
        self,
        rows: DataFrame,
        route_expr: str,
        tables: Mapping[str, Sequence[str]],
        by: str | None = None,
    ) -> None:
        """Replace several tables in one pass, for example to split valid and quarantined rows.

        `route_expr` evaluates to each row's target table; `tables` maps each table to its columns.
        """
        partition_columns = ["table", by] if by else ["table"]
        folder = self._store(
            "-".join(tables), with_columns(rows, table=route_expr), partition_columns
        )
        for name, columns in tables.items():
            self._root.make_folder(f"{folder}/table={name}")
            schema = StructType([rows.schema[column] for column in columns])
            self._register(
                name, schema, {_DEFAULT_PARTITION: f"{folder}/table={name}"}, by
            )

    def write_with(
        self, name: str, schema: StructType, save: Callable[[str], None]
    ) -> DataFrame:
        """Replace a table by calling `save` with the folder to write its Parquet files to."""
        save(self._path(folder := f"{self._data}/{name}"))
        return self._register(name, schema, {_DEFAULT_PARTITION: folder})

    def write_partitions(
        self,
        name: str,
        rows: DataFrame,
        by: str,
        replacing: Iterable[str] | None = None,
        watch: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Write rows partitioned by the SQL expression `by`, which must yield a date or number.

        Replaces the whole table, or only the partitions in `replacing`, in which case every row
        must belong to one of them. `watch` is applied in the same tasks that write the rows.
        """
        retained_partitions = (
            {} if replacing is None else self._partitions_but(name, replacing)
        )
        return self._register(
            name,
            rows.schema,
            retained_partitions | self._store_parts(name, rows, by, watch),
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        by: str | None = None,
        replacing: Iterable[str] = (),
    ) -> DataFrame:
        """Append rows to a table, writing them to new folders.

        Rows are partitioned by the SQL expression `by`. Without it, they form a single partition
        labelled with this release's number.
        """
        if by:
            partition_paths = self._store_parts(name, rows, by, lambda rows: rows)
            new_partitions = {
                f"{label}@{self.number}": folder
                for label, folder in partition_paths.items()
            }
        else:
            new_partitions = {str(self.number): self._store(name, rows)}
        return self._register(
            name, rows.schema, self._partitions_but(name, replacing) | new_partitions
        )

    def drop(self, name: str) -> None:
        """Drop a table from this release onward without deleting its files."""
        self._tables.pop(name, None)

    def attach(self, name: str) -> str:
        """Register an attachment to publish with the tables and return the folder to write to."""
        self._attachments[name] = f"{self._data}/{name}"
        return self._path(self._attachments[name])

    def commit(self) -> None:
        """Make this the current release. Fails if another run has published in the meantime."""
        manifest = {
            "number": self.number,
            "notes": self.notes,
            "attachments": self._attachments,
            "tables": self._tables,
        }
        content = json.dumps(manifest, indent=1).encode()
        self._root.create_file(f"releases/{self.number:010d}.json", content)

    def _store(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{self._data}/{name}"
        rows.write.parquet(self._path(folder), partitionBy=list(partition_by) or None)
        return folder

    def _store_parts(
        self, name: str, rows: DataFrame, by: str, watch: Callable
    ) -> dict[str, str]:
        partitioned_df = with_columns(rows, part=f"string({by})").hint(
            "rebalance", "part"
        )
        folder = self._store(name, watch(partitioned_df), ["part"])
        subfolders = self._root.matches(f"{folder}/part=*")
        return {
            subfolder.removeprefix("part="): f"{folder}/{subfolder}"
            for subfolder in subfolders
        }

    def _register(
        self,
        name: str,
        schema: StructType,
        partitions: dict[str, str],
        by: str | None = None,
    ) -> DataFrame:
        self._tables[name] = {
            "partitions": partitions,
            "by": by,
            "schema": schema.jsonValue(),
        }
        return self[name]

    def _partitions_but(self, name: str, excluded: Iterable[str]) -> dict[str, str]:
        partition_paths = self._tables[name]["partitions"] if name in self else {}
        return {
            label: partition_paths[label]
            for label in sorted(partition_paths.keys() - excluded)
        }


@contextmanager
def publishing(
    spark: SparkSession, output: str | None, after: int | None = None
) -> Iterator[Draft]:
    """Yield a draft release and commit it if the block exits without an error.

    Intermediate tables created in the block are deleted on exit. Without an output folder, the
    job is a dry run and publishes to a new scratch path.
    """
    draft = Draft(spark, output or new_scratch_path(spark, "trial"), after)
    with temporary_scratch(spark):
        yield draft
        draft.commit()
