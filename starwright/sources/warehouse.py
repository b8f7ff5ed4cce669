"""A folder of Parquet tables that jobs update atomically using the write-audit-publish pattern.

Every write goes to a new folder. A small JSON manifest lists the folders that make up each table,
and publishing commits the next manifest. Readers therefore never see a partial write, or a fact table
without the dimension rows it references, and a failed job leaves the warehouse unchanged.
Nothing is overwritten or deleted. Large tables are partitioned, and an update replaces only the affected partitions.
"""

from __future__ import annotations

import json
import logging
import re
import threading
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from pathlib import PurePosixPath
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.errors import ConflictError, NotBuiltError
from starwright.operators.joins import lookup_join
from starwright.sources import files, scratch
from starwright.sources.snapshot import PARTITION_COLUMN, AppliedLoads, Snapshot

log = logging.getLogger(__name__)

LAYERS = ("staging", "warehouse", "marts", "audit")
REJECT_REASON = "reject_reason"

_LAYER_BY_PREFIX = {
    "extract": "staging",
    "geography": "staging",
    "stg": "staging",
    "dim": "warehouse",
    "fact": "warehouse",
    "mart": "marts",
}
_MANIFESTS = "_manifests"


def get_layer(table: str) -> str:
    """Return the layer that a table belongs to, based on its name prefix."""
    return _LAYER_BY_PREFIX.get(table.partition("_")[0], "audit")


def qualify_table_name(table: str) -> str:
    """The table's name with its layer, such as ``warehouse.dim_date``."""
    return f"{get_layer(table)}.{table}"


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    tables: dict[str, Snapshot] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> _Manifest:
        path = files.find_last_match(spark, f"{folder}/*.json")
        if path is None:
            return cls()
        payload = json.loads(files.read_text(spark, path))
        tables = {
            table: Snapshot.from_json(entry)
            for table, entry in payload["tables"].items()
        }
        return cls(payload["number"], tables, payload["progress"])

    def save(self, spark: SparkSession, folder: str) -> None:
        files.create_text(
            spark,
            f"{folder}/{self.number:010d}.json",
            json.dumps(asdict(self), indent=1),
        )


def _discover_folder_tables(spark: SparkSession, folder: str) -> dict[str, Snapshot]:
    paths = files.list_matches(
        spark, f"{folder}/{{{','.join(schemas.FOLDER_TABLES)}}}.parquet"
    )
    path_by_table = {PurePosixPath(path).stem: path for path in paths}
    return {
        table: Snapshot(table, dict(schemas.FOLDER_TABLES[table]), [path])
        for table, path in path_by_table.items()
    }


def _repartition_for_write(
    rows: DataFrame, part: str | None, order: Sequence[str] = ()
) -> DataFrame:
    """Cluster rows by partition to avoid small files. Adaptive query execution splits large partitions."""
    if not part:
        return rows
    df = rows.withColumn(PARTITION_COLUMN, F.expr(part))
    return (
        df.orderBy(PARTITION_COLUMN, *order)
        if order
        else df.hint("rebalance", PARTITION_COLUMN)
    )


def _get_write_root(folder: str) -> str:
    return re.sub(rf"(/outcome=\w+)?(/{PARTITION_COLUMN}=\d+)?$", "", folder)


class Warehouse:
    """A view of the tables as of when the warehouse was opened, plus anything this instance has published.

    ``is_live`` is false for dry runs and drafts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        inherited: Mapping[str, Snapshot] | None = None,
        manifest_folder: str = _MANIFESTS,
    ) -> None:
        self.spark = spark
        self.is_live = root is not None and manifest_folder == _MANIFESTS
        self._root = root
        self._inherited = dict(inherited or {})
        self._manifests = manifest_folder
        self._manifest = (
            _Manifest.latest(spark, f"{root}/{manifest_folder}")
            if root
            else _Manifest()
        )
        self._lock = threading.RLock()

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the warehouse at ``root``, creating it and its layers if absent."""
        warehouse = cls(spark, files.qualify_path(spark, str(root)))
        warehouse.create_layers()
        return warehouse

    @classmethod
    def open(cls, spark: SparkSession, location: Location) -> Warehouse:
        """Open a new or existing warehouse, or a plain folder of ``<table>.parquet`` tables.

        A plain folder is opened as a dry run and is never modified: published output goes to scratch space.
        """
        if isinstance(location, Warehouse):
            return location
        location = files.qualify_path(spark, str(location))
        if not files.exists(spark, f"{location}/{_MANIFESTS}") and (
            tables := _discover_folder_tables(spark, location)
        ):
            return cls(spark, None, tables)
        return cls(spark, location)

    def create_layers(self) -> None:
        """Create the layer and manifest folders if they do not exist."""
        for folder in (*LAYERS, _MANIFESTS):
            files.make_folder(self.spark, f"{self.root}/{folder}")

    def adopt(self, folder: str) -> None:
        """Publish the ``<table>.parquet`` tables of a plain folder in place, without copying data."""
        tables = _discover_folder_tables(self.spark, str(folder)).values()
        self.publish(
            *(
                (
                    self.as_new_history(table)
                    if "effective_from" in table.columns
                    else table
                )
                for table in tables
            )
        )

    def as_new_history(self, history: Snapshot) -> Snapshot:
        """Return the SCD2 snapshot with no applied loads and its latest ``effective_from`` as the high-water mark."""
        (max_effective_from,) = self.read(history).agg(F.max("effective_from")).first()
        return history.holding(AppliedLoads().reaching(max_effective_from))

    def draft(self, run_id: str) -> Warehouse:
        """Open a durable working copy that stays isolated until its ``published`` tables are published here."""
        return Warehouse(self.spark, self.root, self.tables, f"_runs/{run_id}")

    @property
    def root(self) -> str:
        """The root folder that this warehouse writes to."""
        with self._lock:
            self._root = self._root or scratch.new_folder(self.spark)
            return self._root

    @property
    def published(self) -> list[Snapshot]:
        """The snapshots published to this warehouse or draft, excluding inherited tables."""
        return list(self._manifest.tables.values())

    @property
    def progress(self) -> Mapping[str, Any]:
        """The progress markers that runs and streams commit with their tables in order to resume."""
        return self._manifest.progress

    @property
    def tables(self) -> dict[str, Snapshot]:
        """All readable tables, keyed by name."""
        return {**self._inherited, **self._manifest.tables}

    def has(self, table: str) -> bool:
        """Return whether the table is available to read."""
        return table in self.tables

    def snapshot(self, table: str) -> Snapshot:
        """Return the table's current snapshot."""
        if not self.has(table):
            raise NotBuiltError(
                f"{qualify_table_name(table)} has not been loaded or built at this location"
            )
        return self.tables[table]

    def read(self, table: str | Snapshot) -> DataFrame:
        """Read a table by name, or a published or unpublished snapshot."""
        snapshot = self.snapshot(table) if isinstance(table, str) else table
        if not snapshot.folders:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {schemas.quote_identifier(name)}"
                for name, dtype in snapshot.columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs)
        return self.spark.read.schema(schemas.to_ddl(snapshot.columns)).parquet(
            *snapshot.folders
        )

    def read_days(self, table: str, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range from a table partitioned by month, pruning the other partitions."""
        start_key, end_key = (
            day.year * 10000 + day.month * 100 + day.day
            for day in (start_date, end_date)
        )
        pruned, _ = self.snapshot(table).split(
            range(start_key // 100, end_key // 100 + 1)
        )
        return self.read(pruned).filter(F.col("date_id").between(start_key, end_key))

    def parts_of(self, table: str, rows: DataFrame) -> set[int]:
        """Return the partitions of ``table`` that the given rows belong to."""
        return {
            part
            for (part,) in rows.selectExpr(schemas.PARTITION_EXPRESSIONS[table])
            .distinct()
            .collect()
        }

    def split_by_keys(
        self, table: str, *key_dfs: DataFrame
    ) -> tuple[Snapshot, Snapshot]:
        """Split a table into the partitions containing any of the keys and the rest, scanning only key columns."""
        snapshot, affected = self.snapshot(table), set()
        if snapshot.parts - {None}:
            for key_df in key_dfs:
                affected |= self.parts_of(
                    table,
                    lookup_join(
                        self.read(snapshot), key_df, key_df.columns, "left_semi"
                    ),
                )
        return snapshot.split(affected)

    def new_folder(self, table: str) -> str:
        """Return a unique path for the table's next write."""
        return f"{self.root}/{get_layer(table)}/{table}/{uuid4().hex}"

    def new_side_folder(self, kind: str) -> str:
        """Return a unique path for non-table files, such as landed extracts or trained models."""
        return f"{self.root}/_{kind}/{uuid4().hex}"

    def write(
        self,
        table: str,
        rows: DataFrame,
        part: str | None = None,
        order: Sequence[str] = (),
    ) -> Snapshot:
        """Write rows for a table without publishing them.

        ``part`` overrides the table's SQL partition expression, and ``order`` sorts the rows within each partition.
        """
        folder = self.new_folder(table)
        observation = Observation()
        part = part or schemas.PARTITION_EXPRESSIONS.get(table)
        output_df = _repartition_for_write(rows, part, order).observe(
            observation, F.expr("count(*) AS written")
        )
        output_df.write.parquet(folder, partitionBy=PARTITION_COLUMN if part else None)
        return Snapshot(
            table,
            dict(rows.dtypes),
            self._folders_in(folder, part),
            observation.get["written"],
        )

    def write_screened(
        self, table: str, rejects_table: str, rows: DataFrame
    ) -> tuple[Snapshot, Snapshot]:
        """Write valid rows (null ``reject_reason``) and rejected rows in a single pass, without publishing them."""
        folder = self.new_folder(table)
        observation = Observation()
        part = schemas.PARTITION_EXPRESSIONS.get(table)
        clustered_df = _repartition_for_write(
            rows, part and f"if({REJECT_REASON} IS NULL, {part}, 0)"
        )
        output_df = clustered_df.selectExpr(
            "*", f"if({REJECT_REASON} IS NULL, 'kept', 'rejected') AS outcome"
        ).observe(
            observation,
            F.expr("count_if(outcome = 'kept') AS kept"),
            F.expr(f"count({REJECT_REASON}) AS rejected"),
        )
        output_df.write.parquet(
            folder, partitionBy=["outcome", PARTITION_COLUMN] if part else "outcome"
        )
        counts = observation.get
        folders = {
            outcome: (
                self._folders_in(f"{folder}/outcome={outcome}", part)
                if counts[outcome]
                else []
            )
            for outcome in counts
        }
        valid, rejected = (
            Snapshot(name, dict(rows.dtypes), folders[outcome], counts[outcome])
            for name, outcome in ((table, "kept"), (rejects_table, "rejected"))
        )
        return (
            valid.only(name for name in rows.columns if name != REJECT_REASON),
            rejected,
        )

    def _folders_in(self, output_path: str, part: str | None) -> list[str]:
        return (
            files.list_matches(self.spark, f"{output_path}/{PARTITION_COLUMN}=*")
            if part
            else [output_path]
        )

    def publish(
        self, *snapshots: Snapshot, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit the snapshots and progress markers.

        Raises ``ConflictError`` if another writer has changed one of these tables since this instance last saw it.
        """
        with self._lock:
            folder = f"{self.root}/{self._manifests}"
            latest = _Manifest.latest(self.spark, folder)
            changed: dict[str, Snapshot] = {}
            for snapshot in snapshots:
                table = snapshot.table
                if latest.tables.get(table) != self._manifest.tables.get(table):
                    raise ConflictError(
                        f"{qualify_table_name(table)} was changed by another job; run this one again"
                    )
                current = {**self.tables, **changed}.get(table)
                updated = (
                    current.plus(snapshot) if current and snapshot.append else snapshot
                )
                changed[table] = replace(
                    updated,
                    append=False,
                    loads=snapshot.loads or (current and current.loads),
                )
            merged_progress = {**latest.progress, **(progress or {})}
            _Manifest(
                latest.number + 1, {**latest.tables, **changed}, merged_progress
            ).save(self.spark, folder)
            self._manifest = _Manifest(
                latest.number + 1, {**self._manifest.tables, **changed}, merged_progress
            )
        event = "published" if self._manifests == _MANIFESTS else "drafted"
        for table, snapshot in changed.items():
            log.info(
                "%s %s: %s rows",
                event,
                qualify_table_name(table),
                "uncounted" if snapshot.rows is None else snapshot.rows,
            )

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Write and publish one table, then read it back."""
        self.publish(self.write(table, rows))
        return self.read(table)

    def declare(self, table: str, columns: schemas.Columns) -> None:
        """Register a table's schema so that it reads as empty until it is first published."""
        self._inherited.setdefault(table, Snapshot(table, dict(columns), [], rows=0))

    def unused_folders(self) -> list[str]:
        """List orphaned folders from failed or superseded writes and from replaced partitions.

        They can be deleted once no job or draft needs them.
        """
        referenced = {
            folder
            for table in self.published
            for folder in table.folders + (table.base_folders or [])
        }
        active_roots = set(map(_get_write_root, referenced))
        write_glob = f"{self.root}/{{{','.join(LAYERS)}}}/*/*"
        partitions = (
            folder
            for depth in ("", "/*")
            for folder in files.list_matches(
                self.spark, f"{write_glob}{depth}/{PARTITION_COLUMN}=*"
            )
        )
        return [
            *(
                folder
                for folder in files.list_matches(self.spark, write_glob)
                if folder not in active_roots
            ),
            *(
                folder
                for folder in partitions
                if _get_write_root(folder) in active_roots and folder not in referenced
            ),
        ]


Location = str | Warehouse
