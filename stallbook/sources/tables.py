"""Parquet tables with atomic commits.

Each write goes to a new directory, `<table>/run=<id>/dt=<day>/`. The manifest that maps each date partition to
its runs is only updated once the write has finished. As a result, a failed write leaves the table unchanged, a
job can read the partitions it is overwriting, and no job ever has to delete a file.
"""

import logging
from collections.abc import Collection, Container, Mapping
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from stallbook.days import is_in_days
from stallbook.operators.merge import union_by_name
from stallbook.schemas import TableSpec, to_ddl
from stallbook.sources.files import (
    Folder,
    StateFile,
    format_partition_date,
    new_run_id,
    parse_partition_date,
)

log = logging.getLogger(__name__)

# None is the partition for rows with a null date, and for all rows of a table not partitioned by date.
Days = Container[date | None]
RunsByDay = dict[date | None, list[str]]


class Table:
    """A table snapshot taken at construction, plus any changes committed through this instance."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._state = StateFile(self._folder, "_current")

    @property
    def exists(self) -> bool:
        """Whether the table has been created, even if it is empty."""
        return self.revision > 0

    @property
    def revision(self) -> int:
        """The number of commits made to the table."""
        return self._state.revision

    def days(self) -> list[date]:
        """Return the written partition dates, including those that a write targeted but left empty."""
        return sorted(day for day in self._runs() if day)

    def versions(self) -> dict[date | None, str]:
        """Return a version token for each partition with files, stable until that partition is next written."""
        return {
            day: f"{format_partition_date(day)} {runs[-1]}"
            for day, runs in self._runs().items()
            if runs
        }

    def scattered(
        self, days: Days | None = None, min_runs: int = 2
    ) -> set[date | None]:
        """Return the partitions in `days` that appends have fragmented across at least `min_runs` runs."""
        return {day for day, runs in self._runs(days).items() if len(runs) >= min_runs}

    def folders(self, days: Days | None = None) -> list[str]:
        """Return the active data directories for `days` (default: all), excluding adopted external data."""
        managed = (
            (run_id, day)
            for day, runs in self._runs(days).items()
            for run_id in runs
            if run_id not in self._adopted
        )
        return [
            f"{self._folder.path}/{self._folder_name(run_id, format_partition_date(day))}"
            for run_id, day in managed
        ]

    def unused_folders(self) -> list[str]:
        """Return the unreferenced directories from superseded, failed or in-progress writes."""
        all_paths = {
            f"{self._folder.path}/{name}"
            for name in self._folder.find(self._folder_name("*", "*"))
        }
        return sorted(all_paths - set(self.folders()))

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the partitions in `days` (default: all). Later writes do not affect the returned DataFrame."""
        columns = self.spec.stored_columns
        dfs = self._parts(self.spark.read.schema(to_ddl(columns)), days)
        return (
            union_by_name(df.selectExpr(*columns) for df in dfs)
            if dfs
            else create_empty_df(self.spark, columns)
        )

    def read_as_found(self, days: Days | None = None) -> DataFrame:
        """Like `read`, but infer the schema from the files, for schema validation."""
        if not (dfs := self._parts(self.spark.read, days)):
            return self.read(days)
        common_columns = set.intersection(*(set(df.columns) for df in dfs))
        return union_by_name(df.select(*sorted(common_columns)) for df in dfs)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._publish({})

    def adopt(self, path: str) -> None:
        """Register external Parquet data as the entire table without copying it. The data must not change afterwards.

        The source is only ever read: a partition moves into the table's directory when it is first rewritten.
        """
        run_id, days = new_run_id(), [None]
        if day_column := self.spec.day_column:
            source_df = self.spark.read.schema(to_ddl(self.spec.columns)).parquet(path)
            days = [row[0] for row in source_df.select(day_column).distinct().collect()]
        self._publish(
            {day: [run_id] for day in days},
            adopted={run_id: Folder(self.spark, path).path},
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        self.amend(self._arranged(df), replaced=())

    def amend(self, df: DataFrame, replaced: Days) -> None:
        """Write `df` in a single commit, overwriting the `replaced` partitions and appending to the others.

        `df` is not repartitioned, so each of its Spark partitions should contain only a few dates.
        """
        retained = {
            day: [] if day in replaced else runs for day, runs in self._runs().items()
        }
        self._publish(
            retained
            | {
                day: retained.get(day, []) + runs
                for day, runs in self._write(df).items()
            }
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._publish(self._write(self._arranged(df)))

    def replace_days(self, df: DataFrame, days: Days) -> None:
        """Overwrite only the partitions in `days` with `df`. Those with no rows in `df` become empty."""
        written = self._write(self._arranged(df))
        if unexpected_days := [day for day in written if day not in days]:
            raise ValueError(
                f"{self.spec.name}: rows of {unexpected_days[0]} lie outside the days being replaced"
            )
        retained = {day: runs for day, runs in self._runs().items() if day not in days}
        truncated = {day: [] for day in days} if isinstance(days, Collection) else {}
        self._publish(retained | truncated | written)

    def compact(self) -> None:
        """Rewrite partitions that appends have fragmented across multiple runs, without changing any rows."""
        if fragmented_days := self.scattered():
            self.replace_days(self.read(fragmented_days), fragmented_days)

    @property
    def _adopted(self) -> dict[str, str]:
        """The external data paths registered by `adopt`, keyed by run ID."""
        return self._state.content.get("adopted", {})

    def _runs(self, days: Days | None = None) -> RunsByDay:
        runs_by_day = {
            parse_partition_date(name): runs
            for name, runs in self._state.content.get("runs", {}).items()
        }
        return {
            day: runs
            for day, runs in runs_by_day.items()
            if days is None or day in days
        }

    def _folder_name(self, run_id: str, day: str) -> str:
        return (
            f"run={run_id}/{self.spec.day_column}={day}"
            if self.spec.day_column
            else f"run={run_id}"
        )

    def _parts(self, reader: DataFrameReader, days: Days | None) -> list[DataFrame]:
        """Return DataFrames for the active partitions in both the adopted data and the table's own directories."""
        dfs, day_column = [], self.spec.day_column
        for run_id, path in self._adopted.items():
            if active_days := {
                day for day, runs in self._runs(days).items() if run_id in runs
            }:
                dfs.append(
                    reader.parquet(path).filter(
                        is_in_days(day_column, active_days)
                        if day_column
                        else F.lit(True)
                    )
                )
        if managed_paths := self.folders(days):
            dfs.append(
                reader.load(managed_paths, "parquet", basePath=self._folder.path).drop(
                    "run"
                )
            )
        return dfs

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by date so that a small partition becomes one file and a large one is split across tasks."""
        return (
            df.hint("rebalance", self.spec.day_column) if self.spec.day_column else df
        )

    def _write(self, df: DataFrame) -> RunsByDay:
        spec, run_id = self.spec, new_run_id()
        df = spec.conform(df)
        path = f"{self._folder.path}/run={run_id}"
        log.info("%s: writing run %s", spec.name, run_id)
        if not spec.day_column:
            df.write.partitionBy(*spec.subfolders).parquet(path)
            return {None: [run_id]}
        df.write.partitionBy(spec.day_column).parquet(path)
        return {
            parse_partition_date(name): [run_id]
            for name in self._folder.find(self._folder_name(run_id, "*"))
        }

    def _publish(
        self, runs_by_day: RunsByDay, adopted: dict[str, str] | None = None
    ) -> None:
        self._state.save(
            {
                "schema": to_ddl(self.spec.stored_columns),
                "key": self.spec.key,
                "adopted": adopted or self._adopted,
                "runs": {
                    format_partition_date(day): runs
                    for day, runs in runs_by_day.items()
                },
            }
        )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    select_list = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {select_list} WHERE false")
