"""The warehouse root directory, which holds the lake, the tables and job state."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallbook.schemas import TableSpec
from stallbook.sources.files import Folder, StateFile
from stallbook.sources.lake import Lake
from stallbook.sources.tables import Days, Table


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to a warehouse at any path that Spark can write to."""

    spark: SparkSession
    root: str

    @property
    def lake(self) -> Lake:
        """The bronze layer of raw orders."""
        return Lake(self.spark, f"{self.root}/bronze")

    def table(self, spec: TableSpec) -> Table:
        """Open the latest snapshot of a table."""
        return Table(self.spark, f"{self.root}/tables/{spec.name}", spec)

    def read(self, spec: TableSpec, days: Days | None = None) -> DataFrame:
        """Read a table's current rows without its metadata columns, optionally limited to `days`."""
        return self.table(spec).read(days).selectExpr(*spec.columns)

    def progress_folder(self, job_name: str) -> str:
        """Return the directory for a job's state or a stream's checkpoint."""
        return f"{self.root}/progress/{job_name}"

    def notes(self, job_name: str) -> StateFile:
        """Open the state that a job persists between runs."""
        return StateFile(Folder(self.spark, self.progress_folder(job_name)), "notes")
