"""Read named inputs from a directory with one `<name>.parquet` file or subdirectory per input.

The directory may also be a warehouse root. Inputs that have not been landed there fall back to the warehouse
tables, so every report can run against the live tables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallbook.schemas import TableSpec, to_ddl
from stallbook.sources.files import Folder
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse


class MissingInputError(FileNotFoundError):
    """An input exists neither as landed Parquet nor as a table in the given directory."""


@dataclass(frozen=True)
class Inputs:
    """Read-only access to the feeds and warehouse tables in a directory."""

    spark: SparkSession
    folder: str

    def landed_path(self, spec: TableSpec) -> str | None:
        """Return the input's plain Parquet path, or None if it has not been landed."""
        name = f"{spec.name}.parquet"
        return (
            f"{self.folder}/{name}"
            if Folder(self.spark, self.folder).exists(name)
            else None
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an input with its declared schema."""
        if path := self.landed_path(spec):
            return (
                self.spark.read.schema(to_ddl(spec.columns))
                .parquet(path)
                .selectExpr(*spec.columns)
            )
        return self._stored(spec).read().select(*spec.columns)

    def read_as_found(self, spec: TableSpec) -> DataFrame:
        """Read an input with the schema inferred from its files, for schema validation."""
        if path := self.landed_path(spec):
            return self.spark.read.parquet(path)
        return self._stored(spec).read_as_found()

    def _stored(self, spec: TableSpec) -> Table:
        table = Warehouse(self.spark, self.folder).table(spec)
        if not table.exists:
            raise MissingInputError(
                f"{self.folder} holds neither {spec.name}.parquet nor a table {spec.name}"
            )
        return table
