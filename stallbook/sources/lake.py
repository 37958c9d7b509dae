"""The bronze layer: raw orders in plain `bronze/orders/dt=<batch date>/` partition directories.

A partition can contain three kinds of files:

* `lines-*.json`: the typed feed as JSON Lines, which is splittable across tasks. Written by the ingest job.
* any other `*.json`: one envelope per file, written from the feed or by an external producer.
* `*.parquet`: bundles of the raw text of many envelope files, because small files are slow to read.

A write overwrites the whole partition. The previous contents are archived under `bronze/superseded/`.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from stallbook.days import DateRange
from stallbook.operators.envelopes import (
    ENVELOPE_BYTES,
    FILE_COLUMNS,
    ORDERS_PER_ENVELOPE,
    pack_envelopes,
)
from stallbook.operators.merge import union_by_name
from stallbook.operators.payloads import KEEP_NULLS_OPTIONS
from stallbook.schemas import ORDER_FEED, ORDER_FIELDS, to_ddl
from stallbook.sources.files import Folder, new_run_id, parse_partition_date
from stallbook.sources.tables import create_empty_df

LINES_PREFIX = "lines"
LINE_FILES = f"{LINES_PREFIX}-*.json"
JSON_FILES = "*.json"
BUNDLE_FILES = "*.parquet"

LINE_FIELDS = {"feed_seq": "bigint", **ORDER_FIELDS}
# Read schemas: `dt` is the partition column, taken from the directory name.
TEXT_SCHEMA = "body string, dt date"
BUNDLE_SCHEMA = "object_id bigint, body string, dt date"

# Spark's output file names contain the task number and a per-task file counter, capped at one million.
SPARK_FILE_NAME = r"\A\w+-(\d+)-[0-9a-f-]+\.c(\d+)\.json\z"
FILES_PER_TASK = 1_000_000


class MissingDayError(FileNotFoundError):
    """A requested date partition has not been landed."""


class Lake:
    """Reads and writes bronze partitions. The partition date is `batch_dt` in all input and output DataFrames."""

    def __init__(self, spark: SparkSession, bronze_path: str) -> None:
        self.spark = spark
        self.path = f"{bronze_path}/orders"
        self._bronze = Folder(spark, bronze_path)

    def landed_days(self, date_range: DateRange) -> list[date]:
        """Return the partition dates in `date_range`. Raise if a closed range has missing partitions."""
        landed = {
            parse_partition_date(name)
            for name in self._bronze.find("orders/dt=????-??-??")
        }
        if date_range.is_closed and (missing := set(date_range.days()) - landed):
            raise MissingDayError(
                f"nothing has been landed in {self.path}/dt={min(missing)}"
            )
        return sorted(day for day in landed if day in date_range)

    def write_batches(self, feed_df: DataFrame, days: Collection[date]) -> None:
        """Write deliveries as JSON Lines, keeping `feed_seq` to preserve arrival order."""
        lines_df = feed_df.select("batch_dt", *LINE_FIELDS).hint(
            "rebalance", "batch_dt"
        )
        writer = lines_df.write.format("json").options(**KEEP_NULLS_OPTIONS)
        self._replace_days(
            writer.option("mapreduce.output.basename", LINES_PREFIX), days
        )

    def write_envelopes(
        self,
        feed_df: DataFrame,
        days: Collection[date],
        orders_per_envelope: int = ORDERS_PER_ENVELOPE,
        envelope_bytes: int = ENVELOPE_BYTES,
    ) -> None:
        """Write deliveries as one envelope per file. Files are numbered in arrival order."""
        writer = pack_envelopes(
            feed_df, orders_per_envelope, envelope_bytes
        ).write.format("json")
        self._replace_days(
            writer.options(**KEEP_NULLS_OPTIONS, maxRecordsPerFile=1), days
        )

    def write_bundles(self, files_df: DataFrame, days: Collection[date]) -> None:
        """Write file contents (`object_id`, `batch_dt`, `body`) to Parquet unchanged, including malformed ones."""
        self._replace_days(
            files_df.hint("rebalance", "batch_dt").write.format("parquet"), days
        )

    def has_batches(self, days: Collection[date]) -> bool:
        """Return whether any partition in `days` contains JSON Lines files."""
        return self._count(days, LINE_FILES) > 0

    def read_batches(self, days: Collection[date]) -> DataFrame:
        """Read the deliveries written by `write_batches`, using the feed schema."""
        if not self.has_batches(days):
            return create_empty_df(self.spark, ORDER_FEED.columns)
        # Read as text: the JSON reader would overwrite each order's own `dt` with the partition value.
        lines_df = self._read(days, LINE_FILES, "text", TEXT_SCHEMA)
        orders_df = lines_df.select(
            F.col("dt").alias("batch_dt"),
            F.inline(F.array(F.from_json("body", to_ddl(LINE_FIELDS)))),
        )
        return orders_df.select(*ORDER_FEED.columns)

    def read_files(self, days: Collection[date]) -> DataFrame:
        """Read the standalone and bundled envelope files for `days` as rows of `FILE_COLUMNS`."""
        dfs = [create_empty_df(self.spark, FILE_COLUMNS)]
        if self._count(days, BUNDLE_FILES):
            dfs.append(
                bundles_to_envelope_files(
                    self._read(days, BUNDLE_FILES, "parquet", BUNDLE_SCHEMA)
                )
            )
        if self._count(days, JSON_FILES) > self._count(days, LINE_FILES):
            dfs.append(
                texts_to_envelope_files(
                    self._read(days, JSON_FILES, "text", TEXT_SCHEMA, wholetext=True)
                )
            )
        return union_by_name(dfs)

    def _count(self, days: Collection[date], pattern: str) -> int:
        return (
            self._bronze.count(f"orders/dt={{{','.join(map(str, days))}}}/{pattern}")
            if days
            else 0
        )

    def _read(
        self,
        days: Collection[date],
        pattern: str,
        file_format: str,
        schema: str,
        **options: bool,
    ) -> DataFrame:
        paths = [f"{self.path}/dt={day}" for day in days]
        return self.spark.read.load(
            paths,
            file_format,
            schema,
            basePath=self.path,
            pathGlobFilter=pattern,
            **options,
        )

    def _replace_days(self, writer: DataFrameWriter, days: Collection[date]) -> None:
        """Stage the write, then swap in whole partitions. A crash can leave one missing, but never mixed or partial."""
        run_id = new_run_id()
        writer.partitionBy("batch_dt").save(f"{self._bronze.path}/staging/{run_id}")
        for day in days:
            staging_path = f"staging/{run_id}/batch_dt={day}"
            target_path = f"orders/dt={day}"
            self._bronze.make_folder(staging_path)
            if self._bronze.exists(target_path):
                self._bronze.rename(target_path, f"superseded/{run_id}/dt={day}")
            self._bronze.rename(staging_path, target_path)


def bundles_to_envelope_files(bundles_df: DataFrame) -> DataFrame:
    """Convert `BUNDLE_SCHEMA` rows to envelope file rows, which have an `object_id` but an empty `file_name`."""
    return bundles_df.select(
        F.col("dt").alias("batch_dt"), "object_id", F.lit("").alias("file_name"), "body"
    )


def texts_to_envelope_files(text_df: DataFrame) -> DataFrame:
    """Convert whole-file `TEXT_SCHEMA` rows to envelope file rows. Files not written by Spark get `object_id` 0."""
    name = F.col("_metadata.file_name")
    task_id, file_index = (
        F.regexp_extract(name, SPARK_FILE_NAME, group).try_cast("bigint")
        for group in (1, 2)
    )
    object_id = F.zeroifnull(
        F.try_add(F.try_multiply(task_id, F.lit(FILES_PER_TASK)), file_index)
    )
    envelopes_df = text_df.filter(~name.startswith(f"{LINES_PREFIX}-"))
    return envelopes_df.select(
        F.col("dt").alias("batch_dt"),
        object_id.alias("object_id"),
        name.alias("file_name"),
        "body",
    )
