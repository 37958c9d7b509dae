"""Shared plan helpers for reading inputs and creating scratch warehouses."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs.setup import import_tables
from stallbook.schemas import TableSpec
from stallbook.session import new_scratch_path, tune_session
from stallbook.sources.inputs import Inputs
from stallbook.sources.warehouse import Warehouse


def read(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table with its declared schema."""
    return Inputs(tune_session(spark), data_dir).read(spec)


def read_texts(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table of JSON strings with at least one partition per core.

    JSON compresses so well that even a few input splits can contain enough data to keep every core busy.
    """
    df = read(spark, data_dir, spec)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: TableSpec
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, initializing `seed_tables` from inputs of the same name."""
    warehouse = Warehouse(tune_session(spark), new_scratch_path(spark))
    import_tables(warehouse, Inputs(spark, data_dir), seed_tables, in_place=True)
    return warehouse
