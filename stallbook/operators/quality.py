"""Data quality checks for any table: null keys, duplicate keys and missing columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.keys import any_null
from stallbook.schemas import TableSpec

KEYS_IN_MESSAGE = 5
KEY_ROW_COUNT = "_rows_with_key"


class QualityError(ValueError):
    """A table failed a quality check."""


@dataclass(frozen=True)
class QualityCheck:
    """Data quality checks for one table, run in this order: null keys, duplicate keys, missing columns.

    Attributes:
        table_name: the name used in reports and error messages.
        key: columns that must be non-null and unique in combination. The duplicate check treats nulls as equal.
        expected_columns: columns that must exist. Extra columns and data types are ignored.
    """

    table_name: str
    key: Sequence[str]
    expected_columns: Sequence[str] = ()
    check_nulls: bool = True
    check_duplicates: bool = True
    check_columns: bool = True

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError(
                f"the quality check of {self.table_name} needs at least one key column"
            )

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per enabled check with its violation count, using a single pass over the key columns."""
        counts: dict[str, Column] = {}
        if self.check_nulls:
            counts["null_key"] = F.coalesce(
                F.sum(F.when(any_null(self.key), F.col(KEY_ROW_COUNT))), F.lit(0)
            )
        if self.check_duplicates:
            counts["duplicate_key"] = F.count_if(F.col(KEY_ROW_COUNT) > 1)
        if self.check_columns:
            counts["missing_column"] = F.lit(len(self._missing_columns(df)))

        results = F.array(
            *(
                F.struct(F.lit(name), count.cast("bigint"))
                for name, count in counts.items()
            )
        )
        summary = self._keys(df).agg(
            results.cast("array<struct<check_name: string, violations: bigint>>").alias(
                "results"
            )
        )
        first_failed = F.get(
            F.filter("results", lambda result: result["violations"] > 0), 0
        )["check_name"]
        return summary.select(
            F.inline("results"), first_failed.alias("first_failed")
        ).select(
            F.lit(self.table_name).alias("table_name"),
            "check_name",
            "violations",
            (F.col("violations") == 0).alias("passed"),
            F.col("check_name")
            .eqNullSafe(F.col("first_failed"))
            .alias("first_failure"),
        )

    def enforce(self, df: DataFrame, stop_early: bool = True) -> None:
        """Raise `QualityError` for the first check that fails.

        Args:
            stop_early: fail fast on the first null key before any aggregation, at the cost of an extra scan. Otherwise
                a valid table is scanned once, and only an invalid one is rescanned to report the violation.
        """
        if stop_early or self._has_faulty_keys(df):
            self._enforce_keys(df)
        if self.check_columns and (missing := self._missing_columns(df)):
            raise QualityError(
                f"{self.table_name}: columns are missing: {', '.join(missing)}"
            )

    def _has_faulty_keys(self, df: DataFrame) -> bool:
        return (
            self._keys(df)
            .filter(any_null(self.key) | (F.col(KEY_ROW_COUNT) > 1))
            .count()
            > 0
        )

    def _enforce_keys(self, df: DataFrame) -> None:
        if self.check_nulls and (
            example := self._key_columns(df).filter(any_null(self.key)).first()
        ):
            raise QualityError(
                f"{self.table_name}: rows have a null in the key, such as {example.asDict()}"
            )
        duplicate_keys = (
            self._keys(df).filter(F.col(KEY_ROW_COUNT) > 1).select(*self.key)
        )
        if self.check_duplicates and (n_duplicates := duplicate_keys.count()):
            examples = [
                tuple(row)
                for row in duplicate_keys.orderBy(*self.key).take(KEYS_IN_MESSAGE)
            ]
            raise QualityError(
                f"{self.table_name}: {n_duplicates} keys are held by several rows, such as {examples}"
            )

    def _missing_columns(self, df: DataFrame) -> list[str]:
        return sorted({*self.key, *self.expected_columns} - set(df.columns))

    def _key_columns(self, df: DataFrame) -> DataFrame:
        """Select the key columns, filling any missing column with nulls."""
        missing_cols = {
            name: F.lit(None) for name in self.key if name not in df.columns
        }
        return df.withColumns(missing_cols).select(*self.key)

    def _keys(self, df: DataFrame) -> DataFrame:
        """Return keys with their row counts, aggregating only if the duplicate check is enabled."""
        keys = self._key_columns(df)
        if self.check_duplicates:
            return keys.groupBy(*self.key).agg(F.count("*").alias(KEY_ROW_COUNT))
        return keys.withColumn(KEY_ROW_COUNT, F.lit(1))


def check_from_spec(spec: TableSpec) -> QualityCheck:
    """Build a quality check from a table spec. If the spec has no key, only its columns are checked."""
    columns = tuple(spec.columns)
    has_key = bool(spec.key)
    return QualityCheck(
        spec.name,
        spec.key or columns,
        columns,
        check_nulls=has_key,
        check_duplicates=has_key,
    )


def column_profile(
    df: DataFrame, spec: TableSpec, skip_distinct: Sequence[str] = ()
) -> DataFrame:
    """Return row, null and exact distinct counts per declared column. `skip_distinct` columns get no distinct count."""
    profiles = [
        F.struct(
            F.lit(spec.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(name in spec.key).alias("is_key"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(name).isNull()).alias("n_null"),
            (
                F.lit(None).cast("bigint")
                if name in skip_distinct
                else F.count_distinct(name)
            ).alias("n_distinct"),
        )
        for name in spec.columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
