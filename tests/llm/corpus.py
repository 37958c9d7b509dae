"""Builders for small test corpora. All text, addresses and data corruption are synthetic."""

import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tests.building import ARROW_TYPES, make_df

# Covers null, empty, whitespace-only and single-word text, non-ASCII whitespace, and 2- to 4-byte UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "no break here \x00 \x1f",
    "ÉTÉ Straße 語 🙂",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate lines of mostly unique pseudo-words mixed with stop words, so the text passes quality checks."""

    def generate_word(position: int) -> str:
        if position % 4 == 1:
            return rng.choice(["the", "of", "and", "with"])
        return "".join(rng.choice("bdklmnprst") + rng.choice("aeiou") for _ in range(3))

    return "".join(
        generate_word(i) + (" " if (i + 1) % 17 else "\n") for i in range(n_words)
    ).strip()


def documents(spark: SparkSession, rows: Iterable[Mapping | Sequence]) -> DataFrame:
    return make_df(spark, DOCUMENTS, rows)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, and one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.`name")})


def write_corpus(input_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus input table as Parquet and return the directory. Omitted tables are empty."""
    for spec in (DOCUMENTS, PAGES, BENCHMARK, LABELS):
        schema = pa.schema(
            {name: ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
        )
        rows = [dict(zip(spec.columns, row)) for row in tables.get(spec.name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), input_dir / f"{spec.name}.parquet"
        )
    return str(input_dir)


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=df).first()[0]
