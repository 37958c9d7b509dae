"""Build shuffled training shards from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input directory. All stages but the last return exactly
the document columns. See each stage's operator for how nulls, duplicates and empty inputs are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.decontamination import find_contamination
from stallbook.llm.near_duplicates import drop_near_duplicates
from stallbook.llm.plans import training_mix
from stallbook.llm.quality_rules import apply_quality_rules
from stallbook.llm.substrings import remove_repeated_spans
from stallbook.llm.tables import BENCHMARK, DOCUMENTS
from stallbook.plans.common import read
from stallbook.session import materialize_as_parquet


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are rejected as too short."""
    return apply_quality_rules(docs).filter("kept").select(*DOCUMENTS.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest `doc_id` per near-duplicate cluster. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENTS.columns))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that occur in earlier documents and update `n_chars`. Drop documents that lose all their words."""
    deduped = remove_repeated_spans(docs.select(*DOCUMENTS.columns))
    is_modified = F.col("n_removed") > 0
    remaining = deduped.filter(~is_modified | (F.col("n_removed") < F.col("n_words")))
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return remaining.withColumn("n_chars", n_chars).select(*DOCUMENTS.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Null and empty texts are kept."""
    flagged = find_contamination(docs, read(spark, sf_dir, BENCHMARK))
    return flagged.filter(~F.col("contaminated")).select(*DOCUMENTS.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build training shards of document chunks, keyed by `shard` and `position`. Texts with no words are skipped."""
    return training_mix(docs).shards(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_spans),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared scratch directory."""
    docs = read(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
