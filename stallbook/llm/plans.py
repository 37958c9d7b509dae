"""Reports that run the corpus operators on an input directory and return one row per document or page.

Reports that can be expressed in SQL are followed by the equivalent DuckDB query.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.cotraining import cotrain, extract_document_features, score_quality
from stallbook.llm.decontamination import find_contamination
from stallbook.llm.expressions import extract_words
from stallbook.llm.html.extraction import extract_articles
from stallbook.llm.language import fit_language_model, identify_languages
from stallbook.llm.licenses import scan_licenses
from stallbook.llm.mixing import Mix, Source, Weights, plan_mix
from stallbook.llm.near_duplicates import near_duplicate_groups
from stallbook.llm.quality_rules import BASE_RULES, apply_quality_rules
from stallbook.llm.substrings import remove_repeated_spans
from stallbook.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from stallbook.plans.common import read
from stallbook.session import rebalance_for_write


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are removed as repeats of earlier documents, with a digest of the remaining words."""
    deduplicated = remove_repeated_spans(
        read(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    )
    digest = F.sha2(F.concat_ws(" ", extract_words(F.col("text"))), 256)
    return rebalance_for_write(
        deduplicated.select(
            "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
        )
    )


REPEATED_SPAN_REPORT_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row_id, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM docs
), windows AS (
    SELECT *, CASE WHEN place + 12 <= n_words THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, coalesce(phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase), false) AS is_late
    FROM windows
), covered AS (
    SELECT *, bool_or(is_late) OVER (PARTITION BY row_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged
), totals AS (
    SELECT row_id, count(*) FILTER (is_removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed) AS kept
    FROM covered GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM docs LEFT JOIN totals USING (row_id)
"""


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group at an 85% similarity threshold, and whether it is kept."""
    return near_duplicate_groups(read(spark, data_dir, DOCUMENTS), threshold=0.85)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licence, if any, and a comma-separated list of all licences it mentions."""
    scanned = scan_licenses(read(spark, data_dir, DOCUMENTS))
    return scanned.select(
        "doc_id",
        "license",
        "license_kind",
        "dice",
        F.concat_ws(",", "licenses").alias("licenses"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from model training."""
    docs = read(spark, data_dir, DOCUMENTS)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("cosine").alias("score"),
        F.col("language").alias("lang_if_close"),
    )
    return rebalance_for_write(predictions)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_articles(read(spark, data_dir, PAGES))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document match benchmark text, with a digest of the matched item IDs."""
    contamination = find_contamination(
        read(spark, data_dir, DOCUMENTS), read(spark, data_dir, BENCHMARK)
    )
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


_TOKENS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_REPORT_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_id, doc_id, {_TOKENS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TOKENS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, array_to_string(words[place:place + n - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS place FROM items WHERE n > 0)
), phrases AS (
    SELECT row_id, place, n, array_to_string(words[place:place + n - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS place FROM docs, (SELECT DISTINCT n FROM windows))
), hits AS (
    SELECT row_id, item_id, unnest(range(place, place + n)) AS word FROM phrases JOIN windows USING (n, phrase)
), totals AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM hits GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (row_id)
"""


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality, using a model co-trained from labelled documents."""
    features = extract_document_features(read(spark, data_dir, DOCUMENTS))
    return score_quality(features, cotrain(features, read(spark, data_dir, LABELS)))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, whether it fails a base rule, whether it is kept, and its failed rules."""
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return apply_quality_rules(read(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.concat_ws(",", "broken_rules").alias("broken_rules"),
    )


def training_mix(docs: DataFrame) -> Mix:
    """Plan a mix 1.5 times the corpus size, capped at two epochs, with source weights cycling through 3, 1 and 2."""

    def assign_cyclic_weights(sources: Sequence[Source]) -> Weights:
        return dict(zip(sources, cycle([3, 1, 2])))

    return plan_mix(docs, assign_cyclic_weights, total_share=1.5, max_epochs=2)


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document, with its source's size and target."""
    return training_mix(read(spark, data_dir, DOCUMENTS)).usage()
