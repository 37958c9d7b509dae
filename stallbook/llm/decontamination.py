"""Finding benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken 2003).

Of every w consecutive hashes of k words, the smallest is a fingerprint. Two texts that share w + k - 1 words share
such a run of hashes, and so its fingerprint: no shared span of that length is missed. The fingerprints of documents
and benchmark are joined, and each hit is extended to the whole windows around it, which are compared word for word.

Everything here is built-in functions. Only fingerprints and the windows around hits leave their document's row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.expressions import (
    between,
    count_words,
    document_key,
    indexes,
    let,
    lower_ascii,
    pack_other_columns,
    phrase,
    window_at,
    map_sliding_windows,
    extract_words,
)
from stallbook.operators.skew import skew_join
from stallbook.session import materialize_as_parquet

# ASCII letters and digits, and everything beyond ASCII.
TOKEN = between(
    character for character in map(chr, range(128)) if not character.isalnum()
)
WINDOW_WORDS = 10
GRAM_WORDS = 5

_RESULT_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints of `gram_words` words that catch every shared span of `guarantee` words."""

    gram_words: int
    guarantee: int

    @property
    def width(self) -> int:
        """The number of consecutive hashes of which the smallest is kept."""
        return self.guarantee - self.gram_words + 1

    def first_fingerprint(self, words: Column) -> Column:
        """The fingerprint of the first `guarantee` words."""
        return _least(
            *(
                F.xxhash64(*window_at(words, F.lit(at), self.gram_words))
                for at in range(self.width)
            )
        )

    def fingerprints(self, words: Column) -> Column:
        """Each `fingerprint` of a text, with the first and the last word at which a span that has it can start."""

        def selected(hashes: Column, minima: Column) -> Column:
            def is_new(at: Column) -> Column:
                # A minimum is kept when it first appears, and again when an equal one has just slid out.
                return F.when(
                    at > 0,
                    (minima[at] != minima[at - 1]) | (minima[at] == hashes[at - 1]),
                ).otherwise(True)

            def described(at: Column) -> Column:
                return F.struct(
                    minima[at].alias("fingerprint"),
                    at.alias("first"),
                    (at + self.width - 1).alias("last"),
                )

            return F.transform(F.filter(indexes(F.size(minima)), is_new), described)

        return let(
            map_sliding_windows(words, self.gram_words, F.xxhash64),
            lambda hashes: let(
                map_sliding_windows(hashes, self.width, _least),
                lambda minima: selected(hashes, minima),
            ),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Mark the words of each document that lie in any `window_words` consecutive words of a benchmark item.

    An item with fewer words, but at least one, is a single window. Words are matches of `TOKEN`, and A to Z count as
    a to z.

    Every row comes back with all its columns and is judged by its own text, also where ids are null or repeated.
    `n_words`, `n_hit`, `hit_spans` (word indexes from 0, the end excluded), `item_ids` (sorted, distinct) and
    `contaminated` are added or replaced. Null texts have no words. An item without an id marks words but is not
    listed, and an empty benchmark marks nothing.

    Args:
        benchmark: `item_id` and `text`.
        gram_words: shorter grams give fewer fingerprints and more false hits. It has no effect on the result.
    """
    windows = materialize_as_parquet(_build_benchmark_windows(benchmark, window_words))
    lengths = sorted(
        length for (length,) in windows.select("length").distinct().collect()
    ) or [window_words]
    schemes = _build_winnowing_schemes(lengths, gram_words)

    texts = docs.select(document_key().alias("key"), F.col("text").alias("text"))
    starts = materialize_as_parquet(_find_candidate_starts(texts, windows, schemes))
    # What has been found grows with the corpus, so it is never broadcast, and the texts are not worth sorting.
    found = _verify_candidates(
        texts.join(starts.hint("shuffle_hash"), "key"), windows, lengths
    )

    packed = docs.select(
        document_key().alias("key"),
        pack_other_columns(docs, _RESULT_COLUMNS).alias("others"),
        count_words(F.col("text"), TOKEN).alias("n_words"),
    )
    return packed.join(found.hint("shuffle_hash"), "key", "left").select(
        "others.*",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("hit_spans", F.array()).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def _tokens() -> Column:
    return extract_words(lower_ascii(F.col("text")), TOKEN)


def _least(*values: Column) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct `window` of each item, as text, with its `length` in words."""

    def windows(words: Column) -> Column:
        is_short = F.size(words).between(1, window_words - 1)
        return F.when(is_short, F.array(phrase(words))).otherwise(
            map_sliding_windows(words, window_words, phrase)
        )

    listed = benchmark.select(
        F.col("item_id").alias("item_id"),
        F.explode(let(_tokens(), windows)).alias("window"),
    )
    return listed.distinct().withColumn("length", F.size(F.split("window", " ")))


def _build_winnowing_schemes(
    lengths: Sequence[int], gram_words: int
) -> list[Winnowing]:
    """Longest guarantee first: one scheme for all windows that hold a gram, and one for each shorter length."""
    long = [Winnowing(gram_words, length) for length in lengths if length >= gram_words]
    return long[:1] + [
        Winnowing(length, length) for length in reversed(lengths) if length < gram_words
    ]


def _find_candidate_starts(
    texts: DataFrame, windows: DataFrame, schemes: Sequence[Winnowing]
) -> DataFrame:
    """For each document that shares a fingerprint with the benchmark, the words at which a window may start."""

    def anchor(words: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.size(words) >= each.guarantee, each.first_fingerprint(words))
                for each in schemes
            )
        )

    def fingerprints(words: Column) -> Column:
        return F.concat(*(each.fingerprints(words) for each in schemes))

    anchors = materialize_as_parquet(
        windows.select(
            let(F.split("window", " "), anchor).alias("fingerprint")
        ).distinct()
    )
    hits = skew_join(
        texts.select("key", F.inline(let(_tokens(), fingerprints))),
        anchors,
        ["fingerprint"],
    )
    starts = hits.select("key", F.explode(F.sequence("first", "last")).alias("start"))
    return starts.groupBy("key").agg(F.collect_set("start").alias("starts"))


def _verify_candidates(
    suspects: DataFrame, windows: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """`n_hit`, `hit_spans` and `item_ids` of the documents in which a window really stands at one of the starts."""

    def of_length(words: Column, length: int) -> Column:
        fitting = F.filter("starts", lambda at: at + length <= F.size(words))
        return F.transform(
            fitting,
            lambda at: F.struct(
                at.alias("start"), phrase(*window_at(words, at, length)).alias("window")
            ),
        )

    around_hits = let(
        _tokens(),
        lambda words: F.concat(*(of_length(words, length) for length in lengths)),
    )
    candidates = suspects.select("key", F.inline(around_hits))
    distinct = materialize_as_parquet(
        candidates.groupBy("key", "window").agg(F.collect_set("start").alias("starts"))
    )

    words_hit = F.flatten(
        F.transform("starts", lambda at: F.sequence(at, at + F.col("length") - 1))
    )
    found = (
        skew_join(distinct, windows, ["window"])
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(words_hit)))).alias(
                "hit"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    following = F.transform("hit", lambda at: at + 1)
    spans = F.arrays_zip(
        F.array_except("hit", following).alias("start"),
        F.array_except(following, "hit").alias("end"),
    )
    return materialize_as_parquet(
        found.select(
            "key",
            F.size("hit").cast("bigint").alias("n_hit"),
            spans.alias("hit_spans"),
            "item_ids",
        )
    )
