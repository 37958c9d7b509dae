"""Quality rules as a table of thresholds, compiled into one projection of built-in functions.

The rules follow those of Rae et al. (2021, appendix A). Nothing is shuffled, and no Python runs on the executors.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.expressions import (
    WORD,
    let,
    phrase,
    window_at,
    map_sliding_windows,
    with_fields,
    extract_words,
)

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by
    de la le et les des en un du une que est pour qui dans
    der die und den von zu das mit sich auf für ist nicht ein
    el y los las se del por con no una su para
    """.split())
SYMBOL = r"[#*$%&|<>]"
REPEAT_WORDS = 3

COUNTS = {
    "n_words": "words, which stand between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters that match `SYMBOL`",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words in runs of `REPEAT_WORDS` that occur twice or more, the first time included",
    "n_stop_words": "words that are stop words, whatever their case",
    "n_letter_words": "words with a letter",
    "n_capitals": "upper-case letters",
    "n_lines": "lines, which end at a line feed and hold a word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one of the `COUNTS`, or on its ratio to another. A ratio of 0 to 0 breaks no bound."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self) -> None:
        if unknown := {self.count, self.per or self.count} - COUNTS.keys():
            raise ValueError(
                f"rule {self.name} uses {sorted(unknown)}; the counts are {list(COUNTS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Whether a struct of the counts is out of bounds. Nothing is divided, so the boundary is exact."""

        def excess(bound: float) -> Column:
            exact = Fraction(str(bound))
            return (
                counts[self.count] * exact.denominator
                - (counts[self.per] if self.per else 1) * exact.numerator
            )

        too_low = F.lit(False) if self.at_least is None else excess(self.at_least) < 0
        return too_low if self.at_most is None else too_low | (excess(self.at_most) > 0)


# What no training text should break, whatever its language or kind.
BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("many_symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("few_letter_words", "n_letter_words", per="n_words", at_least=0.8),
    QualityRule("many_capitals", "n_capitals", per="word_chars", at_most=0.4),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("many_bullets", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("many_ellipses", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNTS` of each `text`, the names of its `broken_rules`, and `kept` where there are none.

    Every row comes back with all its columns and is judged by itself; columns of the added names are replaced. A null
    text counts as empty, so that all its counts are 0. It works on streams too.

    Args:
        stop_words: in lower case. Name those of your languages, or leave the rule on them out.
    """

    def judged(counts: Column) -> Column:
        names = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return let(
            F.array_compact(names),
            lambda broken: counts.withField("broken_rules", broken).withField(
                "kept", F.size(broken) == 0
            ),
        )

    text = F.coalesce("text", F.lit(""))
    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = let(
        extract_words(text),
        lambda words: let(
            filled_lines,
            lambda lines: _compute_text_counts(text, words, lines, stop_words),
        ),
    )
    return with_fields(docs, let(counts, judged), [*COUNTS, "broken_rules", "kept"])


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def n_matching(values: Column, pattern: str) -> Column:
        return F.size(F.filter(values, lambda value: value.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
        ),
        "n_letter_words": n_matching(words, r"\p{L}"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_bullet_lines": n_matching(lines, r"^\s*[-*•‣◦▪]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
    }
    return F.struct(*(counts[name].cast("bigint").alias(name) for name in COUNTS))


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal runs side by side, so the work grows with n log n even for a text that only repeats.

    Numbers sort much faster than text. So all runs are sorted as numbers, a hash above and the start below, and only
    those whose hashes meet are sorted again by their words.
    """
    start_bits = (1 << 31) - 1
    hashed = F.transform(
        map_sliding_windows(words, REPEAT_WORDS, F.xxhash64),
        lambda run, start: run.bitwiseAND(~start_bits).bitwiseOR(start),
    )

    def spelled_out(packed: Column) -> Column:
        start = packed.bitwiseAND(start_bits).cast("int")
        return F.struct(
            phrase(*window_at(words, start, REPEAT_WORDS)).alias("words"),
            start.alias("start"),
        )

    suspects = F.transform(
        _find_duplicates_by_key(hashed, lambda packed: packed.bitwiseAND(~start_bits)),
        spelled_out,
    )
    starts = _find_duplicates_by_key(suspects, lambda run: run["words"])["start"]
    covered = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + REPEAT_WORDS - 1))
    )
    return F.size(F.array_distinct(covered))


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values whose key another one has too. They must sort by that key first."""

    def twinned(ordered: Column) -> Column:
        def has_twin(value: Column, at: Column) -> Column:
            return (key(value) == key(F.get(ordered, at - 1))) | (
                key(value) == key(F.get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(values), twinned)
