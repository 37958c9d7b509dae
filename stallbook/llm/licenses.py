"""Licence detection: match normalised passages against templates by the Dice coefficient of their word bigrams.

Dice(A, T) = 2 |A ∩ T| / (|A| + |T|). The overlap cannot be larger than either set, which allows two pruning steps.
First, a template is a candidate only if the document contains enough of its bigrams for a passage to reach the
threshold; most documents have no candidates and exit early. Second, a passage is compared only with candidates of a
similar size.

Passages are the full text, its paragraphs, lines and sentences, and windows. A window is the span that a candidate
template covers when it is aligned with the text on a shared bigram.

The scan is a single projection of built-in functions, with the templates embedded as a literal.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.expressions import (
    indexes,
    let,
    map_sliding_windows,
    with_fields,
    extract_words,
)
from stallbook.llm.license_templates import TEMPLATES, LicenseTemplate

MIN_DICE = 0.8

# Alphanumeric tokens; a version number such as 2.0 is a single token.
_WORD_PATTERN = r"[\p{L}\p{N}]+(?:\.\d+)?"
# The year and holder vary between notices. Cap the holder's length to avoid stripping licence text on the same line.
_COPYRIGHT_PATTERN = (
    r"copyright (?:\(c\) |© )?\d{4}[^\n.]{0,120}?(?=all rights|[a-z]+ under |[\n.]|$)"
)
_SPELLING_REPLACEMENTS = {"licence": "license", "https://": "http://"}
# Delimiters for paragraphs, lines, sentences, and sentences within lines.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s", r"[.!?]\s|\n")

_CATALOG_DDL = """array<struct<
    license: string, kind: string, stands_alone: boolean, sequence: array<bigint>, bigrams: array<bigint>
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect the licences declared anywhere in each row's `text`.

    Matching ignores case, punctuation, line wrapping, comment markers and copyright holders. A passage matches its
    most similar template if the score is at least `min_dice`; ties are broken by licence identifier, descending. A
    window is dropped if most of it overlaps a window that scores higher for a different licence.

    Each row is scanned independently, and all rows and columns are preserved. `licenses` lists the detected licences,
    longest match first, and `license`, `license_kind` and `dice` describe the first; existing columns with these names
    are overwritten. If nothing matches, as with null or empty text, the list is empty and the other three are null.
    """
    catalog, vocabulary = _compile_templates(docs.sparkSession, templates)

    def scan_text(text: Column, bigrams: Column) -> Column:
        candidates = let(
            F.array_intersect(bigrams, vocabulary),
            lambda known_bigrams: _candidate_templates(
                known_bigrams, catalog, min_dice
            ),
        )
        return let(
            candidates,
            lambda shortlist: F.when(
                F.size(shortlist) > 0, _matches(text, bigrams, shortlist, min_dice)
            ),
        )

    matches = let(
        _normalise_text(F.col("text")),
        lambda text: let(
            _bigram_hashes(text), lambda bigrams: scan_text(text, bigrams)
        ),
    )
    return with_fields(
        docs,
        let(matches, _summarise_matches),
        ["license", "license_kind", "dice", "licenses"],
    )


def _normalise_text(text: Column) -> Column:
    text = F.lower(text)
    for variant, replacement in _SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(replacement))
    return F.regexp_replace(text, _COPYRIGHT_PATTERN, "")


def _bigram_hashes(text: Column) -> Column:
    return let(
        extract_words(text, _WORD_PATTERN),
        lambda words: map_sliding_windows(words, 2, F.xxhash64),
    )


def _dice_coefficient(overlap: Column, size: Column, other_size: Column) -> Column:
    return 2 * overlap / (size + other_size)


def _compile_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[Column, Column]:
    """Return literals for the template catalog (with ordered and distinct bigrams) and the bigram vocabulary."""

    def to_literal(value: list, schema: str) -> Column:
        return F.from_json(F.lit(json.dumps(value)), schema)

    texts = to_literal([template.text for template in templates], "array<string>")
    (sequences,) = (
        spark.range(1)
        .select(F.transform(texts, lambda text: _bigram_hashes(_normalise_text(text))))
        .first()
    )
    catalog = []
    for template, bigrams in zip(templates, sequences, strict=True):
        if not bigrams:
            raise ValueError(
                f"a template of {template.license} has fewer than two words"
            )
        metadata = {
            "license": template.license,
            "kind": template.kind,
            "stands_alone": template.stands_alone,
        }
        catalog.append(
            metadata | {"sequence": bigrams, "bigrams": list(dict.fromkeys(bigrams))}
        )
    return to_literal(catalog, _CATALOG_DDL), to_literal(
        sorted(set().union(*sequences)), "array<bigint>"
    )


def _candidate_templates(
    known_bigrams: Column, catalog: Column, min_dice: float
) -> Column:
    """Return the templates whose best possible Dice score, given `known_bigrams`, is at least `min_dice`."""

    def is_candidate(template: Column) -> Column:
        def can_reach_threshold(overlap: Column) -> Column:
            return (
                _dice_coefficient(overlap, overlap, F.size(template["bigrams"]))
                >= min_dice
            )

        overlap = F.size(F.array_intersect(template["bigrams"], known_bigrams))
        return F.when(
            can_reach_threshold(F.size(known_bigrams)),
            let(overlap, can_reach_threshold),
        )

    return F.filter(catalog, is_candidate)


def _matches(
    text: Column, bigrams: Column, candidates: Column, min_dice: float
) -> Column:
    """Return the best match for each passage that reaches `min_dice`, sorted by overlap, descending."""
    segments = F.array_distinct(
        F.concat(
            F.array(text), *(F.split(text, pattern) for pattern in _PASSAGE_DELIMITERS)
        )
    )
    segment_matches = F.transform(
        segments,
        lambda segment: let(
            F.array_distinct(_bigram_hashes(segment)),
            lambda hashes: _best_match(hashes, candidates, min_dice),
        ),
    )
    window_candidates = F.filter(candidates, lambda template: ~template["stands_alone"])
    windows = let(
        window_candidates,
        lambda templates: _matching_windows(bigrams, templates, min_dice),
    )
    best_matches = F.concat(
        segment_matches, let(windows, _suppress_overlapping_matches)["match"]
    )
    sortable_matches = F.transform(
        F.filter(best_matches, lambda match: match["dice"] >= min_dice),
        lambda match: F.struct(
            *(
                match[name].alias(name)
                for name in ("overlap", "dice", "license", "kind")
            )
        ),
    )
    return F.sort_array(sortable_matches, asc=False)


def _matching_windows(bigrams: Column, candidates: Column, min_dice: float) -> Column:
    """Return the windows that reach `min_dice`, each with its `start` and `end` bigram offsets and best `match`."""

    def score_span(span: Column) -> Column:
        start, end = span["start"], span["end"]
        passage = F.array_distinct(
            F.transform(F.sequence(start, end - 1), lambda i: bigrams[i])
        )
        match = let(passage, lambda hashes: _best_match(hashes, candidates, min_dice))
        return F.struct(start.alias("start"), end.alias("end"), match.alias("match"))

    spans = F.flatten(
        F.transform(
            candidates, lambda template: _alignment_spans(bigrams, template["sequence"])
        )
    )
    return F.filter(
        F.transform(spans, score_span),
        lambda window: window["match"]["dice"] >= min_dice,
    )


def _alignment_spans(bigrams: Column, template_bigrams: Column) -> Column:
    """Return every span where the template aligns with the text on a shared bigram, clamped to the text's bounds."""
    length = F.size(template_bigrams)

    def get_span_starts(position: Column) -> Column:
        offsets = F.filter(
            indexes(length),
            lambda offset: template_bigrams[offset] == bigrams[position],
        )
        return F.transform(
            offsets, lambda offset: F.greatest(position - offset, F.lit(0))
        )

    shared_positions = F.filter(
        indexes(F.size(bigrams)),
        lambda i: F.array_contains(template_bigrams, bigrams[i]),
    )
    starts = F.array_distinct(F.flatten(F.transform(shared_positions, get_span_starts)))
    return F.transform(
        starts,
        lambda start: F.struct(
            start.alias("start"), F.least(start + length, F.size(bigrams)).alias("end")
        ),
    )


def _suppress_overlapping_matches(windows: Column) -> Column:
    """Drop windows that are mostly covered by a better match for another licence, such as CC BY inside CC BY-NC.

    Windows are bucketed by start offset and compared only within the same and adjacent buckets. Each bucket is at
    least as wide as the longest window.
    """

    def suppresses(other: Column, window: Column) -> Column:
        overlap = F.least(other["end"], window["end"]) - F.greatest(
            other["start"], window["start"]
        )
        other_match = other["match"]
        match = window["match"]
        return (
            (2 * overlap > window["end"] - window["start"])
            & (other_match["license"] != match["license"])
            & (other_match > match)
        )

    def suppress_by_bucket(bucket_width: Column) -> Column:
        def get_bucket(window: Column) -> Column:
            return F.floor(window["start"] / bucket_width)

        def filter_bucket(bucket: Column) -> Column:
            def drop_suppressed(nearby: Column) -> Column:
                return F.filter(
                    nearby,
                    lambda window: (get_bucket(window) == bucket)
                    & ~F.exists(nearby, lambda other: suppresses(other, window)),
                )

            return let(
                F.filter(
                    windows, lambda window: F.abs(get_bucket(window) - bucket) <= 1
                ),
                drop_suppressed,
            )

        return F.flatten(
            F.transform(
                F.array_distinct(F.transform(windows, get_bucket)), filter_bucket
            )
        )

    max_length = F.array_max(
        F.transform(windows, lambda window: window["end"] - window["start"])
    )
    # Each bucket scans all windows, so enforce a minimum width to limit the number of buckets.
    return let(
        F.greatest(max_length, F.ceil(F.sqrt(F.array_max(windows["end"])))),
        suppress_by_bucket,
    )


def _best_match(passage: Column, candidates: Column, min_dice: float) -> Column:
    size = F.size(passage)

    def passes_size_filter(template: Column) -> Column:
        template_size = F.size(template["bigrams"])
        return (
            _dice_coefficient(F.least(size, template_size), size, template_size)
            >= min_dice
        )

    def score_template(template: Column) -> Column:
        return let(
            F.size(F.array_intersect(passage, template["bigrams"])),
            lambda overlap: F.struct(
                _dice_coefficient(overlap, size, F.size(template["bigrams"])).alias(
                    "dice"
                ),
                overlap.alias("overlap"),
                template["license"].alias("license"),
                template["kind"].alias("kind"),
            ),
        )

    return F.array_max(
        F.transform(F.filter(candidates, passes_size_filter), score_template)
    )


def _summarise_matches(matches: Column) -> Column:
    top_match = F.get(matches, 0)
    return F.struct(
        top_match["license"].alias("license"),
        top_match["kind"].alias("license_kind"),
        top_match["dice"].alias("dice"),
        F.coalesce(F.array_distinct(matches["license"]), F.array()).alias("licenses"),
    )
