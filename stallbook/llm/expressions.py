"""Column expressions over whole texts, made of built-in functions only."""

from collections.abc import Callable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"


def between(separators: Iterable[str]) -> str:
    """A pattern for what stands between ASCII separators. Java matches a list many times faster than ranges."""
    return "[^{}]+".format(
        "".join(f"\\x{ord(separator):02X}" for separator in separators)
    )


WORD = between(WHITE_SPACE)


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """The matches of a pattern, in order. A null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def count_words(text: Column, pattern: str = WORD) -> Column:
    """How many words `words_of` finds."""
    return F.size(extract_words(text, pattern)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """A to Z as a to z, and every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once.

    A named column gives no such promise: the optimizer may copy its expression into a lambda, where it runs again
    for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indexes(count: Column) -> Column:
    """0 to `count` - 1; none if the count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def map_sliding_windows(
    values: Column, size: int, combine: Callable[..., Column]
) -> Column:
    """`combine` of every `size` consecutive values. These should be bound by `let`.

    Elements are picked one by one, because `slice` inside a lambda copies the whole array first.
    """
    return F.transform(
        indexes(F.size(values) - (size - 1)),
        lambda at: combine(*window_at(values, at, size)),
    )


def window_at(values: Column, start: Column, size: int) -> list[Column]:
    """The `size` values from an index on."""
    return [values[start + shift if shift else start] for shift in range(size)]


def phrase(*words: Column) -> Column:
    """Words joined by single spaces."""
    return F.concat_ws(" ", *words)


def document_key() -> Column:
    """A join key that is never null, and that rows share only if both their `doc_id` and their `text` are equal."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def with_fields(rows: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Add fields of a struct as columns. They replace columns of the same names, and no other name is used."""
    holder = names[0]
    return rows.withColumn(holder, struct).withColumns(
        {name: F.col(holder)[name] for name in names}
    )


def pack_other_columns(rows: DataFrame, replaced: Sequence[str]) -> Column:
    """The columns that are not `replaced`, packed into a struct where their names cannot clash with any others."""
    return F.struct(
        *(
            "`{}`".format(name.replace("`", "``"))
            for name in rows.drop(*replaced).columns
        )
    )
