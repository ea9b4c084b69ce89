"""Native Spark column expressions for text processing."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as bigint, a non-null ``text`` and ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def normalised_words(text: Column) -> Column:
    """Lowercase ``text`` and extract its alphanumeric words."""
    return extract_words(F.lower(text), r"[\p{L}\p{M}\p{N}]+")


def word_ngrams(words: Column, n: int) -> Column:
    """Return space-joined word n-grams. ``words`` must be a column reference or bound by :func:`let`."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))
    return F.transform(
        first_words,
        lambda word, i: F.concat_ws(" ", word, *(words[i + k] for k in range(1, n))),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per array function call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [named(name) for name in df.columns if name.lower() not in excluded]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand ``struct_col`` into top-level columns, evaluating it once per row regardless of downstream use."""
    fields = F.inline(F.array(struct_col))
    return df.select(*columns_except(df, df.select(fields).columns), fields)
