"""Word count job, used as a smoke test that a cluster can read, shuffle and write."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tab, line feed, carriage return and form feed. These and the space are the only word separators.
_OTHER_SEPARATORS = "\t\n\r\f"


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Count the ``occurrences`` of each distinct word, preserving case and punctuation."""
    # Literal replacements and a single-character split avoid the regex engine.
    normalised = reduce(
        lambda text, separator: F.replace(text, F.lit(separator), F.lit(" ")),
        _OTHER_SEPARATORS,
        column,
    )
    words = texts.select(F.explode(F.split(normalised, " ")).alias("word")).filter(
        "word != ''"
    )
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def write_word_counts(texts: DataFrame, output: str, column: str = "text") -> DataFrame:
    """Write word counts to a new directory and return the written table."""
    counts = count_words(texts, column)
    counts.write.parquet(output)
    return texts.sparkSession.read.schema(counts.schema).parquet(output)
