"""Lines and words of texts as column expressions, and tables kept between the steps of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.session import run_folder

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
NOT_WHITE_SPACE = "[^\\x20\\x09-\\x0D]"
BLANKS = " \t\n\x0b\f\r"
EVERYTHING = 2**30


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE_SPACE))


def line_key(line: Column) -> Column:
    """Hash of a line with case and outer white space evened out."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANKS))))


def without_lines(text: Column, keys: Column) -> Column:
    """The text without the lines whose key is in ``keys``; unchanged where ``keys`` is null."""
    left = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(keys, line_key(line)))
    return F.when(keys.isNull(), text).otherwise(F.array_join(left, "\n"))


def next_of(items: Column) -> Column:
    return F.slice(items, 2, EVERYTHING)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the job's shared folder and read it back, which also tells Spark its true size."""
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
