"""Quality rules on single texts and on lines that many documents of a host share.

For every host the distinct documents of each line are counted by the line's
hash.  Lines found in too many of them are page furniture and are taken
out of all but the first, and a document of which little else is left is
rejected.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.lines import WHITE_SPACE, line_key, lines_with_words, next_of, stored, without_lines

SYMBOL = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Repeated words are those inside a three-word window that occurs twice or
    more.  Windows are sorted by hash, so that equal ones are neighbours; their
    positions are sorted in turn and the words that they cover counted once.
    The steps stay separate projections, so that no array is built twice.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = docs.columns
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    df = docs.select("*", words.alias("_words"), lines_with_words(text).alias("_lines"))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.struct(
            F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i")
        ),
    )
    df = df.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.when(F.size("_words") >= 4, windows)).alias("_windows"),
    )
    pairs = F.zip_with(
        "_windows", next_of(F.col("_windows")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
    )
    places = F.sort_array(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))
    df = df.select(*kept, "n_words", "word_chars", "n_dup_lines", places.alias("_places"))
    covered = F.zip_with("_places", next_of(F.col("_places")), lambda i, j: F.least(F.lit(3), F.coalesce(j - i, F.lit(3))))
    return df.select(
        *kept,
        "n_words",
        "word_chars",
        (F.size(F.split(text, SYMBOL)) - 1).cast("long").alias("n_symbols"),
        "n_dup_lines",
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def apply_line_rules(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_documents: int = 20,
    min_left_percent: int = 20,
    id_col: str = "doc_id",
) -> DataFrame:
    """Judge every document; add the text counts, ``base_failed``, ``kept`` and ``kept_text``.

    A line that more than ``max_documents`` different texts of a host contain
    is taken out of ``kept_text``, except in the text with the lowest id among
    those that pass the rules on their own text: so one of many near copies
    stays whole.  Exact copies count as one text.  A document is kept if it passes the rules on its own text and at
    least ``min_left_percent`` of its characters are left.

    A null text counts as empty and fails; rows with a null or an empty host form one
    host; repeated rows get the same verdict each; a null id sorts first;
    other columns pass through.  The input must not already have the columns
    that are added.
    """
    text, host = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    keyed = docs.withColumns({"_host": host, "_text": F.xxhash64(text)})
    counted = with_text_counts(keyed.select("_host", "_text", F.col(id_col).alias("_id"), text.alias("text")))
    texts = counted.groupBy("_host", "_text").agg(
        F.min("_id").alias("_id"),
        F.count("*").alias("_copies"),
        F.max(F.length("text")).alias("_all"),
        *[F.max(c).alias(c) for c in COUNTS],
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    texts = stored(texts.withColumn("base_failed", failed), "text-counts")

    lines = keyed.select("_host", "_text", F.explode(lines_with_words(text)).alias("_line"))
    lines = (
        lines.select("_host", "_text", line_key(F.col("_line")).alias("_key"), F.length("_line").alias("_size"))
        .groupBy("_host", "_key", "_text")
        .agg(F.sum("_size").alias("_size"))
    )
    common = lines.groupBy("_host", "_key").count().where(F.col("count") > max_documents).select("_host", "_key")
    found = stored(lines.join(common, ["_host", "_key"]), "common-lines")
    first = (
        found.join(texts.select("_host", "_text", "base_failed", "_id"), ["_host", "_text"])
        .groupBy("_host", "_key")
        .agg(F.min(F.struct("base_failed", "_id", "_text")).alias("_first"))
        .select("_host", "_key", F.col("_first._text").alias("_first"))
    )
    taken = (
        found.join(stored(first, "first-holders"), ["_host", "_key"])
        .where(F.col("_text") != F.col("_first"))
        .groupBy("_host", "_text")
        .agg(F.sum("_size").alias("_taken"), F.collect_set("_key").alias("_keys"))
    )
    # The lines of exact copies were added up, so the characters are compared over all copies.
    whole = F.col("_all") * F.col("_copies")
    enough = 100 * (whole - F.coalesce("_taken", F.lit(0))) >= min_left_percent * whole
    judged = texts.join(taken, ["_host", "_text"], "left").select(
        "_host", "_text", *COUNTS, "base_failed", (~F.col("base_failed") & enough).alias("kept"), "_keys"
    )
    return keyed.join(judged, ["_host", "_text"]).select(
        *docs.columns, *COUNTS, "base_failed", "kept", without_lines(F.col(text_col), F.col("_keys")).alias("kept_text")
    )
