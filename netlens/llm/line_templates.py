"""Removal of recurring lines by a log-template tree.

Lines fall through a tree of fixed depth: first by their number of tokens, then
by their leading tokens, with tokens that hold a digit taken as variable.  In a
leaf that many documents reach, lines that share a telling word form a group.  A
further token that a good share of the group has at its position belongs to the
template and any other is a variable field.  A line with too many fields has no
template but its own words.  Lines whose template
recurs in many documents are dropped from all of them but the first.  Everything
is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.llm.lines import BLANKS, EVERYTHING, WHITE_SPACE, line_key, lines_with_words, stored, without_lines

DEPTH = 3
DIGIT = "[0-9]"


def _tokens(line: Column) -> Column:
    return F.split(F.lower(F.btrim(line, F.lit(BLANKS))), WHITE_SPACE)


def _leaf(tokens: Column) -> Column:
    leading = F.transform(F.slice(tokens, 1, DEPTH), lambda t: F.when(t.rlike(DIGIT), F.lit("*")).otherwise(t))
    return F.xxhash64(F.size(tokens), leading)


def _templates(forms: DataFrame, min_documents: int, min_fixed: float, min_share: float) -> DataFrame:
    """The ``_template`` of every distinct line.

    ``forms`` has a line's further tokens in ``_rest``, null where a token holds
    a digit.  A template's own words are seen at least as often as the template.
    So of the words that make up ``min_fixed`` of a line, the rarest tells its
    template from the others in the leaf: lines with the same one form a group.
    """
    placed = forms.select("_leaf", "_key", "_n", F.explode("_rest").alias("_token")).where("_token is not null")
    common = placed.groupBy("_leaf", "_token").agg(F.sum("_n").alias("_seen")).where(F.col("_seen") >= min_documents)
    seen = placed.join(common, ["_leaf", "_token"]).groupBy("_leaf", "_key").agg(
        F.sort_array(F.collect_list(F.struct("_seen", "_token")), asc=False).alias("_common")
    )
    # Tokens with digits belong to any template.
    needed = F.ceil(min_fixed * F.size("_rest")) - F.size(F.filter("_rest", lambda t: t.isNull()))
    ranked = forms.join(seen, ["_leaf", "_key"], "left").withColumn("_needed", needed.cast("int"))
    rarest = F.when(F.col("_needed") > 0, F.get("_common", F.col("_needed") - 1)["_seen"])
    near = F.filter("_common", lambda c: c["_seen"] >= 0.9 * rarest)
    group = F.when(F.col("_needed") <= 0, F.lit(0)).when(rarest.isNotNull(), F.element_at(near, -1)["_token"])
    lines = stored(ranked.withColumn("_group", group).drop("_common", "_needed"), "grouped-lines")

    grouped = lines.where("_group is not null")
    sizes = grouped.groupBy("_leaf", "_group").agg(F.sum("_n").alias("_all"))
    inside = grouped.select("_leaf", "_group", "_n", F.explode("_rest").alias("_token")).where("_token is not null")
    # Few tokens can have such a share at one place, so a group's list of them is short.
    fixed = (
        inside.groupBy("_leaf", "_group", "_token")
        .agg(F.sum("_n").alias("_seen"))
        .join(sizes, ["_leaf", "_group"])
        .where(F.col("_seen") >= min_share * F.col("_all"))
        .groupBy("_leaf", "_group")
        .agg(F.collect_list("_token").alias("_fixed"))
    )
    own = F.filter("_rest", lambda t: F.array_contains("_fixed", t))
    digits = F.size(F.filter("_rest", lambda t: t.isNull()))
    judged = lines.join(stored(fixed, "fixed-tokens"), ["_leaf", "_group"], "left").withColumn("_own", F.coalesce(own, F.array()))
    # Half of a template must be words, or rows of numbers would all be alike; such a row recurs only as it is.
    patterned = (
        F.col("_group").isNotNull()
        & (F.size("_own") + digits >= min_fixed * F.size("_rest"))
        & (2 * (F.size("_own") + F.col("_leading_words")) >= F.col("_size"))
    )
    template = F.when(patterned, F.xxhash64("_own")).when(2 * F.col("_words") >= F.col("_size"), F.col("_form"))
    return judged.select("_leaf", "_key", "_n", F.coalesce(template, "_key").alias("_template"))


def recurring_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 10,
    min_fixed: float = 0.8,
    min_share: float = 0.3,
) -> DataFrame:
    """Lines to drop: one row per document, ``_document`` and the array ``_keys`` of line keys."""
    document = F.xxhash64(id_col, text_col).alias("_document")
    lines = docs.select(
        document, F.col(id_col).alias("_id"), F.explode(F.array_distinct(lines_with_words(F.col(text_col)))).alias("_line")
    ).select("*", _tokens(F.col("_line")).alias("_tokens"))
    lines = lines.select("_document", "_id", "_line", _leaf(F.col("_tokens")).alias("_leaf"))
    busy = lines.groupBy("_leaf").agg(F.count("*").alias("_all")).where(F.col("_all") >= min_documents)
    busy = stored(busy, "busy-leaves")
    # A leaf of few documents holds no recurring template, so only the lines of busy leaves go on.
    lines = lines.join(busy.select("_leaf"), "_leaf").withColumn("_key", line_key(F.col("_line")))
    lines = stored(lines, "busy-lines")

    distinct = lines.groupBy("_leaf", "_key").agg(F.count("*").alias("_n"), F.min("_line").alias("_line"))
    tokens = F.transform(_tokens(F.col("_line")), lambda t: F.when(~t.rlike(DIGIT), t))
    forms = distinct.select("_leaf", "_key", "_n", tokens.alias("_tokens")).select(
        "_leaf",
        "_key",
        "_n",
        F.size("_tokens").alias("_size"),
        F.size(F.filter("_tokens", lambda t: t.isNotNull())).alias("_words"),
        F.size(F.filter(F.slice("_tokens", 1, DEPTH), lambda t: t.isNotNull())).alias("_leading_words"),
        F.xxhash64(F.transform("_tokens", lambda t: F.coalesce(t, F.lit("*")))).alias("_form"),
        F.slice(F.transform("_tokens", lambda t, i: F.when(t.isNotNull(), F.xxhash64(i, t))), DEPTH + 1, EVERYTHING).alias("_rest"),
    )
    templates = _templates(forms, min_documents, min_fixed, min_share)
    templates = stored(templates, "templates")
    often = templates.groupBy("_leaf", "_template").agg(F.sum("_n").alias("_seen")).where(F.col("_seen") >= min_documents)
    templates = templates.join(often, ["_leaf", "_template"]).select("_leaf", "_key", "_template")
    found = lines.select("_document", "_id", "_leaf", "_key").join(templates, ["_leaf", "_key"])
    found = stored(found.select("_document", "_id", "_key", "_leaf", "_template"), "line-templates")
    recurring = (
        found.groupBy("_leaf", "_template", "_document")
        .agg(F.min("_id").alias("_id"))
        .groupBy("_leaf", "_template")
        .agg(F.count("*").alias("_documents"), F.min(F.struct("_id", "_document")).alias("_first"))
        .where(F.col("_documents") >= min_documents)
        .select("_leaf", "_template", F.col("_first._document").alias("_first"))
    )
    # Stored, so that a very common template can be split over tasks when it is joined.
    recurring = stored(recurring, "recurring-templates")
    return (
        found.join(recurring, ["_leaf", "_template"])
        .where(F.col("_document") != F.col("_first"))
        .groupBy("_document")
        .agg(F.collect_set("_key").alias("_keys"))
    )


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """Every document with the recurring lines taken out of its text, and ``n_dropped_lines``.

    ``limits``: ``min_documents`` that a template must recur in; ``min_share``,
    the share of its group's lines that a token needs to belong to the template;
    and ``min_fixed``, the share of a line's tokens after the leading ones that
    must do so or hold a digit.  Lines that differ in nothing but tokens with
    digits share a template in any case, if half of their tokens are words.  The document with the lowest id keeps its lines, so nothing
    vanishes from the corpus.  A null text stays null; rows that repeat both id
    and text count as one document and are all returned; a null id sorts first;
    other columns pass through.
    """
    dropped = recurring_lines(docs, id_col, text_col, **limits)
    joined = docs.withColumn("_document", F.xxhash64(id_col, text_col)).join(dropped, "_document", "left")
    lines = F.size(F.split(text_col, "\n"))
    cleaned = without_lines(F.col(text_col), F.col("_keys"))
    out = joined.select(*docs.columns, cleaned.alias("_cleaned"), lines.alias("_before"))
    left = F.when(F.col("_cleaned") == "", 0).otherwise(F.size(F.split("_cleaned", "\n")))
    changed = F.when(F.col("_cleaned") == F.col(text_col), 0).otherwise(F.col("_before") - left)
    return out.select(
        *[F.col("_cleaned").alias(c) if c == text_col else F.col(c) for c in docs.columns],
        F.coalesce(changed, F.lit(0)).alias("n_dropped_lines"),
    )
