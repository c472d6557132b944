"""From raw documents to token ids, in stages that are written between each other.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
it keeps, with their columns; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm import byte_bpe, decontamination, jobs, line_rules, line_templates, ngram_join
from netlens.llm.lines import stored
from netlens.sources.tables import scan_table


OTHERS = "_other_columns"


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that a stage works on, and all but the text in one more, so that no name can clash."""
    return docs.select(*needed, F.struct(*[c for c in docs.columns if c != "text"]).alias(OTHERS))


def _unpacked(rows: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """The documents' columns again, with the text taken from ``text`` and its length brought up to date."""
    own = {"text": F.col(text).alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return rows.select(*[own.get(c, F.col(OTHERS)[c].alias(c)) for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their host's page furniture."""
    judged = line_rules.apply_line_rules(_packed(docs, "doc_id", "text", "source"))
    return _unpacked(judged.where("kept"), docs.columns, "kept_text")


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that recur across them; those of which nothing is left go."""
    cleaned = line_templates.drop_recurring_lines(_packed(docs, "doc_id", "text"))
    return _unpacked(cleaned.where("n_dropped_lines = 0 or trim(text) <> ''"), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _unpacked(ngram_join.keep_one_of_each_class(_packed(docs, "doc_id", "text")), docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    # Ids may be null, and a null never equals another in a join.
    keyed = _packed(docs, "doc_id", "text").withColumn("_row", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    leaks = decontamination.benchmark_passages(keyed, scan_table(spark, tables_dir, "benchmark"), id_col="_row")
    return _unpacked(keyed.join(leaks.select("_row").distinct(), "_row", "left_anti"), docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    encoded = byte_bpe.encode_documents(docs, jobs.tokenizer_ranks())
    return encoded.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before it wrote."""
    docs = scan_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
