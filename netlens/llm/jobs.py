"""Ready-made text corpus jobs over the standard tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm import (
    byte_bpe,
    decontamination,
    lexical_search,
    line_rules,
    line_templates,
    main_text,
    ngram_join,
    packing,
    secret_scan,
    url_rules,
    vector_codes,
)
from netlens.llm.labelled import is_held_out, training_sample
from netlens.llm.neighbour_quality import fit_neighbours, score_quality
from netlens.llm.subword_toxicity import score_toxicity, train_subwords
from netlens.sources.tables import scan_table

QUALITY_SAMPLE_ROWS = 4_000
TOXICITY_SAMPLE_ROWS = 8_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    url_rules.ListedRule("net", "", url_rules.BLOCK),
    url_rules.ListedRule("example.net", "/en/", url_rules.ALLOW),
    url_rules.ListedRule("example.com", "/de/", url_rules.BLOCK),
    url_rules.ListedRule("org", "/fr/", url_rules.ALLOW),
)
# Host words of gambling, pharmacy and advertising sites.
SUSPECT_WORDS = ("ads", "adserver", "bet", "bets", "casino", "lottery", "pharmacy", "pills", "poker", "slots", "viagra")


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level BPE vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return byte_bpe.ByteBpe.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)).ranks


def word_tokenizer(folder: str | None = None) -> str:
    """The definition of the word-level BPE tokenizer in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(scan_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    sample = training_sample(docs, scan_table(spark, tables_dir, "labels"), "quality", QUALITY_SAMPLE_ROWS)
    scored = score_quality(docs, fit_neighbours(sample["text"].tolist(), sample["label"].tolist()))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    return line_rules.apply_line_rules(docs).drop("text", "source", "kept_text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that are not held out."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    sample = training_sample(docs, scan_table(spark, tables_dir, "labels"), "toxic", TOXICITY_SAMPLE_ROWS)
    scored = score_toxicity(docs, train_subwords(sample["text"].tolist(), sample["label"].tolist()))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted")


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in documents, with their place and number of edits."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return decontamination.benchmark_passages(docs, scan_table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of credentials in every document."""
    return secret_scan.find_secrets(scan_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block verdict of every page's URL."""
    return url_rules.judge_urls(scan_table(spark, tables_dir, "pages", ["page_id", "url"]), URL_RULES, SUSPECT_WORDS)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate class and number of links of every document."""
    return ngram_join.similar_documents(scan_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the encoded and the decoded text of every document."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return byte_bpe.token_digests(byte_bpe.encode_documents(docs, tokenizer_ranks()))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that recur across documents taken out."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    cleaned = line_templates.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4,096 tokens."""
    packed = packing.pack_documents(scan_table(spark, tables_dir, "documents", ["doc_id", "text"]), word_tokenizer())
    return packed.drop("token_ids").withColumnRenamed("checksum", "ids_crc32")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return lexical_search.search_documents(docs, scan_table(spark, tables_dir, "benchmark", ["item_id", "text"]), k=50)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-part codes of all embeddings, with the error of each and of all that share its label."""
    coded, codebook = vector_codes.compress_vectors(scan_table(spark, tables_dir, "embeddings"))
    # A label may hold a large share of the rows: errors are summed per task before they meet, and joined back.
    totals = coded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return coded.join(totals.withColumnRenamed("label", "of"), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebook_digest(codebook, 8)).alias("codebooks_sha256"),
    )
