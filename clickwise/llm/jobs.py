"""The text operators run over a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame`` over whole tables.
The tokenizer file comes from the folder named by TOKENIZER_DIR, or as an
argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import (
    decontamination,
    html_extraction,
    language_id,
    lexical_search,
    line_dedup,
    lm_scoring,
    mixing,
    phrase_mining,
    quality_rules,
    sharding,
    simhash,
    token_codes,
    toxicity,
)
from clickwise.llm.frames import read_text_table

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, by weakly supervised quality rules."""
    return quality_rules.quality_verdicts(read_text_table(spark, data_dir, "documents"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the corpus."""
    return lm_scoring.score_texts(read_text_table(spark, data_dir, "documents"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' texts without lines that many sites share."""
    return line_dedup.deduplicated_lines(read_text_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_main_text(read_text_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language_id.identify_languages(read_text_table(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to sample for a balanced mix."""
    return mixing.mixing_plan(read_text_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity.toxicity_scores(read_text_table(spark, data_dir, "documents"),
                                    read_text_table(spark, data_dir, "labels"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document holds."""
    return decontamination.contamination_report(read_text_table(spark, data_dir, "documents"),
                                                read_text_table(spark, data_dir, "benchmark"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_text_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str,
                    tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents' token files and list where each document lies."""
    return token_codes.tokenize_documents(read_text_table(spark, data_dir, "documents"),
                                          tokenizer_file or tokenizer_path())


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrase_mining.collocations(read_text_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_text_table(spark, data_dir, "documents"),
                                         read_text_table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle.

    Shards differ by one document at most (the law ``rows``), so one more shard
    moves most documents and ``grown_shard`` stays null.  A null text has the
    checksum of an empty one.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_text_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(documents).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
