"""From raw documents to token files for training, in five stages.

1. Toxic documents go.
2. Of each group of near-duplicates one document stays.
3. Documents that hold benchmark text go.
4. A sample with a balanced mix of sources, languages and topics is drawn.
5. The sample is written as token files.

Every stage is a function ``(spark, docs, data_dir)``.  ``run`` writes what a
stage returns as a table in the shared folder and gives it to the next stage,
so a lost executor restarts from stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.llm import decontamination, jobs, mixing, simhash, token_codes, toxicity
from clickwise.llm.frames import read_text_table
from clickwise.sources.sinks import persist_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_text_table(spark, data_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_text_table(spark, data_dir, "benchmark"))


def balance_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.sample_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return token_codes.tokenize_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_benchmark_text", remove_benchmark_text),
    ("balance_mix", balance_mix),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token index of what all stages leave of the documents table."""
    docs = read_text_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = persist_table(spark, f"pipeline-{name}", stage(spark, docs, data_dir))
    return docs
