"""Prepare a document corpus for training: from raw documents to files of token ids.

``STAGES`` lists the steps in order. Each takes the documents that the step before kept, and all but
the last return documents; ``run`` writes the result of every step, so a failed run loses one step.
"""

from pyspark.sql import DataFrame, SparkSession

from fleethealth.llm.common import materialize, read_documents
from fleethealth.llm.decontaminate import remove_contaminated
from fleethealth.llm.mixing import mix_sources
from fleethealth.llm.quality import keep_good
from fleethealth.llm.simhash import drop_near_duplicates
from fleethealth.llm.token_files import encode_corpus


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, read_documents(spark, sf_dir, "labels"))


def merge_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_contaminated(docs, read_documents(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_corpus(docs)


STAGES = [
    ("quality", reject_low_quality),
    ("near duplicates", merge_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source mix", balance_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the digest of the token files."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
