"""The corpus pipeline: from raw documents to token ids for training.

Each stage works on all that the stage before it kept, and its result is
written and read again, so a lost executor repeats no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.mixture import mixed_documents
from tillstar.llm.simhash import first_of_each_group
from tillstar.llm.spaced_seeds import without_benchmark
from tillstar.llm.staging import read, staged
from tillstar.llm.token_planes import token_digests, word_tokenizer
from tillstar.llm.toxicity import labelled_sample, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that score as toxic; learned from the corpus's labels."""
    sample = labelled_sample(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return without_toxic(docs, sample)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return first_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a passage of a benchmark item."""
    return without_benchmark(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for; repeats are rows of their own."""
    return mixed_documents(docs)


def write_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids; returns where each document's ids start and their checksum."""
    return token_digests(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("mixture", mix),
    ("token_ids", write_ids),
]


def with_ids(docs: DataFrame) -> DataFrame:
    """Give rows without doc_id a negative one from their text, so that each stage judges them too."""
    own = -F.abs(F.shiftright(F.xxhash64("text"), 1)) - 1
    return docs.withColumn("doc_id", F.coalesce("doc_id", own))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = with_ids(read(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
