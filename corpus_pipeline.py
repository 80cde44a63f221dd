"""From raw documents to token ids, in four stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is written
as Parquet and read again as the next one's input, so a failed run loses one stage at
most.  The first three drop documents and keep the columns of those that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.llm.byte_bpe import tokenizer_file, with_tokens
from starkeep.llm.common import staged
from starkeep.llm.contamination import drop_contaminated
from starkeep.llm.near_copies import drop_near_copies
from starkeep.llm.repetition import drop_repetitive


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with enough words, few symbols and little repetition."""
    return drop_repetitive(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the table ``benchmark``."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document with its token ids and their number."""
    return with_tokens(docs, tokenizer_file(spark))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
