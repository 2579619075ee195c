"""Prepares a text corpus for training, stage by stage.

Documents of low quality go, one document of each group of near copies stays,
documents that hold benchmark text go, personal data is masked, and the rest is
turned into tokens. Each stage works on what the one before it kept and has been
written to the shared folder by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.llm.byte_bpe import encode_documents
from pricecast.llm.decontam import drop_contaminated
from pricecast.llm.jobs import rank_file
from pricecast.llm.near_dups import drop_near_duplicates
from pricecast.llm.pii import mask_personal_data
from pricecast.llm.quality import keep_good
from pricecast.llm.tables import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mask_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return encode_documents(docs, rank_file())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_text),
    ("personal_data", hide_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pipeline over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
