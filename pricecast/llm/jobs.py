"""The corpus operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm import byte_bpe, chunk_dedup, collocations, decontam, near_dups, pii, quality, simhash, toxicity, vector_clusters, vector_search, warc
from pricecast.llm.tables import read_table
from pricecast.session import new_run_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_file(folder: str | None = None) -> str:
    """The rank table of the multilingual vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the base spans and all spans."""
    return pii.personal_data(read_table(spark, data_dir, "documents"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share, one row per document and passage."""
    return chunk_dedup.repeated_passages(read_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a new folder and describe the records read back."""
    folder = new_run_dir(spark, "page-archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.page_records(spark, folder)


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, and how many words they cover."""
    found = decontam.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, by pairs of words."""
    return near_dups.near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return byte_bpe.token_digests(read_table(spark, data_dir, "documents"), rank_file())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the embeddings, each vector with its distance to its centroid."""
    return vector_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two to four words that stand out most in each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def group_similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group it is linked to."""
    return simhash.similar_fingerprints(read_table(spark, data_dir, "documents"))
