"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps.
``run`` writes the result of every stage as Parquet in the session's checkpoint
folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.decontamination import without_leaks
from bazaar.llm.jaccard_join import one_document_per_group
from bazaar.llm.line_dedup import remove_repeated_lines
from bazaar.llm.piece_tokenizer import encode_texts, read_model
from bazaar.llm.tables import read_corpus_table
from bazaar.llm.toxicity import without_toxic_documents
from bazaar.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Toxic documents go."""
    return without_toxic_documents(docs, read_corpus_table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that stand earlier in the corpus go; documents that had nothing else go with them."""
    kept = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return one_document_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))


def add_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document gets its token ids."""
    return encode_texts(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", add_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages, with their token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
