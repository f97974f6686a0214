"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it kept and wrote. All but the last return the columns
of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import curriculum, line_chunks, packing, quality, simhash
from orderlens.llm.queries import SCHEDULES, tokenizer_file
from orderlens.llm.storage import in_written_order, new_folder


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of low quality."""
    return quality.keep_good(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has already."""
    cleaned = line_chunks.drop_repeated_chunks(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their weights, in order of training."""
    return curriculum.arrange(docs, curriculum.mix_plan(docs, SCHEDULES, total_share=1.5, most_repeats=2.0))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences, numbered in order of training."""
    return packing.pack_documents(in_written_order(docs), tokenizer_file("word_bpe_49k.json"), 2048, end_id=1)


STAGES = [
    ("quality", good_documents),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's rows are written and read again."""
    docs, target = spark.read.parquet(f"{folder}/documents.parquet"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
