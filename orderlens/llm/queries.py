"""The operators applied to the tables of a corpus folder: documents, embeddings and pages.

Each function takes the session and the folder and returns one row per row of its table, over
all rows and whole texts. Tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import archives, curriculum, embedding_graph, packing, page_text, quality, rank_merge, ranked_search, sharded_kmeans, simhash
from orderlens.llm import line_chunks as lines
from orderlens.llm import token_counts, token_files
from orderlens.llm.storage import store

#: Sources take these in turn: weight 3 that fades, weight 1 that grows, and a steady 2.
SCHEDULES = [(4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (2.0, 2.0, 2.0)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.93 or more."""
    return embedding_graph.near_vectors(_table(spark, folder, "embeddings"), 0.93)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length in characters."""
    pages = page_text.main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def simhash_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents over 4-word shingles, and groups within 4 bits."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts, quality and verdict of every document."""
    judged = quality.judge_quality(_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each repeated passage left only where it stands first."""
    return lines.drop_repeated_chunks(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and digest what the files hold."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def converted_archive_pages(arc_files: DataFrame) -> DataFrame:
    """Convert ARC files (path) of pages to WARC and describe each page's record there.

    The HTTP heads name the pages in X-Page-Id; of equal payloads the page with the largest id
    is stored whole.
    """
    page = F.regexp_extract("head", r"(?m)^X-Page-Id: (\d+)", 1).try_cast("long")
    records = archives.warc_records(archives.convert_archives(arc_files, prefer=page, min_payload=1000)).where("type <> 'warcinfo'")
    records = records.select(
        "record_id", page.alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to",
    )
    whole = records.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("original"), F.col("page_id").alias("original_page"), F.col("payload_bytes").alias("original_bytes")
    )
    again = records.where("record_type = 'revisit'").join(whole, F.col("refers_to") == F.col("original"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return (
        records.where("record_type <> 'revisit'")
        .select(*columns, F.lit(None).cast("long").alias("refers_to"))
        .union(again.withColumn("payload_bytes", F.col("original_bytes")).select(*columns, F.col("original_page")))
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and digest each piece."""
    return _digested(packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2048, end_id=1))


def _digested(packed: DataFrame) -> DataFrame:
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents for training, and count the words of each that stand in the mix."""
    docs = _table(spark, folder, "documents")
    plan, _ = store(curriculum.mix_plan(docs, SCHEDULES, total_share=1.5, most_repeats=2.0), "mix-plan")
    mixed = curriculum.arrange(docs.select("doc_id", curriculum.word_count("text").alias("words")), plan)
    found = mixed.groupBy("doc_id").agg(F.sum("words").alias("words"))
    taken = F.coalesce("words", F.lit(0)).cast("long").alias("taken")
    return plan.join(found, "doc_id", "left").select("doc_id", "size", "source_size", "target", taken, "positions")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 components, and how closely the clusters hold together."""
    found = sharded_kmeans.cluster_vectors(_table(spark, folder, "embeddings"), clusters=40, rounds=5, width=64, scale=256)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), count=50)


def encoded_and_decoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode their ids, and digest both."""
    file = tokenizer_file("byte_bpe_50k.json")
    encoded = rank_merge.encode_texts(_table(spark, folder, "documents"), file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    return rank_merge.decode_ids(encoded, file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )
