"""The text operators applied to the tables ``<folder>/<name>.parquet``."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import contamination, exact_dedup, line_dedup, main_text, personal_data, pieces, quality, sharding, simhash, token_files, toxicity, vector_codes


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"), personal_data.fit_detector())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are at most three bits apart."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents of equal text; the largest id of each group stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into eight shards of equally many rows."""
    return sharding.shuffle_into_shards(_table(spark, folder, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of ten words of benchmark items in every document."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"), main_text.fit_field())


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove later occurrences of passages of three or more lines."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into subword pieces and decode it again."""
    model = pieces.load_model()
    return pieces.decode(pieces.encode(_table(spark, folder, "documents"), model), model).withColumn("n_ids", F.size("ids"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, as learned from the labels."""
    docs = _table(spark, folder, "documents")
    return quality.score(docs, quality.fit(docs, _table(spark, folder, "labels")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as flat token files and count each one's tokens there."""
    return token_files.document_token_counts(_table(spark, folder, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, as learned from the labels, and mark its toxic passages."""
    docs = _table(spark, folder, "documents")
    return toxicity.score(docs, toxicity.fit(docs, _table(spark, folder, "labels")))


def vector_codes_with_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all embeddings to 16 bytes each; the codebooks' digest tells runs apart."""
    codes, books = vector_codes.compress(_table(spark, folder, "embeddings"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return vector_codes.with_label_error(codes).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
