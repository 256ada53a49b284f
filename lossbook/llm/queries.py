"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm import warc
from lossbook.llm.decontamination import detect_contamination
from lossbook.llm.inputs import (
    LANGUAGE_FOLD,
    LANGUAGE_MODEL_FOLD,
    QUALITY_FOLD,
    read_table,
)
from lossbook.llm.language import LanguageDictionaries
from lossbook.llm.mixing import mix_sources, tempered_weights
from lossbook.llm.neighbours import nearest_neighbours
from lossbook.llm.quality import QualityModel
from lossbook.llm.repeated_bytes import remove_repeated_bytes
from lossbook.llm.repeated_words import remove_repeated_passages
from lossbook.llm.simhash import near_duplicate_groups
from lossbook.llm.suffix_tree import score_with_suffix_tree
from lossbook.sources.workspace import new_scratch_path


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )
    return neighbours.sortWithinPartitions("query_id", "rank")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, radius=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a language model trained on six sevenths of the corpus."""
    held_out = LANGUAGE_MODEL_FOLD.held_out()
    scores = score_with_suffix_tree(
        read_table(spark, data_dir, "documents"), learn_from=~held_out
    ).scores
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on labels for two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = QUALITY_FOLD.held_out()
    model = QualityModel.fit(
        docs,
        read_table(spark, data_dir, "labels").filter(~held_out),
        metadata=["n_chars"],
    )
    return model.score(docs).select("doc_id", held_out, "score", "predicted")


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings; return removal counts and a hash of each document's remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=400
    )
    span_count = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag ambiguous predictions, training on three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = LANGUAGE_FOLD.held_out()
    predictions = LanguageDictionaries.learn(docs.filter(~held_out)).identify(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages; return removal counts and a hash of each document's remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=20
    )
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's payload and record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir, keep_payloads=False)
    )
    return captures.select(
        warc.extract_page_id("metadata").alias("page_id"),
        F.coalesce("original.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        F.coalesce("original.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        "response.record_type",
        warc.extract_page_id("original.metadata").alias("refers_to"),
        "target_uri",
        F.get("requests", 0)["start_line"].alias("request_line"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order all documents for training, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching benchmark items."""
    return detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
