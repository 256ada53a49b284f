"""Pipeline stages from raw documents to a training mix. Each takes a session, documents and the corpus directory.

All but the last preserve their input columns, including extra columns of any name. Every stage drops rows with a
null id, deduplicates by id, processes long texts without truncation and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.decontamination import benchmark_matches
from lossbook.llm.frames import broadcast_if_small, deduplicate_by_id, stored
from lossbook.llm.inputs import LANGUAGE_FOLD, read_table
from lossbook.llm.language import LanguageDictionaries
from lossbook.llm.mixing import mix_sources, tempered_weights
from lossbook.llm.repeated_words import remove_repeated_passages
from lossbook.llm.simhash import near_duplicate_groups


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification: null texts, texts without letters and ambiguous texts.

    The model is trained on the documents' own ``lang`` labels. Unlabelled documents can still pass, but if no
    document has a label, no language is learned and all are rejected.
    """
    docs = deduplicate_by_id(docs)
    dictionaries = LanguageDictionaries.learn(docs.filter(~LANGUAGE_FOLD.held_out()))
    return _exclude_docs(
        docs, dictionaries.identify(docs.select("doc_id", "text")).filter("rejected")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Null and empty texts form one group."""
    docs = deduplicate_by_id(docs)
    return _exclude_docs(
        docs,
        near_duplicate_groups(docs, shingle_words=4, radius=4).filter(
            "component_id != doc_id"
        ),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus, and update ``n_chars``.

    Documents with all their words removed are dropped. Those with none removed, such as null or empty ones, are
    returned unchanged.
    """
    other_columns = F.struct("*").dropFields("text").alias("others")
    deduplicated_df = remove_repeated_passages(
        docs.select("doc_id", "text", other_columns), window=20
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    updated_columns = {"text": F.col("text"), "n_chars": n_chars}
    filtered_df = deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(
        *[
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark in ``data_dir``. Null and empty texts are kept."""
    docs = deduplicate_by_id(docs)
    return _exclude_docs(
        docs, benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Interleave all documents, weighting each source by the square root of its size; small sources are oversampled.

    Adds the ``mix_sources`` columns, replacing any of the same name. A null source is treated as its own source.
    """
    docs = deduplicate_by_id(docs)
    return mix_sources(docs, tempered_weights(docs))


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = stored(excluded_docs.select("doc_id"), "dropped-documents")
    return docs.join(
        broadcast_if_small(excluded_ids, F.lit(16)),
        docs["doc_id"] == excluded_ids["doc_id"],
        "left_anti",
    )
