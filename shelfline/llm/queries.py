"""The corpus operators as jobs over the tables of a folder, with their results as digests and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import embedding_duplicates, html_text, language_id, language_model, near_duplicates, packing, quality_rules, repeated_passages, token_alignment, warc, word_bpe
from shelfline.llm.tables import fold_of, read_corpus_table
from shelfline.session import scratch_path


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return language_model.score_documents(read_corpus_table(spark, root, "documents"))


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.98 or more."""
    return embedding_duplicates.near_duplicate_vectors(read_corpus_table(spark, root, "embeddings"), least_cosine=0.98)


def archived_captures(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list the captures with their payload digests.

    A revisit holds no payload: its digest comes from its own header and its size from its metadata.
    """
    path = scratch_path(spark, "warc")
    warc.write_archives(read_corpus_table(spark, root, "pages"), path)
    records = warc.read_records(spark, path)
    slim = records.select(
        "record_id", "type", "concurrent_to", "refers_to", "payload_digest",
        F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("size"),
        F.when(F.col("type") == "metadata", F.col("payload").cast("string")).alias("fields"),
    )
    revisit = F.col("response.type") == "revisit"
    page_of = lambda record: F.regexp_extract(record, r"capture:(-?\d+):", 1).try_cast("long")
    return warc.assemble(slim).select(
        page_of(F.col("record_id")).alias("page_id"),
        F.when(revisit, F.regexp_extract("metadata.fields", r"payloadLength: (\d+)", 1).cast("long")).otherwise(F.col("response.size")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("response.payload_digest", ":", -1)).otherwise(F.col("response.sha1")).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        page_of(F.col("response.refers_to")).alias("refers_to"),
    )


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 75 % or more."""
    return near_duplicates.near_duplicates(read_corpus_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from two thirds of the documents; the rest is held out."""
    docs = read_corpus_table(spark, root, "documents")
    held_out = fold_of("doc_id", 3) == 1
    return language_id.identify(docs, language_id.train(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return word_bpe.encode(read_corpus_table(spark, root, "documents")).select(
        "doc_id", "n_tokens", F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def _with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return _with_checksums(packing.pack(read_corpus_table(spark, root, "documents")))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document and whether it passes the quality rules."""
    return quality_rules.apply_rules(read_corpus_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page and its length."""
    return html_text.extract_text(read_corpus_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages found elsewhere, and a digest of the rest."""
    return repeated_passages.remove_repeated_passages(read_corpus_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in each document, and how usual their links are."""
    return token_alignment.align_documents(read_corpus_table(spark, root, "documents"))
