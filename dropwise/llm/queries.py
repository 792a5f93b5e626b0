"""Each corpus operator applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm import (decontaminate, exact_dedup, jaccard_join, language_id, line_dedup, packing, pii,
                          substring_dedup, token_alignment, token_store, url_filter, warc)
from dropwise.llm.scratch import scratch_path, ship_package
from dropwise.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_OF_TEXT = 1
END_OF_PIECE = 0
SEQUENCE_TOKENS = 2048
ALLOWED_SITES = ["org/", "com/fr/"]
BLOCKED_SITES = ["example.org/es/", "example.org/en/1", "com/de/"]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, data_dir, name)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' texts without the lines that repeat earlier ones."""
    return line_dedup.dedup_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a compressed store and read them back."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(_table(spark, data_dir, "documents"), path, tokenizer_path(), END_OF_TEXT)
    return token_store.token_checksums(spark, path)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site rules and vocabulary for the address of every page."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), ALLOWED_SITES, BLOCKED_SITES)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return pii.find_personal_data(_table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with their similarity."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few training sequences as possible."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path(), END_OF_PIECE,
                                  SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify_language(docs, model).withColumn("held_out", held_out)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated archives and list the records read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).drop("payload")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that links of at least 75 % shingle similarity form."""
    return jaccard_join.similar_groups(_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents once passages that stand earlier are gone."""
    found = substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in all documents."""
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), *map(tokenizer_path, ALIGNED_FILES))


# The same groups, stated over the whole table.
EXACT_DUPLICATE_DOCUMENTS_SQL = r"""
with t as (
  select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as body from documents
), g as (select body, min(doc_id) as keep_id, count(*) as group_size from t group by body)
select doc_id, keep_id, group_size, doc_id = keep_id as kept, sha256(body) as text_sha256
from t join g using (body)
"""
