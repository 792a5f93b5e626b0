"""From raw documents to packed training sequences, in five stages.

Each stage takes and returns the columns of ``documents``, but for the last one,
which returns the packed pieces.  ``run`` stores what a stage keeps as Parquet in
the shared checkpoint folder, so a stage never repeats the work before it.

Documents without an id pass all stages that compare documents.  An empty table
passes through as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm import decontaminate, jaccard_join, language_id, line_dedup, packing
from dropwise.llm.queries import END_OF_PIECE, SEQUENCE_TOKENS, tokenizer_path
from dropwise.llm.scratch import ship_package, write_table
from dropwise.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with any letters; those without a language get the predicted one, if any was learned."""
    ship_package(spark)
    model = language_id.train(docs)
    found = language_id.predicted_language(spark, model, F.col("text"))["lang_pred"]
    return (docs.where(F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", F.nullif(found, F.lit(language_id.UNDETERMINED)))))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those of repeated lines only go."""
    found = line_dedup.dedup_lines(docs)
    return (found.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    ship_package(spark)
    groups = jaccard_join.similar_groups(docs)
    return docs.join(write_table(groups.where("component_id < doc_id").select("doc_id"), "copies"), "doc_id",
                     "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    ship_package(spark)
    leaks = decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(write_table(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    ship_package(spark)
    return packing.pack_documents(docs, tokenizer_path(), END_OF_PIECE, SEQUENCE_TOKENS)


STAGES = [("language_id", known_language), ("line_dedup", unrepeated_lines), ("near_duplicates", one_of_similar),
          ("decontamination", without_benchmark), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name)
    return docs
