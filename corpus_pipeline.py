"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except
the last preserves the document schema. Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from navlake.llm.decontamination import flag_contaminated
from navlake.llm.jaccard_join import JoinSettings, drop_near_duplicates
from navlake.llm.language import identify_language, train_language_model
from navlake.llm.packing import pack_documents
from navlake.llm.queries import END_OF_DOCUMENT_ID, read_table, tokenizer_file
from navlake.llm.substring_dedup import remove_repeats
from navlake.session import build_session, new_scratch_path

# Executors are reused across stages and retain buffers sized for the largest Arrow batch they have processed.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus a ``row`` struct that protects the original columns from being overwritten."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification, including those whose text is null or has no letters.

    The model is trained on the documents' own ``lang`` labels, which may occasionally be null or wrong and are left
    unchanged. If there are no labels, every document is dropped. As the first stage, this also lowers the
    session's Arrow batch size unless it is already configured.
    """
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return (
        identify_language(_with_row_struct(docs), train_language_model(docs))
        .filter(~col("rejected"))
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, JoinSettings(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a lower id, and update ``n_chars``.

    Documents that lose all their words are dropped. Those with nothing removed, including null texts, are unchanged.
    """
    row = col("row")
    is_modified = col("n_removed") > 0
    updated_row = row.withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    deduped = remove_repeats(_with_row_struct(docs)).filter(
        ~is_modified | (col("n_removed") < col("n_words"))
    )
    return deduped.select(
        when(is_modified, updated_row).otherwise(row).alias("row")
    ).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited copy of a benchmark item from ``sf_dir``. Null texts are kept."""
    flagged = flag_contaminated(
        _with_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~col("contaminated")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk with its token ids and position."""
    return pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT_ID)


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each writes Parquet under ``spark.checkpoint.dir`` for the next."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
