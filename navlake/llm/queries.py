"""Entry points that run the corpus operators with production settings, given a Spark session and a data directory.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from navlake.llm.decontamination import flag_contaminated
from navlake.llm.jaccard_join import JoinSettings, jaccard_components
from navlake.llm.language import identify_language, train_language_model
from navlake.llm.licenses import scan_licenses
from navlake.llm.packing import pack_documents
from navlake.llm.quality_classifier import score_quality, train_quality_model
from navlake.llm.quality_rules import (
    BASE_POLICY,
    MEASUREMENTS,
    apply_policy,
    build_ledger,
    rule_ablations,
)
from navlake.llm.substring_dedup import remove_repeats
from navlake.llm.texts import WHITE_SPACE
from navlake.llm.toxicity import score_toxicity, train_toxicity_model
from navlake.llm.warc import (
    OPAQUE_SUFFIX,
    chunk_pages,
    list_records,
    read_warc,
    write_warc,
)
from navlake.session import new_scratch_path

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold, assigned by the CRC32 of ``doc_id``. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "rejected", "entropy"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component, using a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"),
        JoinSettings(shingle_words=4, threshold=0.85),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the best match in separate columns."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license_id", "category", "dice", "licenses")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and find toxic passages. The 20% marked ``held_out`` are not used in training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", _predicted_label(0.5), "passages"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the k-NN classifier. The 20% marked ``held_out`` are not used in training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out, "score", _predicted_label(0.3), "nearest_similarity"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measurements, failure bits, and pass/fail results under the base and current policies."""
    ledger = apply_policy(build_ledger(read_table(spark, data_dir, "documents")))
    base_failed = (~BASE_POLICY.keeps(col("failure_bits"))).alias("base_failed")
    policy_columns = [base_failed, "kept", "failure_bits", "policy_version"]
    return ledger.select(
        "doc_id", *MEASUREMENTS[:5], *policy_columns, *MEASUREMENTS[5:]
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents and words each rule filters out under each policy."""
    return rule_ablations(build_ledger(read_table(spark, data_dir, "documents")))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ words against earlier documents; return removed spans and a digest of the rest."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized = trim(
        regexp_replace("kept_text", rf"{WHITE_SPACE}{{2,}}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized, 256).alias("kept_sha256"),
        "removed_spans",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited, and locate the matches."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", size("leaks").alias("n_leaks"), "leaks"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages under ``spark.checkpoint.dir``, each payload once, and list what the archives hold."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(
        chunk_pages(read_table(spark, data_dir, "pages"), datetime.now(UTC)),
        archive_dir,
        OPAQUE_SUFFIX,
    )
    records = list_records(read_warc(spark, archive_dir))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )
