"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_get,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from navlake.llm.texts import SLICE_BYTES, release_memory, slice_by_bytes
from navlake.session import checkpoint

# Called once per task to create a function that maps each slice of texts to named output columns.
TextFunctionFactory = Callable[[], Callable[..., Mapping[str, object]]]

# Broadcast threshold for document annotations. Above it, a bitmap filter of at most this size is broadcast instead.
LARGEST_BROADCAST_BYTES = 32 << 20
_MAX_BITMAP_BITS = 8 * LARGEST_BROADCAST_BYTES
ROW_KEY = "row_key struct<anonymous: boolean, doc_id: bigint, variant: bigint>"
ROW_KEY_BYTES = 96


class _PickleByValue:
    """Pickles ``value`` with its class definitions so executors do not need this package. Unpickles as ``value``."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def sanitize_text(column: str = "text") -> Column:
    """Return ``column`` as ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def row_key() -> Column:
    """Build a join key that identifies documents despite null or duplicate ids. It sorts by ``doc_id``, nulls last."""
    doc_id = col("doc_id").cast("bigint")
    fields = [
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("variant"),
    ]
    return struct(*fields).alias("row_key")


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def _split_by_bitmap(
    df: DataFrame, annotations: DataFrame, key: str, num_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``annotations`` and rows that cannot, using a broadcast key-hash bitmap."""
    bit = pmod(xxhash64(key), num_bits) + 1
    bucket_col = temp_column_name()
    bitmap_col = temp_column_name()
    bucket_number = bitmap_bucket_number(bit).alias(bucket_col)
    bit_position = bitmap_bit_position(bit)
    bitmaps = annotations.groupBy(bucket_number).agg(
        bitmap_construct_agg(bit_position).alias(bitmap_col)
    )
    byte = conv(
        F.hex(substring(bitmap_col, (bit_position / 8).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_set = bit_get(byte, (bit_position % 8).cast("int")).eqNullSafe(1)
    joined = df.select("*", bucket_number).join(broadcast(bitmaps), bucket_col, "left")
    return joined.where(is_set).drop(bucket_col, bitmap_col), joined.where(
        ~is_set
    ).drop(bucket_col, bitmap_col)


def join_by_row_key(
    docs: DataFrame, annotations: DataFrame, size_bytes: int, how: str = "left"
) -> DataFrame:
    """Join documents to ``annotations``, which has one row per ``row_key`` and a measured size of ``size_bytes``.

    If the annotations are too large to broadcast, a bitmap prefilter limits the shuffle to documents that may match.
    """
    key = temp_column_name()
    keyed_docs = docs.withColumn(key, row_key())
    annotations = annotations.withColumnRenamed("row_key", key)
    if size_bytes <= LARGEST_BROADCAST_BYTES:
        return keyed_docs.join(broadcast(annotations), key, how).drop(key)
    candidates, unmatched = _split_by_bitmap(
        keyed_docs, annotations, key, min(size_bytes, _MAX_BITMAP_BITS)
    )
    joined = candidates.join(annotations, key, how).drop(key)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched.drop(key), allowMissingColumns=True)
    )


def annotate(
    docs: DataFrame,
    factory: TextFunctionFactory,
    schema: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns with an Arrow UDF over the text and ``extra_cols``. Other columns stay in the JVM."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_fn = factory()
        for batch in batches:
            inputs = batch.flatten()
            for row_slice in slice_by_bytes(inputs[0], slice_bytes):
                columns = text_fn(*(column[row_slice] for column in inputs))
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )
        release_memory()

    # Mark the UDF nondeterministic so Spark does not evaluate it a second time for a filter on its result.
    udf = arrow_udf(compute, result_type).asNondeterministic()
    result_col = temp_column_name()
    annotated = docs.withColumn(result_col, udf(struct(sanitize_text(), *extra_cols)))
    return annotated.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return ``text, label`` for up to ``max_documents`` labelled documents, sampled deterministically by id hash.

    Labels with a null id or value are ignored. Rows are deduplicated by id, keeping the minimum text, and then by text.
    The output label is 1 if any of the corresponding input labels is positive, and 0 otherwise.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col(label_col).isNotNull())
    per_id = valid_labels.groupBy("doc_id").agg(
        F.max((col(label_col).cast("int") > 0).cast("int")).alias("label")
    )
    sampled_labels = per_id.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    labelled_docs = docs.select("doc_id", sanitize_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled_docs.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    return checkpoint(deduplicated.groupBy("text").agg(F.max("label").alias("label")))
