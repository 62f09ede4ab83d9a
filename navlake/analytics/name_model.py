"""Predict benchmarks from scheme names, to cover the schemes that no keyword rule matches."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, size, when, zip_with

from navlake.functions.scheme_names import name_words
from navlake.operators.mapping import scheme_benchmarks, scheme_text
from navlake.operators.master import get_latest_schemes
from navlake.session import checkpoint

# Terms are hashed into this many features, which bounds the model size regardless of vocabulary size.
NUM_FEATURES = 2**16
# One in this many labelled schemes is held out to evaluate the model on unseen data.
HOLDOUT_MODULUS = 5


def _unigrams_and_bigrams(words: Column) -> Column:
    """Return the unigrams and bigrams of ``words``. Bigrams distinguish "next 50" from "nifty 50"."""
    next_words = F.slice(words, 2, size(words))
    return concat(
        words,
        zip_with(
            words, next_words, lambda word, next_word: concat_ws(" ", word, next_word)
        ),
    )


def predict_benchmarks(schemes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Predict a benchmark for every scheme code with a naive Bayes model trained on the manually curated mapping.

    ``data_role`` indicates whether the scheme was used for training, held out for testing, or has no ``label_id``.
    """
    data_role = (
        when(col("label_id").isNull(), "unlabelled")
        .when(col("scheme_code") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    labels = scheme_benchmarks(mapping).withColumnRenamed("benchmark_id", "label_id")
    examples = checkpoint(
        get_latest_schemes(schemes, "scheme_name", "scheme_type")
        .join(labels, "scheme_code", "left")
        .withColumn("words", name_words(scheme_text()))
        .select(
            "scheme_code",
            data_role.alias("data_role"),
            "label_id",
            _unigrams_and_bigrams(col("words")).alias("terms"),
        )
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=NUM_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=0.01),
        ]
    )
    train_df = examples.filter(col("data_role") == "train")
    if train_df.isEmpty():
        return examples.drop("terms").withColumn(
            "predicted_id", lit(None).cast("bigint")
        )
    indexer = StringIndexer(inputCol="label_id", outputCol="label").fit(train_df)
    predictions = pipeline.fit(indexer.transform(train_df)).transform(examples)
    decoded = IndexToString(
        inputCol="prediction", outputCol="predicted_id", labels=indexer.labels
    ).transform(predictions)
    return decoded.select(
        "scheme_code", "data_role", "label_id", col("predicted_id").cast("bigint")
    )
