"""Predict a journal line's category from its text and amount."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    log,
    signum,
)

from ledgerloom.functions.labels import words
from ledgerloom.storage.scratch import materialize


def suggest_categories(
    actuals: DataFrame, trained_before: date, num_features: int = 2**14
) -> DataFrame:
    """Train on mapped lines dated before `trained_before` and predict a category for all others.

    The naive Bayes model excludes the account from its features because it must classify lines on
    unmapped accounts. Later mapped lines keep their `known_category` for evaluating accuracy.
    """
    is_training = (col("category") != "") & (col("date") < trained_before)
    lines = materialize(
        actuals.select(
            "id",
            "category",
            is_training.eqNullSafe(True).alias("trains"),
            "name",
            "balance",
        )
        .distinct()
        .select("id", "category", "trains", _extract_features().alias("tokens"))
    )
    training_df = lines.filter("trains")
    scoring_df = lines.filter("NOT trains")
    base_cols = ["id", col("category").alias("known_category")]
    if training_df.isEmpty():
        placeholder_cols = [
            lit("").alias("suggested_category"),
            lit(0.0).alias("confidence"),
        ]
        return training_df.select(*base_cols, *placeholder_cols)

    indexer = StringIndexer(inputCol="category", outputCol="label")
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    model = Pipeline(stages=[indexer, hashing_tf, NaiveBayes(smoothing=0.01)]).fit(
        training_df
    )
    categories = lit(model.stages[0].labels)
    return model.transform(scoring_df.select(*base_cols, "tokens")).select(
        "id",
        "known_category",
        get(categories, col("prediction").cast("int")).alias("suggested_category"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def _extract_features() -> Column:
    """Return the name's tokens, plus the balance sign crossed with first token and magnitude."""
    sign = signum("balance")
    return concat(
        words(),
        array(
            concat_ws(":", lit("first"), sign, get(words(), 0)),
            concat_ws(":", lit("size"), sign, floor(log(4.0, F.abs("balance")))),
        ),
    )
