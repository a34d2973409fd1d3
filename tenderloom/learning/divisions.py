"""Predict a contract's CPV division from its description with a naive Bayes classifier."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import null_to_blank, words
from tenderloom.learning.holdout import is_held_out
from tenderloom.plans.contracts import contracts
from tenderloom.storage.scratch import stage

# Feature hashing fixes the model at this many weights for each of at most 100 divisions, regardless of vocabulary size.
_WORD_BUCKETS = 2**15
# Most buckets are empty, so the default smoothing of 1 would dominate the term counts of a small division.
_SMOOTHING = 0.01


def predict_divisions(rows: DataFrame) -> DataFrame:
    """Return `actual_division`, `predicted_division` and `confidence` for holdout and unlabelled contracts."""
    # Strip digits, because lot and case numbers say nothing about what was bought.
    description = F.regexp_replace(null_to_blank("objectocontrato"), "[0-9]+", " ")
    contract_rows = contracts(rows, "division", "objectocontrato").withColumnRenamed(
        "division", "actual_division"
    )
    examples = stage(
        contract_rows.select(
            "idcontrato", "actual_division", words(description).alias("words")
        )
    )
    is_training = F.isnotnull("actual_division") & ~is_held_out()
    training_rows = examples.filter(is_training)
    scoring_rows = examples.filter(~is_training)

    indexer = StringIndexer(
        inputCol="actual_division", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_rows)
    if indexer.labels:
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS
        )
        model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=_SMOOTHING)]).fit(
            indexer.transform(training_rows)
        )
        scoring_rows = model.transform(scoring_rows)
        division = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
        confidence = F.array_max(vector_to_array(F.col("probability")))
    else:
        division = F.lit(None).cast("string")
        confidence = F.lit(None).cast("double")
    return scoring_rows.select(
        "idcontrato",
        "actual_division",
        division.alias("predicted_division"),
        confidence.alias("confidence"),
    )


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of correct predictions among contracts with a known division."""
    return predictions.agg(
        F.avg((F.col("predicted_division") == F.col("actual_division")).cast("int"))
    ).first()[0]
