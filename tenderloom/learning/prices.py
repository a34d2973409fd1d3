"""Contract price estimation.

Category, procedure and duration have multiplicative effects on price, so the model is a ridge regression on log
price, with one coefficient per categorical value. Feature hashing gives even the rarest value a coefficient without
building a vocabulary.
"""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.learning.holdout import is_held_out
from tenderloom.plans.contracts import contracts
from tenderloom.storage.scratch import stage

_RIDGE_PENALTY = 0.001
_TOLERANCE = 1e-4


def estimate_prices(df: DataFrame, num_features: int = 1 << 16) -> DataFrame:
    """Return `actual_price` and `predicted_price` for held-out contracts and those without a positive price.

    Set `num_features` well above the number of distinct categorical values to keep hash collisions rare.
    """
    features = {
        "division": F.col("division"),
        "procedure": F.col("tipoprocedimento"),
        "type": F.col("tipocontrato"),
        "duration": F.floor(2 * F.log2("duration")),
    }
    terms = F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in features.items())
    )
    contracts_df = contracts(
        df, "price", "division", "tipoprocedimento", "tipocontrato", "duration"
    )
    examples_df = stage(
        contracts_df.select(
            "idcontrato", F.col("price").alias("actual_price"), terms.alias("traits")
        )
    )
    is_training = F.coalesce(F.col("actual_price") > 0, F.lit(False)) & ~is_held_out()
    train_df = examples_df.filter(is_training)
    inference_df = examples_df.filter(~is_training)

    if train_df.isEmpty():
        inference_df = inference_df.withColumn("prediction", F.lit(None).cast("double"))
    else:
        # Least squares depends only on the count and mean label of contracts with identical features, so
        # pre-aggregate them and let each solver iteration read one weighted row per feature combination.
        agg_df = train_df.groupBy("traits").agg(
            F.avg(F.ln("actual_price")).alias("label"), F.count("*").alias("weight")
        )
        encoder = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=num_features
        )
        regression = LinearRegression(
            regParam=_RIDGE_PENALTY, weightCol="weight", solver="l-bfgs", tol=_TOLERANCE
        )
        inference_df = regression.fit(encoder.transform(stage(agg_df))).transform(
            encoder.transform(inference_df)
        )
    return inference_df.select(
        "idcontrato", "actual_price", F.exp("prediction").alias("predicted_price")
    )


def mean_log_error(estimates_df: DataFrame) -> float | None:
    """Return the mean absolute error of the log price, over contracts with a positive actual price."""
    return estimates_df.agg(
        F.avg(F.abs(F.ln("predicted_price") - F.ln("actual_price")))
    ).first()[0]
