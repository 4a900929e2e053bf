"""MLlib helpers shared by the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that meet ``condition``, treating null as false."""
    return count_if(condition) / count("*")


def assemble_features(df: DataFrame, features: Sequence[Column | str]) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects."""
    return df.withColumn(
        "features", array_to_vector(array(*features).cast("array<double>"))
    )


def predict_probability(
    train_df: DataFrame,
    label: str,
    df: DataFrame,
    features: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Fit logistic regression on ``train_df`` and add the probability of ``label`` to ``df``.

    ``label`` is a boolean column. If either class is missing from the training data, no feature
    weights can be learned, and all rows get the same smoothed base rate.
    """
    total, positives = train_df.agg(count("*"), count_if(label)).first()
    if positives in (0, total):
        return df.withColumn(output_col, lit((positives + 1) / (total + 2)))
    assembled = assemble_features(train_df, features).withColumn(
        "label", col(label).cast("double")
    )
    model = LogisticRegression(regParam=0.003, tol=1e-4).fit(assembled)
    probability = vector_to_array(col("probability"))[1].alias(output_col)
    return model.transform(assemble_features(df, features)).select(
        *df.columns, probability
    )
