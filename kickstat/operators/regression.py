"""Goals as a weighted sum of scaled features, by ridge regression."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstat.operators.forest import with_features
from kickstat.operators.prepare import KEYS, LABEL

#: Weight of the sum of squared weights beside the sum of squared errors.
PENALTY = 1.0


def fit_ridge(scaled: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Fit on train rows and predict test rows: keys, goals and regression, unrounded.

    MLlib sums the normal equations over all train rows, 19 x 19 numbers, and solves them at once.
    Its objective is the mean of half the squared errors of goals in units of their deviation, so the
    penalty is given in those terms.
    """
    train = with_features(scaled.where(F.col("split") == "train")).select("features", LABEL)
    rows, deviation = train.agg(F.count("*"), F.stddev_pop(LABEL)).first()
    model = LinearRegression(labelCol=LABEL, predictionCol="regression", solver="normal",
                             regParam=penalty * deviation / rows, standardization=False).fit(train)
    return model.transform(with_features(scaled.where(F.col("split") == "test"))).select(
        *KEYS, LABEL, "regression")
