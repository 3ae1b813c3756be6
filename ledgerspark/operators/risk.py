"""Return risk: which sales lines are likely to come back.

A logistic regression (Spark ML, trained with distributed gradient
aggregation) learns from lines dated before a cut-off whose return flag is
known, using only what is known at sale time: category, segment, payment
method, discount level, units, unit price and file month. Every line of the
view is then scored, null-flag lines included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("product_category", "customer_segment", "payment_method", "discount_level", "month_level")
NUMERIC = ("discount", "log_units", "log_price")


def _features(view: DataFrame) -> DataFrame:
    return view.select(
        "transaction_id",
        "source_file",
        "txn_date",
        F.col("return_flag").cast("double").alias("label"),
        *[F.col(c) for c in CATEGORICAL[:3]],
        F.col("discount_pct").cast("string").alias("discount_level"),
        F.col("month").cast("string").alias("month_level"),
        F.coalesce(F.col("discount_pct").cast("double"), F.lit(0.0)).alias("discount"),
        F.log1p(F.coalesce(F.col("units_sold").cast("double"), F.lit(0.0))).alias("log_units"),
        F.log1p(F.greatest(F.coalesce(F.col("unit_price").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
            "log_price"
        ),
    )


def return_risk_pipeline(reg_param: float = 0.01) -> Pipeline:
    """The feature and model stages, unfitted."""
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*encoded, *NUMERIC], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=reg_param, elasticNetParam=0.0),
        ]
    )


def return_risk_model(view: DataFrame, *, train_before: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Scores every line of the view with a return probability learned from earlier labelled lines."""
    data = _features(view)
    train = data.filter((F.col("txn_date") < F.lit(train_before)) & F.col("label").isNotNull())
    model = return_risk_pipeline().fit(train)
    scored = model.transform(data)
    return scored.select(
        "transaction_id",
        "source_file",
        vector_to_array("probability")[1].alias("return_probability"),
    )
