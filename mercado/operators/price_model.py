"""A linear model of a sale's net price, learned with Spark and stored for later sales.

Products of quantity, unit price and discount are inputs of their own, so the
model can express how a discount works. Where prices follow the rule it finds
that rule; a sale far from its prediction then points at a wrong price.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.operators.features import TARGET

#: Model inputs as expressions over the model table; a missing value counts as 0.
INPUTS = {
    "in_quantity": "Quantity",
    "in_price": "UnitPrice",
    "in_gross": "Quantity * UnitPrice",
    "in_discount": "Quantity * UnitPrice * Discount",
    "in_weekend": "Weekend",
    "in_experience": "YearsExperience",
}


def fit(rows: DataFrame) -> PipelineModel:
    """Learn the net price from the rows of the model table that have one."""
    derived = ", ".join(f"coalesce(double({e}), 0.0) AS {name}" for name, e in INPUTS.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {derived} FROM __THIS__"),
        VectorAssembler(inputCols=list(INPUTS), outputCol="inputs"),
        LinearRegression(featuresCol="inputs", labelCol=TARGET, predictionCol="prediction", solver="normal"),
    ]
    return Pipeline(stages=stages).fit(rows.where(F.col(TARGET).isNotNull()))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` of the model table with a ``prediction`` of the net price."""
    return model.transform(rows).drop("inputs", *INPUTS)
