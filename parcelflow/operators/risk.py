"""How likely a booking is to miss its promise, judged from the booking alone.

A logistic regression over the booking's categories, fitted to all deliveries of the training part. Every
category keeps its own place for NULL and for values it has never seen, which then add nothing, so a
score is always there. The penalty keeps rare categories close to the average.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions import guarantee_flag
from parcelflow.schemas import SHIPMENT_ID

#: Months before the open one that are scored and never learnt from.
HOLDOUT_MONTHS = 12
PENALTY = 0.01
_FEATURES = ("tier", "region", "customer", "guaranteed", "weekday", "afternoon", "promised_days", "season")


def booking_features(bookings: DataFrame) -> DataFrame:
    """The booking's categories as text, NULL where the booking lacks them."""
    days = F.datediff("promised_delivery_date", "booking_timestamp")
    values = {
        "tier": F.col("service_tier"), "region": F.col("region"), "customer": F.col("customer_type"), "guaranteed": guarantee_flag(F.col("is_guaranteed").cast("string")),
        "weekday": F.weekday("booking_timestamp"), "afternoon": F.hour("booking_timestamp") >= 15, "promised_days": F.least(days, F.lit(7)), "season": F.quarter("booking_timestamp"),
    }
    return bookings.select("*", *(value.cast("string").alias(f"_{name}") for name, value in values.items()))


def breach_risk(fact: DataFrame, months: int = HOLDOUT_MONTHS) -> DataFrame:
    """``breach_probability`` of the delivered bookings in the last ``months`` before the open month, learnt
    from the delivered bookings before them. Without any of those it is 0.5."""
    opened = F.broadcast(fact.agg(F.trunc(F.max("booking_timestamp"), "month").alias("_open")))
    known = fact.where("is_breached IS NOT NULL").crossJoin(opened).where(F.col("booking_timestamp") < F.col("_open"))
    rows = booking_features(known).withColumn("_holdout", F.col("booking_timestamp") >= F.add_months("_open", -months)).withColumn("_label", F.col("is_breached").cast("double"))
    train, test = rows.where("NOT _holdout"), rows.where("_holdout").select(SHIPMENT_ID, "is_breached", *(f"_{n}" for n in _FEATURES))
    if train.isEmpty():
        return test.select(SHIPMENT_ID, "is_breached", F.lit(0.5).alias("breach_probability"))
    names = [f"_{n}" for n in _FEATURES]
    stages = [
        StringIndexer(inputCols=names, outputCols=[f"{n}_i" for n in names], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{n}_i" for n in names], outputCols=[f"{n}_v" for n in names], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{n}_v" for n in names], outputCol="_features"),
    ]
    encoder = Pipeline(stages=stages).fit(train)
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=PENALTY, standardization=False).fit(encoder.transform(train))
    # A fitted binary model holds its Spark session, which can't be sent to tasks once the session has a job
    # tag or an observation. So only the weights go there.
    weights = F.lit([float(w) for w in model.coefficients.toArray()])
    parts = F.zip_with(vector_to_array("_features"), weights, lambda value, weight: value * weight)
    margin = F.aggregate(parts, F.lit(0.0), lambda total, part: total + part) + F.lit(float(model.intercept))
    return encoder.transform(test).select(SHIPMENT_ID, "is_breached", (1 / (1 + F.exp(-margin))).alias("breach_probability"))
