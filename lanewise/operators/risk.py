"""Late-delivery risk of orders at the moment of purchase, learnt from orders delivered before."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ["customer_state", "seller_state", "category", "weekday"]
AMOUNTS = ["price", "freight", "items", "promised_days", "hour"]


def placed_orders(master: DataFrame, catalog: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per order: what is known when it is placed, and its purchase time, delivery time and is_late.

    Of several sellers or products the first state and category by name stand for the order.
    """
    lines = master.join(merchants.select("seller_id", "seller_state"), "seller_id", "left") \
        .join(catalog.select("product_id", "product_category_name"), "product_id", "left")
    bought = F.col("order_purchase_timestamp")
    known = {
        "customer_state": F.first("customer_state"), "seller_state": F.min("seller_state"), "category": F.min("product_category_name"),
        "price": F.sum("price"), "freight": F.sum("freight_value"), "items": F.count("*").cast("double"),
        "promised_days": F.first("estimated_lead_time_days").cast("double"),
    }
    orders = lines.groupBy("order_id").agg(
        F.first(bought).alias("bought"), F.first("order_delivered_customer_date").alias("delivered"), F.first("is_late").alias("is_late"),
        *[c.alias(name) for name, c in known.items()])
    return orders.withColumns({"weekday": F.date_format("bought", "E"), "hour": F.hour("bought").cast("double")}) \
        .fillna("unknown", LABELS).fillna(0.0, AMOUNTS)


def fit(orders: DataFrame) -> PipelineModel:
    """Logistic regression on :func:`placed_orders`; labels not seen in training share one place."""
    formula = RFormula(formula=f"is_late ~ {' + '.join(LABELS + AMOUNTS)}", handleInvalid="keep")
    return Pipeline(stages=[formula, LogisticRegression(regParam=0.01)]).fit(orders)


def late_probability(orders: DataFrame, model: PipelineModel) -> DataFrame:
    told = model.transform(orders.drop("is_late"))
    return told.select("order_id", F.get(vector_to_array("probability"), F.lit(1)).alias("late_probability"))
