"""Labelled, class-balanced data sets for the two prediction tasks, and their split.

E-billing: does a customer-contract pair receive electronic invoices?
Complaint channel: did a complaint action arrive through the web?
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicx.operators.actions import ACTION_COLUMNS
from omnicx.operators.sampling import assign_split, undersample
from omnicx.spec import DEFAULT_SPEC, FeatureSpec

EBILLING = "facturacion_electronica"
COMPLAINT_CHANNEL = "canal_queja"
EBILLING_LABEL = "ind_facturacion_eltrn"
COMPLAINT_CATEGORY = "QuejasReclamaciones"
DEFAULT_SEED = 20190401


def ebilling_dataset(customer_table: DataFrame, n: int = 150_000, seed: int = DEFAULT_SEED,
                     spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Customer-table rows labelled by e-billing, min(n, minority) rows per class."""
    labelled = (customer_table.withColumn("label", F.col(EBILLING_LABEL).cast("double"))
                .where(F.col("label").isNotNull()))
    return undersample(labelled, "label", n, list(spec.keys), seed)


def complaint_channel_dataset(action_rows: DataFrame, n: int = 90_000, seed: int = DEFAULT_SEED,
                              spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Complaint actions with a known channel, labelled 1.0 for exactly the web code, balanced."""
    complaints = action_rows.where((F.col("tipo") == F.lit(COMPLAINT_CATEGORY)) & F.col("tip_canal").isNotNull())
    labelled = complaints.withColumn("label", (F.col("tip_canal") == F.lit(spec.web_channel)).cast("double"))
    row_values = [F.col(c) for c in list(ACTION_COLUMNS) + list(spec.keys)]
    return undersample(labelled, "label", n, row_values, seed)


def split_by_customer(dataset: DataFrame, seed: int = DEFAULT_SEED, train_share: float = 0.7,
                      key: str = "cod_cliente") -> DataFrame:
    """Adds `conjunto` ('train' or 'validation'); all rows of a customer fall on one side."""
    return assign_split(dataset, key, seed, train_share)
