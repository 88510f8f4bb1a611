"""Which customers will phone soon, learnt from what was known of them at a cut-off date.

Facts are reduced to one row per contact, session, claim or invoice before they
are counted per customer, so a customer with a large share of all rows is spread
over many tasks.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnicx.operators.features import FeaturePrep
from omnicx.operators.timeline import DAY
from omnicx.plans import datasets as ds
from omnicx.sources import tables
from omnicx.spec import DEFAULT_SPEC, FeatureSpec

#: Facts are counted over so many days before the cut-off, and over the whole time before it.
RECENT_DAYS = (30, 90, 365)
ATTRIBUTES = ("edad", "can_antiguedad", "mail1", "mail2", "telefono", "ind_facturacion_eltrn")
CATEGORIES = ("cod_segmento_1", "tip_cliente", "tip_clase_cli", "tip_mercado_venta", "tip_tarifa_boe")
ROWS_PER_TASK = 200_000


def _before(facts: DataFrame, customer: str, name: str, cutoff: int) -> DataFrame:
    """Per customer: how many facts (customer, at) lie before the cut-off, by period, and the days since the latest."""
    age = F.lit(cutoff) - F.col("at")
    counts = [F.log1p(F.count_if(age <= d * DAY)).alias(f"{name}_{d}") for d in RECENT_DAYS]
    return (facts.where(age > 0).groupBy(customer)
            .agg(*counts, F.log1p(F.count("*")).alias(f"{name}_all"), F.log1p(F.min(age) / DAY).alias(f"{name}_latest")))


def customer_history(base: DataFrame, action_rows: DataFrame, events: DataFrame, claims: DataFrame, invoices: DataFrame,
                     cutoff: dt.date, days: int = 90, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per customer: attributes, counts of facts before `cutoff`, and `label`.

    The label is 1.0 if the customer has a phone contact from the start of
    `cutoff` (UTC) until `days` later, that instant excluded, else 0.0.
    """
    customer, visitor = spec.keys[0], spec.web_keys[0]
    start = (cutoff - dt.date(1970, 1, 1)).days * DAY

    def once(rows: DataFrame, who: str, number: str, at: Column) -> DataFrame:
        return (rows.where(F.col(who).isNotNull() & F.col(number).isNotNull())
                .groupBy(F.col(who).alias(customer), number).agg(F.min(at).alias("at")))

    at = F.unix_micros("feh_fecha_hora")
    # Contacts from the cut-off on are for the label alone.
    contacts = tables.stored(action_rows.where(at < start + days * DAY).groupBy(customer, "cod_interac_cli", at.alias("at"))
                             .agg(F.max(F.col("cod_llamada").isNotNull()).alias("phone")), "dated-contacts")
    earlier, calls = contacts.where(F.col("at") < start), contacts.where("phone")
    facts = {
        "contacts": once(earlier, customer, "cod_interac_cli", F.col("at")),
        "calls": once(earlier.where("phone"), customer, "cod_interac_cli", F.col("at")),
        "sessions": once(events, visitor, "session_id", F.col("fecha_evento") * 1000),
        "claims": once(claims, customer, "num_reclamacion", F.unix_micros("fec_reclamacion")),
        "invoices": once(invoices, customer, "num_factura", F.unix_date("fec_emision").cast("long") * DAY),
    }
    rows = base.groupBy(customer).agg(F.log1p(F.count_distinct(spec.keys[1])).alias("contracts"), *[F.max(F.col(c).cast("double")).alias(c) for c in ATTRIBUTES],
                                      *[F.min(c).alias(c) for c in CATEGORIES])
    for name, df in facts.items():
        rows = rows.join(_before(df, customer, name, start), customer, "left")
    rows = rows.na.fill(0.0, [f"{name}_{d}" for name in facts for d in (*RECENT_DAYS, "all")])
    phoned = calls.where(F.col("at") >= start).select(customer, F.lit(1.0).alias("label")).distinct()
    return rows.join(phoned, customer, "left").na.fill(0.0, ["label"])


def forecast(history: DataFrame, seed: int = ds.DEFAULT_SEED, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """(customer, conjunto, label, score): the chance of a phone contact, learnt from the training customers.

    Without training customers every score is 0. The training rows are dealt to
    tasks by customer alone, so other customers don't change the model.
    """
    customer = spec.keys[0]
    rows = tables.stored(ds.split_by_customer(history, seed), "customer-history")
    train = rows.where("conjunto = 'train'")
    size = train.count()
    if not size:
        return rows.select(customer, "conjunto", "label", F.lit(0.0).alias("score"))
    train = tables.stored(train.repartition(math.ceil(size / ROWS_PER_TASK), customer).sortWithinPartitions(customer), "training-customers")
    numeric = [c for c in history.columns if c not in (customer, "label", *CATEGORIES)]
    prep = FeaturePrep(numeric, CATEGORIES).fit(train)
    model = LogisticRegression(maxIter=100, regParam=0.01).fit(prep.transform(train))
    return model.transform(prep.transform(rows)).select(customer, "conjunto", "label", vector_to_array("probability")[1].alias("score"))
