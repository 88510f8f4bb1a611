"""Per-pair aggregates of billing and claims over all history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def invoice_mean(invoices: DataFrame, keys=("cod_cliente", "cod_contrato"), amount: str = "imp_total_factu") -> DataFrame:
    """Mean invoice amount per pair, exact in decimal (decimal(22,6) for decimal(18,2) input).

    Every stored row counts, repeats and rectifying invoices included; NULL
    amounts are ignored. The aggregate combines partially on the map side,
    so a customer holding a large share of invoices does not hot-spot a task.
    """
    return invoices.groupBy(*keys).agg(F.avg(amount).alias("importe_medio"))


def claim_count(claims: DataFrame, keys=("cod_cliente", "cod_contrato"), claim_id: str = "num_reclamacion") -> DataFrame:
    """Number of distinct non-NULL claim ids per pair (0 when all are NULL)."""
    return claims.groupBy(*keys).agg(F.count_distinct(claim_id).alias("reclamaciones"))
