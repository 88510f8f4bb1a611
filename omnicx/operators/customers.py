"""Customer and contract cleaning: the base of every feature table.

The base has one row per customer-contract pair: customer attributes with
padding stripped, contact details reduced to presence flags, epoch dates
turned into calendar dates with the "no date" marker handled per column,
an age at the analysis date, and the contract attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnicx.functions import (
    age_years,
    epoch_ms_to_date,
    presence_flag,
    sentinel_to_null,
    strip_spaces,
)
from omnicx.spec import (
    CONTACT_FLAGS,
    CONTRACT_PASSTHROUGH,
    CONTRACT_TRIMMED,
    CUSTOMER_DATES,
    CUSTOMER_TRIMMED,
    DEFAULT_SPEC,
    SENTINEL_TO_NULL,
    FeatureSpec,
)

# Column order of the cleaned customer part (after the key).
_CUSTOMER_ORDER = (
    "can_antiguedad", "cod_ayuntamiento", "cod_calle", "cod_cnae_cli", "cod_ent_singular", "cod_gestor_of",
    "cod_grupo_cliente", "cod_idioma_dtf", "cod_moneda_dtf", "cod_multis", "cod_nivel_5", "cod_pais",
    "cod_pais_emi_dco_i", "cod_provincia", "cod_segmento_1", "cod_segmento_2", "cod_segmento_3",
    "cod_segmento_4", "cod_segmento_5", "cod_tip_pfd_imprim", "cod_tip_pfd_mensaj", "cod_usu_verif",
    "cod_version", "desc_tipo_recobro", "mail1", "mail2", "telefono", "fec_alta_cliente",
    "fec_baja_cliente", "fec_nac_cte", "edad", "fec_verificacion", "ind_cli_vulnerable", "ind_cliente_pot",
    "ind_itl_gas", "ind_ofc_vir_cli", "num_hijos",
) + tuple(c for c in CUSTOMER_TRIMMED if c.startswith("tip_"))

CONTRACT_ORDER = CONTRACT_TRIMMED + CONTRACT_PASSTHROUGH + ("ind_facturacion_eltrn",)

# All 73 columns of the customer base, in table order.
BASE_COLUMNS = ("cod_cliente", "cod_contrato") + _CUSTOMER_ORDER + CONTRACT_ORDER

# The 40 columns the base job changes or derives, with the key and label.
BASE_DERIVED_COLUMNS = tuple(
    c for c in BASE_COLUMNS
    if c in CUSTOMER_TRIMMED or c in CONTRACT_TRIMMED or c in CUSTOMER_DATES
    or c in ("cod_cliente", "cod_contrato", "mail1", "mail2", "telefono", "edad", "ind_facturacion_eltrn")
)

# Text columns of the base, in table order (categorical model inputs).
BASE_STRING_COLUMNS = tuple(
    c for c in BASE_COLUMNS
    if c in CUSTOMER_TRIMMED or c in CONTRACT_TRIMMED or c in CONTRACT_PASSTHROUGH
    or c in ("cod_gestor_of", "cod_idioma_dtf", "cod_multis", "cod_nivel_5", "cod_pais_emi_dco_i",
             "cod_usu_verif", "desc_tipo_recobro", "ind_cli_vulnerable", "ind_cliente_pot", "ind_itl_gas",
             "ind_ofc_vir_cli")
)


def customer_date_columns(spec: FeatureSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """The four customer dates as UTC dates, plus the age at `spec.as_of`."""
    out: dict[str, Column] = {}
    for c in CUSTOMER_DATES:
        raw = F.col(c)
        if c in SENTINEL_TO_NULL:
            raw = sentinel_to_null(raw, spec.no_date_ms)
        out[c] = epoch_ms_to_date(raw)
    out["edad"] = age_years(out["fec_nac_cte"], spec.as_of)
    return out


def customer_dates_and_age(customers: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per customer row: the four dates as calendar dates and the age."""
    d = customer_date_columns(spec)
    return customers.select(
        "cod_cliente", d["fec_alta_cliente"].alias("fec_alta_cliente"),
        d["fec_verificacion"].alias("fec_verificacion"), d["fec_baja_cliente"].alias("fec_baja_cliente"),
        d["fec_nac_cte"].alias("fec_nac_cte"), d["edad"].alias("edad"))


def contact_presence_flags(customers: DataFrame) -> DataFrame:
    """Per customer row: 0/1 presence flags instead of raw contact details."""
    return customers.select("cod_cliente", *[presence_flag(src).alias(dst) for src, dst in CONTACT_FLAGS])



def trim_customer_codes(customers: DataFrame) -> DataFrame:
    """Per customer row: the key and the 21 code columns without padding."""
    return customers.select("cod_cliente", *[strip_spaces(c).alias(c) for c in CUSTOMER_TRIMMED])


def clean_customers(customers: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Cleaned customer part of the base, one row per distinct cleaned row.

    The distinct and the later join shuffle separately. Clustering by
    customer id first would save the small customer table one shuffle, but
    a user-requested partitioning keeps adaptive execution from splitting a
    customer that owns a large share of contracts in the join.
    """
    dates = customer_date_columns(spec)
    flags = dict((dst, presence_flag(src)) for src, dst in CONTACT_FLAGS)
    cols = [F.col("cod_cliente")]
    for c in _CUSTOMER_ORDER:
        if c in dates:
            cols.append(dates[c].alias(c))
        elif c in flags:
            cols.append(flags[c].alias(c))
        elif c in CUSTOMER_TRIMMED:
            cols.append(strip_spaces(c).alias(c))
        else:
            cols.append(F.col(c))
    return customers.select(*cols).distinct()


def clean_contracts(contracts: DataFrame) -> DataFrame:
    """Contract part of the base with its code columns stripped."""
    return contracts.select(
        "cod_cliente", "cod_contrato",
        *[strip_spaces(c).alias(c) if c in CONTRACT_TRIMMED else F.col(c) for c in CONTRACT_ORDER])


def customer_base(customers: DataFrame, contracts: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """All 73 base columns: one row per (distinct customer row, contract) pair.

    Contracts are unique by id, so after de-duplicating the cleaned customer
    rows the join produces distinct rows. Customers without contracts and
    contracts of unknown customers are dropped (inner join).
    """
    joined = clean_customers(customers, spec).join(clean_contracts(contracts), "cod_cliente", "inner")
    return joined.select(*BASE_COLUMNS)
