"""Declared column types of the eight raw sources.

Columns are read by name with these types; extra columns in a source are
ignored. A missing column, or one whose stored type cannot be widened to the
declared one without loss, fails the load with the source and column named.
"""

from __future__ import annotations

from pyspark.sql import types as T

from omnicx.spec import (
    CONTRACT_PASSTHROUGH,
    CONTRACT_TRIMMED,
    CUSTOMER_DATES,
    CUSTOMER_TRIMMED,
)

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
TS = T.TimestampType()
MONEY = T.DecimalType(18, 2)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _struct(
    [("cod_cliente", L)]
    + [(c, I) for c in ("can_antiguedad", "cod_ayuntamiento")]
    + [("cod_calle", L), ("cod_cnae_cli", S), ("cod_ent_singular", I)]
    + [(c, S) for c in ("cod_gestor_of", "cod_grupo_cliente", "cod_idioma_dtf", "cod_moneda_dtf",
                        "cod_multis", "cod_nivel_5", "cod_pais", "cod_pais_emi_dco_i")]
    + [("cod_provincia", I)]
    + [(c, S) for c in ("cod_segmento_1", "cod_segmento_2", "cod_segmento_3", "cod_segmento_4",
                        "cod_segmento_5", "cod_tip_pfd_imprim", "cod_tip_pfd_mensaj", "cod_usu_verif")]
    + [("cod_version", I), ("desc_tipo_recobro", S), ("dir_email", S), ("dir_email_2", S)]
    + [(c, L) for c in CUSTOMER_DATES]
    + [(c, S) for c in ("ind_cli_vulnerable", "ind_cliente_pot", "ind_itl_gas", "ind_ofc_vir_cli")]
    + [("num_hijos", I), ("num_telefono", S)]
    + [(c, S) for c in CUSTOMER_TRIMMED if c.startswith("tip_")]
)

CONTRACTS = _struct(
    [("cod_contrato", L), ("cod_cliente", L), ("ind_facturacion_eltrn", I)]
    + [(c, S) for c in CONTRACT_TRIMMED + CONTRACT_PASSTHROUGH]
)

INVOICES = _struct([
    ("num_factura", L), ("cod_cliente", L), ("cod_contrato", L), ("fec_emision", D),
    ("imp_total_factu", MONEY), ("tip_factura", S),
])

CLAIMS = _struct([
    ("num_reclamacion", L), ("cod_cliente", L), ("cod_contrato", L), ("fec_reclamacion", TS),
    ("tip_estado", S), ("des_motivo", S),
])

WEB_EVENTS = _struct([
    ("cliente", L), ("contrato", L), ("session_id", S), ("url", S), ("fecha_evento", L),
])

DAILY_SESSIONS = _struct([
    ("cliente", L), ("contrato", L), ("year", I), ("month", I), ("day", I), ("sesiones", L),
])

INTERACTIONS = _struct([
    ("cod_interac_cli", S), ("cod_llamada", S), ("tip_canal", S), ("feh_fecha_hora", TS),
    ("cod_ident_canal", S),
])

ACTIONS = _struct([
    ("cod_accion_cliente", L), ("cod_interac_cli", S), ("cod_entidad", S), ("cod_clave_entidad", S),
    ("cod_subtip_acc_cli", S), ("feh_fecha_alta", TS), ("feh_fecha_modif", TS), ("cod_usuario", S),
    ("cod_cla_ent_adicio", S), ("cod_mot_acc_cli", S), ("cod_tip_acc_cli", S), ("cod_accion_usuario", S),
    ("tip_cer_accion", S), ("cod_mdo_ala_acc", S), ("cod_sociedad", S), ("des_comentario", S),
    ("fec_carga", D),
])

MODEL_SCORES = _struct([
    ("id_puntuacion", L), ("tarea", S), ("modelo", S), ("cod_cliente", L), ("label", T.DoubleType()),
    ("prediction", T.DoubleType()), ("score", T.DoubleType()),
])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "contracts": CONTRACTS,
    "invoices": INVOICES,
    "claims": CLAIMS,
    "web_events": WEB_EVENTS,
    "daily_sessions": DAILY_SESSIONS,
    "actions": ACTIONS,
    "interactions": INTERACTIONS,
    "model_scores": MODEL_SCORES,
}

# The eight sources of the feature tables, in load order.
FEATURE_SOURCES = (
    "customers", "contracts", "invoices", "claims", "web_events", "daily_sessions", "actions", "interactions",
)
