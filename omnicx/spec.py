"""Business parameters of the feature tables.

Everything that ties the jobs to one company's data model lives here, so
the operators stay generic: key columns, the analysis date, the web-page
topics, the CRM action taxonomy and the channel code that means "web".
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# "No date" marker of the source system: 9999-01-01 as epoch milliseconds.
NO_DATE_MS = 253370764800000

# Web topics: output column name -> text the page URL must contain
# (case-sensitive). Only the meter-reading topic uses a different marker.
WEB_TOPICS: tuple[tuple[str, str], ...] = (
    ("facturaelectronica", "facturaelectronica"),
    ("cuentabancaria", "cuentabancaria"),
    ("potencia", "potencia"),
    ("plan8Horas", "plan8Horas"),
    ("cuotafija", "cuotafija"),
    ("quejas", "quejas"),
    ("certificado", "certificado"),
    ("colaboracionAECC", "colaboracionAECC"),
    ("direccion", "direccion"),
    ("lecturaconsumo", "lecturacontador"),
)

# Web topics whose matter is also a category of CRM actions.
TOPIC_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("facturaelectronica", "FacturaElectronica"),
    ("cuentabancaria", "CambioCuenta"),
    ("potencia", "CambioPotencia"),
    ("quejas", "QuejasReclamaciones"),
    ("certificado", "CertificadoE"),
    ("colaboracionAECC", "JuntosContraElCancer"),
)

# CRM action taxonomy: category -> subtype codes (compared after trimming,
# exactly and case-sensitively). No code belongs to two categories.
ACTION_TAXONOMY: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("FacturaElectronica", ("H3", "B1", "OW", "AJ7", "AJ8", "AEU", "AEV", "VR", "VT", "4G", "53", "ABS", "QM")),
    ("CambioCuenta", ("BBN", "AEE", "AET", "VK", "X7", "A8")),
    ("CambioPotencia", ("ACV", "AEW", "YI", "YJ", "23")),
    ("QuejasReclamaciones", (
        "GW", "GX", "ANW", "ANZ", "AOD", "AOU", "APJ", "APM", "APS", "AT", "BBD", "BBQ", "BQ", "DF", "AJA",
        "AKC", "AKD", "AKH", "AKY", "ALM", "ALP", "ALV", "AMS", "60", "8S", "9F", "ADN", "AEY", "QR", "QW")),
    ("CertificadoE", ("BS", "6L", "AEK", "AG6", "XJ", "AA7")),
    ("JuntosContraElCancer", ("AD6", "AD7", "AD8", "AD9", "ADA")),
)

# Order of the six categories in the customer table's channel columns.
CHANNEL_COLUMN_ORDER: tuple[str, ...] = (
    "FacturaElectronica", "JuntosContraElCancer", "CambioCuenta",
    "QuejasReclamaciones", "CambioPotencia", "CertificadoE",
)

# Customer code columns stripped of fixed-width padding.
CUSTOMER_TRIMMED = (
    "cod_cnae_cli", "cod_grupo_cliente", "cod_moneda_dtf", "cod_pais",
    "cod_segmento_1", "cod_segmento_2", "cod_segmento_3", "cod_segmento_4", "cod_segmento_5",
    "cod_tip_pfd_imprim", "cod_tip_pfd_mensaj", "tip_clase_cli", "tip_cli_vulnerable", "tip_cliente",
    "tip_docmto_ide", "tip_entidad_jur", "tip_est_civil", "tip_mercado_venta", "tip_propen_abandono",
    "tip_sexo", "tip_sr_sra_empresa",
)
# Customer columns passed through unchanged.
CUSTOMER_PASSTHROUGH = (
    "can_antiguedad", "cod_ayuntamiento", "cod_calle", "cod_ent_singular", "cod_gestor_of",
    "cod_idioma_dtf", "cod_multis", "cod_nivel_5", "cod_pais_emi_dco_i", "cod_provincia",
    "cod_usu_verif", "cod_version", "desc_tipo_recobro", "ind_cli_vulnerable", "ind_cliente_pot",
    "ind_itl_gas", "ind_ofc_vir_cli", "num_hijos",
)
# Contract columns stripped of padding, and those passed through.
CONTRACT_TRIMMED = (
    "tip_est_contrato", "tip_emision_fca", "tip_modo_pago", "cod_tension", "cod_tension_med",
    "cod_tarifa_ibdla", "tip_tarifa_boe", "tip_vulnerable_bs", "ind_autogenerador", "ind_bienergia",
)
CONTRACT_PASSTHROUGH = (
    "ind_cnd_apremi_cte", "ind_cnd_espec", "ind_cortante", "ind_cto_vulnerable", "ind_cuota_fija",
    "ind_deuda", "ind_domic", "ind_envio_propag", "ind_int_dmr", "ind_mserv", "ind_plan_person",
    "ind_servi_esencial", "ind_sur",
)
# Contact fields reduced to presence flags: source column -> flag column.
CONTACT_FLAGS = (("dir_email", "mail1"), ("dir_email_2", "mail2"), ("num_telefono", "telefono"))
# Epoch-millisecond dates; the first two keep the no-date marker as 9999-01-01.
CUSTOMER_DATES = ("fec_alta_cliente", "fec_verificacion", "fec_baja_cliente", "fec_nac_cte")
SENTINEL_TO_NULL = ("fec_baja_cliente", "fec_nac_cte")

# Customer-identifying columns left out of both exports.
EXPORT_DROPPED = (
    "cod_ayuntamiento", "cod_calle", "cod_cnae_cli", "cod_ent_singular", "cod_gestor_of",
    "cod_grupo_cliente", "cod_segmento_1", "cod_segmento_2", "cod_segmento_3", "cod_segmento_4",
    "cod_segmento_5", "cod_tip_pfd_imprim", "cod_tip_pfd_mensaj", "cod_usu_verif", "cod_version",
)


@dataclass(frozen=True)
class FeatureSpec:
    """Parameters shared by every feature-table job."""

    as_of: dt.date = dt.date(2019, 4, 1)
    keys: tuple[str, str] = ("cod_cliente", "cod_contrato")
    web_keys: tuple[str, str] = ("cliente", "contrato")
    web_channel: str = "WE"
    customer_entity: str = "T-CLIENTE"
    contract_entity: str = "T-CONTRATO"
    no_date_ms: int = NO_DATE_MS
    topics: tuple[tuple[str, str], ...] = WEB_TOPICS
    topic_categories: tuple[tuple[str, str], ...] = TOPIC_CATEGORIES
    taxonomy: tuple[tuple[str, tuple[str, ...]], ...] = ACTION_TAXONOMY
    channel_order: tuple[str, ...] = CHANNEL_COLUMN_ORDER
    export_cap: int = 1_000_000
    export_dropped: tuple[str, ...] = field(default=EXPORT_DROPPED)

    @property
    def as_of_key(self) -> int:
        return self.as_of.year * 10000 + self.as_of.month * 100 + self.as_of.day

    def months_back_key(self, months: int) -> int:
        y, m = divmod(self.as_of.year * 12 + self.as_of.month - 1 - months, 12)
        return y * 10000 + (m + 1) * 100 + self.as_of.day


DEFAULT_SPEC = FeatureSpec()
