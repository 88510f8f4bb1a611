"""DuckDB statements of what the feature-table jobs return, used as test oracles.

They are written independently of the Spark plans, as plain SQL over the raw
source tables registered under their own names, and compared with the jobs'
results in the test suite.
"""

from __future__ import annotations

from omnicx.operators.actions import ACTION_COLUMNS
from omnicx.operators.customers import BASE_COLUMNS, BASE_DERIVED_COLUMNS, BASE_STRING_COLUMNS
from omnicx.operators.features import NUMERIC_FEATURES
from omnicx.spec import (
    CHANNEL_COLUMN_ORDER,
    CONTACT_FLAGS,
    CONTRACT_TRIMMED,
    CUSTOMER_TRIMMED,
    WEB_TOPICS,
)


def _epoch_date(expr: str) -> str:
    return f"CAST(DATE '1970-01-01' + CAST(floor(({expr}) / 86400000) AS INTEGER) AS DATE)"


def _ts_date(expr: str) -> str:
    return f"CAST(DATE '1970-01-01' + CAST(floor(epoch_us({expr}) / 86400000000) AS INTEGER) AS DATE)"


def _base_select() -> str:
    flags = {dst: src for src, dst in CONTACT_FLAGS}
    out = []
    for c in BASE_COLUMNS:
        if c in ("cod_cliente",):
            out.append("c.cod_cliente")
        elif c in CUSTOMER_TRIMMED:
            out.append(f"trim(c.{c}, ' ') AS {c}")
        elif c in CONTRACT_TRIMMED:
            out.append(f"trim(ct.{c}, ' ') AS {c}")
        elif c in flags:
            out.append(f"CAST(c.{flags[c]} IS NOT NULL AS INTEGER) AS {c}")
        elif c in ("fec_alta_cliente", "fec_verificacion"):
            out.append(f"{_epoch_date('c.' + c)} AS {c}")
        elif c in ("fec_baja_cliente", "fec_nac_cte"):
            out.append(f"{_epoch_date(f'nullif(c.{c}, 253370764800000)')} AS {c}")
        elif c == "edad":
            birth = _epoch_date("nullif(c.fec_nac_cte, 253370764800000)")
            out.append(f"CAST(trunc(date_diff('day', {birth}, DATE '2019-04-01') / 365) AS INTEGER) AS edad")
        elif c in ("cod_contrato", "ind_facturacion_eltrn") or c.startswith("ind_cnd") or c in (
                "ind_cortante", "ind_cto_vulnerable", "ind_cuota_fija", "ind_deuda", "ind_domic",
                "ind_envio_propag", "ind_int_dmr", "ind_mserv", "ind_plan_person", "ind_servi_esencial", "ind_sur"):
            out.append(f"ct.{c}")
        else:
            out.append(f"c.{c}")
    return ",\n    ".join(out)


BASE_CTE = f"""base AS (
  SELECT DISTINCT
    {_base_select()}
  FROM customers c JOIN contracts ct ON c.cod_cliente = ct.cod_cliente)"""

_topic_values = ", ".join(f"('{n}', '{m}')" for n, m in WEB_TOPICS)
_topic_wide = ",\n    ".join(
    f"max(CASE WHEN tema = '{n}' THEN sesiones END) AS {n}, "
    f"{_epoch_date(f'max(CASE WHEN tema = {chr(39)}{n}{chr(39)} THEN min_evento END)')} AS prim_{n}, "
    f"{_epoch_date(f'max(CASE WHEN tema = {chr(39)}{n}{chr(39)} THEN max_evento END)')} AS ult_{n}"
    for n, _ in WEB_TOPICS)
FEATURE_COLUMNS = ["importe_medio", "reclamaciones", "sesiones_total", "sesiones_ult_mes", "sesiones_ult_anyo"] + [
    c for n, _ in WEB_TOPICS for c in (n, f"prim_{n}", f"ult_{n}")]

ENRICHED_CTE = BASE_CTE + f""",
inv AS (
  SELECT cod_cliente, cod_contrato,
         CAST(sum(CAST(imp_total_factu * 100 AS HUGEINT)) AS HUGEINT) * 10000 AS q, count(imp_total_factu) AS c
  FROM invoices GROUP BY cod_cliente, cod_contrato),
inv_mean AS (
  SELECT cod_cliente, cod_contrato,
         CASE WHEN c = 0 THEN NULL ELSE CAST(CAST(sign(q) * ((2 * abs(q) + c) // (2 * c)) AS DECIMAL(28, 0))
              * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(22, 6)) END AS importe_medio
  FROM inv),
clm AS (
  SELECT cod_cliente, cod_contrato, CAST(count(DISTINCT num_reclamacion) AS BIGINT) AS reclamaciones
  FROM claims GROUP BY cod_cliente, cod_contrato),
ses AS (
  SELECT cliente, contrato, CAST(sum(sesiones) AS BIGINT) AS sesiones_total,
         CAST(sum(CASE WHEN year * 10000 + month * 100 + day >= 20190301 THEN sesiones END) AS BIGINT) AS sesiones_ult_mes,
         CAST(sum(CASE WHEN year * 10000 + month * 100 + day >= 20180401 THEN sesiones END) AS BIGINT) AS sesiones_ult_anyo
  FROM daily_sessions WHERE sesiones > 0 AND year * 10000 + month * 100 + day < 20190401
  GROUP BY cliente, contrato),
topics(tema, marker) AS (VALUES {_topic_values}),
topic_long AS (
  SELECT w.cliente, w.contrato, t.tema, CAST(count(DISTINCT w.session_id) AS BIGINT) AS sesiones,
         min(w.fecha_evento) AS min_evento, max(w.fecha_evento) AS max_evento
  FROM web_events w JOIN topics t ON w.url IS NOT NULL AND strpos(w.url, t.marker) > 0
  GROUP BY w.cliente, w.contrato, t.tema),
topic_wide AS (
  SELECT cliente, contrato,
    {_topic_wide}
  FROM topic_long GROUP BY cliente, contrato),
enriched AS (
  SELECT b.*, i.importe_medio, r.reclamaciones, s.sesiones_total, s.sesiones_ult_mes, s.sesiones_ult_anyo,
         {", ".join("t." + c for c in FEATURE_COLUMNS[5:])}
  FROM base b
  LEFT JOIN inv_mean i ON b.cod_cliente = i.cod_cliente AND b.cod_contrato = i.cod_contrato
  LEFT JOIN clm r ON b.cod_cliente = r.cod_cliente AND b.cod_contrato = r.cod_contrato
  LEFT JOIN ses s ON b.cod_cliente = s.cliente AND b.cod_contrato = s.contrato
  LEFT JOIN topic_wide t ON b.cod_cliente = t.cliente AND b.cod_contrato = t.contrato)"""

_TAXONOMY_CTE = """taxonomy(code, tipo) AS (
  SELECT unnest(codes), tipo FROM (VALUES
    ('FacturaElectronica', ['H3', 'B1', 'OW', 'AJ7', 'AJ8', 'AEU', 'AEV', 'VR', 'VT', '4G', '53', 'ABS', 'QM']),
    ('CambioCuenta', ['BBN', 'AEE', 'AET', 'VK', 'X7', 'A8']),
    ('CambioPotencia', ['ACV', 'AEW', 'YI', 'YJ', '23']),
    ('QuejasReclamaciones', ['GW', 'GX', 'ANW', 'ANZ', 'AOD', 'AOU', 'APJ', 'APM', 'APS', 'AT', 'BBD', 'BBQ', 'BQ',
      'DF', 'AJA', 'AKC', 'AKD', 'AKH', 'AKY', 'ALM', 'ALP', 'ALV', 'AMS', '60', '8S', '9F', 'ADN', 'AEY', 'QR', 'QW']),
    ('CertificadoE', ['BS', '6L', 'AEK', 'AG6', 'XJ', 'AA7']),
    ('JuntosContraElCancer', ['AD6', 'AD7', 'AD8', 'AD9', 'ADA'])) v(tipo, codes))"""


def _entity_actions(name: str, entity: str) -> str:
    cols = []
    for c in ACTION_COLUMNS:
        if c in ("des_comentario", "cod_sociedad", "cod_accion_cliente"):
            cols.append(f"a.{c}")
        elif c == "tipo":
            cols.append("coalesce(tx.tipo, '') AS tipo")
        elif c in ("feh_fecha_alta", "feh_fecha_modif"):
            cols.append(f"{_ts_date('a.' + c)} AS {c}")
        elif c in ("cod_ident_canal", "feh_fecha_hora", "tip_canal"):
            cols.append(f"i.{c}")
        elif c == "cod_llamada":
            cols.append("trim(i.cod_llamada, ' ') AS cod_llamada")
        else:
            cols.append(f"trim(a.{c}, ' ') AS {c}")
    return f"""{name} AS (
  SELECT {", ".join(cols)}
  FROM actions a
  JOIN interactions i ON trim(a.cod_interac_cli, ' ') = trim(i.cod_interac_cli, ' ')
  LEFT JOIN taxonomy tx ON trim(a.cod_subtip_acc_cli, ' ') = tx.code
  WHERE trim(a.cod_entidad, ' ') = '{entity}')"""


ACTIONS_CTE = _TAXONOMY_CTE + ",\n" + _entity_actions("cust_actions", "T-CLIENTE") + ",\n" + _entity_actions(
    "contr_actions", "T-CONTRATO")

_ACTION_LIST = ", ".join(f"x.{c}" for c in ACTION_COLUMNS)
ACTION_TABLE_CTE = f"""action_table AS (
  SELECT {_ACTION_LIST}, b.cod_cliente, b.cod_contrato
  FROM cust_actions x JOIN base b ON x.cod_clave_entidad = CAST(b.cod_cliente AS VARCHAR)
  UNION
  SELECT {_ACTION_LIST}, b.cod_cliente, b.cod_contrato
  FROM contr_actions x JOIN base b ON x.cod_clave_entidad = CAST(b.cod_contrato AS VARCHAR))"""

COUNTS_CTE = """action_counts AS (
  SELECT cod_cliente, cod_contrato, tipo, tip_canal, CAST(count(*) AS BIGINT) AS total
  FROM action_table WHERE tipo <> '' GROUP BY cod_cliente, cod_contrato, tipo, tip_canal)"""

_pivot_cols = ",\n    ".join(
    f"CAST(coalesce(sum(CASE WHEN tipo = '{c}' AND tip_canal = 'WE' THEN total END), 0) AS BIGINT) AS {c}_Web, "
    f"CAST(coalesce(sum(CASE WHEN tipo = '{c}' AND tip_canal <> 'WE' THEN total END), 0) AS BIGINT) AS {c}_Otros"
    for c in CHANNEL_COLUMN_ORDER)
PIVOT_CTE = f"""pivot_raw AS (
  SELECT cod_cliente, cod_contrato,
    {_pivot_cols}
  FROM action_counts GROUP BY cod_cliente, cod_contrato),
chan_pivot AS (
  SELECT cod_cliente, cod_contrato, {", ".join(
      f"{c}_Web, {c}_Otros, {c}_Web + {c}_Otros AS {c}_Total" for c in CHANNEL_COLUMN_ORDER)}
  FROM pivot_raw)"""

CHANNEL_COLUMNS = [f"{c}_{p}" for c in CHANNEL_COLUMN_ORDER for p in ("Web", "Otros", "Total")]

CUSTOMER_BASE_SQL = f"""WITH {BASE_CTE}
SELECT {", ".join(BASE_DERIVED_COLUMNS)} FROM base"""

CUSTOMER_ENRICHED_SQL = f"""WITH {ENRICHED_CTE}
SELECT cod_cliente, cod_contrato, {", ".join(FEATURE_COLUMNS)} FROM enriched"""

CUSTOMER_ACTIONS_SQL = f"""WITH {ACTIONS_CTE}
SELECT * FROM cust_actions"""

CONTRACT_ACTIONS_SQL = f"""WITH {ACTIONS_CTE}
SELECT * FROM contr_actions"""

ACTION_TABLE_SQL = f"""WITH {BASE_CTE}, {ACTIONS_CTE}, {ACTION_TABLE_CTE}
SELECT * FROM action_table"""

ACTION_CHANNEL_COUNTS_SQL = f"""WITH {BASE_CTE}, {ACTIONS_CTE}, {ACTION_TABLE_CTE}, {COUNTS_CTE}
SELECT * FROM action_counts"""

CHANNEL_PIVOT_SQL = f"""WITH {BASE_CTE}, {ACTIONS_CTE}, {ACTION_TABLE_CTE}, {COUNTS_CTE}, {PIVOT_CTE}
SELECT * FROM chan_pivot"""

CUSTOMER_TABLE_SQL = f"""WITH {BASE_CTE}, {ACTIONS_CTE}, {ACTION_TABLE_CTE}, {COUNTS_CTE}, {PIVOT_CTE}
SELECT b.cod_cliente, b.cod_contrato, {", ".join(f"CAST(coalesce(p.{c}, 0) AS BIGINT) AS {c}" for c in CHANNEL_COLUMNS)}
FROM base b LEFT JOIN chan_pivot p ON b.cod_cliente = p.cod_cliente AND b.cod_contrato = p.cod_contrato"""


def _fanout_joins() -> str:
    joins = []
    for c in CHANNEL_COLUMN_ORDER:
        joins.append(
            f"LEFT JOIN action_counts w_{c} ON w_{c}.cod_cliente = b.cod_cliente AND w_{c}.cod_contrato = b.cod_contrato"
            f" AND w_{c}.tipo = '{c}' AND w_{c}.tip_canal = 'WE'")
        joins.append(
            f"LEFT JOIN action_counts o_{c} ON o_{c}.cod_cliente = b.cod_cliente AND o_{c}.cod_contrato = b.cod_contrato"
            f" AND o_{c}.tipo = '{c}' AND o_{c}.tip_canal <> 'WE'")
    return "\n".join(joins)


_fanout_cols = ", ".join(
    f"CAST(coalesce(w_{c}.total, 0) AS BIGINT) AS {c}_Web, CAST(coalesce(o_{c}.total, 0) AS BIGINT) AS {c}_Otros, "
    f"CAST(coalesce(w_{c}.total, 0) + coalesce(o_{c}.total, 0) AS BIGINT) AS {c}_Total"
    for c in CHANNEL_COLUMN_ORDER)

CUSTOMER_TABLE_FANOUT_SQL = f"""WITH {BASE_CTE}, {ACTIONS_CTE}, {ACTION_TABLE_CTE}, {COUNTS_CTE}
SELECT b.cod_cliente, b.cod_contrato, {_fanout_cols}
FROM base b
{_fanout_joins()}"""

FEATURE_TABLE_ORACLES = {
    "build_customer_base": CUSTOMER_BASE_SQL,
    "build_customer_enriched": CUSTOMER_ENRICHED_SQL,
    "build_customer_actions": CUSTOMER_ACTIONS_SQL,
    "build_contract_actions": CONTRACT_ACTIONS_SQL,
    "build_action_table": ACTION_TABLE_SQL,
    "action_channel_counts": ACTION_CHANNEL_COUNTS_SQL,
    "channel_pivot": CHANNEL_PIVOT_SQL,
    "build_customer_table": CUSTOMER_TABLE_SQL,
    "build_customer_table_fanout": CUSTOMER_TABLE_FANOUT_SQL,
}

CLASS_BALANCE_SQL = f"""WITH {BASE_CTE},
c AS (SELECT ind_facturacion_eltrn AS label, CAST(count(*) AS BIGINT) AS filas FROM base
      WHERE ind_facturacion_eltrn IS NOT NULL GROUP BY ind_facturacion_eltrn)
SELECT label, filas, CAST(filas AS DOUBLE) / sum(filas) OVER () AS cuota,
       CASE WHEN count(*) OVER () > 1 THEN CAST(max(filas) OVER () AS DOUBLE) / min(filas) OVER () END AS ratio
FROM c"""

EBILLING_RATE_BY_SEGMENT_SQL = f"""WITH {BASE_CTE}
SELECT tip_tarifa_boe, cod_segmento_1, CAST(count(*) AS BIGINT) AS contratos,
       CAST(count(*) FILTER (WHERE ind_facturacion_eltrn = 1) AS BIGINT) AS con_factura_electronica,
       CAST(count(*) FILTER (WHERE ind_facturacion_eltrn = 1) AS DOUBLE) / nullif(count(ind_facturacion_eltrn), 0) AS tasa
FROM base GROUP BY tip_tarifa_boe, cod_segmento_1"""

EBILLING_BY_WEB_VISIT_SQL = f"""WITH {ENRICHED_CTE},
v AS (SELECT CAST(coalesce(facturaelectronica, 0) >= 1 AS INTEGER) AS visito, ind_facturacion_eltrn FROM enriched)
SELECT visito, CAST(count(*) AS BIGINT) AS contratos, CAST(count(ind_facturacion_eltrn) AS BIGINT) AS con_label,
       CAST(count(*) FILTER (WHERE ind_facturacion_eltrn = 1) AS BIGINT) AS con_factura_electronica,
       CAST(count(*) FILTER (WHERE ind_facturacion_eltrn = 1) AS DOUBLE) / nullif(count(ind_facturacion_eltrn), 0) AS tasa
FROM v GROUP BY visito"""

COMPLAINT_CHANNEL_BY_MONTH_SQL = f"""WITH {BASE_CTE}, {ACTIONS_CTE}, {ACTION_TABLE_CTE},
m AS (
  SELECT strftime(feh_fecha_alta, '%Y-%m') AS mes,
         CAST(count(*) FILTER (WHERE tip_canal = 'WE') AS BIGINT) AS web,
         CAST(count(*) FILTER (WHERE tip_canal IS NOT NULL AND tip_canal <> 'WE') AS BIGINT) AS otros,
         CAST(count(*) FILTER (WHERE tip_canal IS NULL) AS BIGINT) AS sin_canal
  FROM action_table WHERE tipo = 'QuejasReclamaciones' GROUP BY 1)
SELECT mes, web, otros, sin_canal, web + otros + sin_canal AS total,
       CAST(web AS DOUBLE) / nullif(web + otros, 0) AS cuota_web
FROM m"""

FEATURE_TABLE_ORACLES.update({
    "class_balance": CLASS_BALANCE_SQL,
    "ebilling_rate_by_segment": EBILLING_RATE_BY_SEGMENT_SQL,
    "ebilling_by_web_visit": EBILLING_BY_WEB_VISIT_SQL,
    "complaint_channel_by_month": COMPLAINT_CHANNEL_BY_MONTH_SQL,
})

# --- model inputs ----------------------------------------------------------------


DATE_FEATURES = ["fec_alta_cliente", "fec_baja_cliente", "fec_nac_cte", "fec_verificacion"] + [
    c for n, _ in WEB_TOPICS for c in (f"prim_{n}", f"ult_{n}")]

_FILLED_CTE = "filled AS (SELECT cod_cliente, cod_contrato, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'NULO' ELSE {c} END AS {c}" for c in BASE_STRING_COLUMNS
) + " FROM base)"

FILL_MISSING_CATEGORIES_SQL = f"""WITH {BASE_CTE}, {_FILLED_CTE}
SELECT * FROM filled"""

MISSING_INDICATORS_SQL = f"""WITH {ENRICHED_CTE}
SELECT cod_cliente, cod_contrato, {", ".join(f"CAST({c} IS NULL AS INTEGER) AS {c}_nulo" for c in NUMERIC_FEATURES)}
FROM enriched"""

DATES_TO_INT_SQL = f"""WITH {ENRICHED_CTE}
SELECT cod_cliente, cod_contrato, {", ".join(
    f"CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS INTEGER) AS {c}" for c in DATE_FEATURES)}
FROM enriched"""

_INDEX_CTES = ",\n".join(
    f"ix_{i} AS (SELECT {c} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS DOUBLE) AS idx, "
    f"count(*) OVER () AS k FROM filled GROUP BY {c})"
    for i, c in enumerate(BASE_STRING_COLUMNS))
_INDEX_JOINS = "\n".join(f"JOIN ix_{i} ON ix_{i}.v = f.{c}" for i, c in enumerate(BASE_STRING_COLUMNS))

INDEX_CATEGORIES_SQL = f"""WITH {BASE_CTE}, {_FILLED_CTE},
{_INDEX_CTES}
SELECT f.cod_cliente, f.cod_contrato, {", ".join(f"ix_{i}.idx AS {c}_idx" for i, c in enumerate(BASE_STRING_COLUMNS))}
FROM filled f
{_INDEX_JOINS}"""

ONE_HOT_ENCODE_SQL = f"""WITH {BASE_CTE}, {_FILLED_CTE},
{_INDEX_CTES}
SELECT f.cod_cliente, f.cod_contrato, {", ".join(
    f"list_transform(range(ix_{i}.k + 1), lambda j: CASE WHEN j = ix_{i}.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS {c}_vec"
    for i, c in enumerate(BASE_STRING_COLUMNS))}
FROM filled f
{_INDEX_JOINS}"""

FEATURE_TABLE_ORACLES.update({
    "fill_missing_categories": FILL_MISSING_CATEGORIES_SQL,
    "missing_indicators": MISSING_INDICATORS_SQL,
    "dates_to_int": DATES_TO_INT_SQL,
    "index_categories": INDEX_CATEGORIES_SQL,
    "one_hot_encode": ONE_HOT_ENCODE_SQL,
})

COMPLAINT_RATE_BY_TARIFF_SQL = f"""WITH {BASE_CTE}, {ACTIONS_CTE}, {ACTION_TABLE_CTE},
j AS (SELECT DISTINCT b.tip_tarifa_boe, b.cod_segmento_1, b.cod_cliente, b.cod_contrato, t.cod_accion_cliente
      FROM base b LEFT JOIN action_table t ON t.cod_cliente = b.cod_cliente AND t.cod_contrato = b.cod_contrato
        AND t.tipo = 'QuejasReclamaciones')
SELECT tip_tarifa_boe, cod_segmento_1, count(DISTINCT (cod_cliente, cod_contrato)) AS contratos,
       count(DISTINCT cod_accion_cliente) AS quejas,
       count(DISTINCT (cod_cliente, cod_contrato)) FILTER (WHERE cod_accion_cliente IS NOT NULL) AS contratos_con_queja,
       count(DISTINCT cod_accion_cliente) * 1000.0::DOUBLE / count(DISTINCT (cod_cliente, cod_contrato)) AS quejas_por_mil
FROM j GROUP BY tip_tarifa_boe, cod_segmento_1"""

FEATURE_TABLE_ORACLES["complaint_rate_by_tariff"] = COMPLAINT_RATE_BY_TARIFF_SQL

# --- what follows what in time -----------------------------------------------------

_TABLE_CTES = f"{BASE_CTE}, {ACTIONS_CTE}, {ACTION_TABLE_CTE}"

COMPLAINT_HISTORY_SQL = f"""WITH {_TABLE_CTES},
q AS (SELECT DISTINCT cod_accion_cliente, cod_cliente, cod_contrato, tip_canal, feh_fecha_hora
      FROM action_table WHERE tipo = 'QuejasReclamaciones'),
billed AS (
  SELECT q.cod_cliente, q.cod_contrato, q.feh_fecha_hora, CAST(sum(CAST(i.imp_total_factu * 100 AS HUGEINT)) AS HUGEINT) * 10000 AS s,
         count(i.imp_total_factu) AS c
  FROM (SELECT DISTINCT cod_cliente, cod_contrato, feh_fecha_hora FROM q) q
  JOIN invoices i ON i.cod_cliente = q.cod_cliente AND i.cod_contrato = q.cod_contrato AND i.fec_emision < {_ts_date("q.feh_fecha_hora")}
  GROUP BY ALL)
SELECT q.cod_accion_cliente, q.cod_cliente, q.cod_contrato, q.tip_canal, q.feh_fecha_hora,
  CASE WHEN b.c > 0 THEN CAST(CAST(sign(b.s) * ((2 * abs(b.s) + b.c) // (2 * b.c)) AS DECIMAL(28, 0)) * CAST(0.000001 AS DECIMAL(7, 6))
                              AS DECIMAL(22, 6)) END AS importe_medio,
  (SELECT count(DISTINCT num_reclamacion) FROM claims x WHERE x.cod_cliente = q.cod_cliente AND x.cod_contrato = q.cod_contrato
     AND epoch_us(x.fec_reclamacion) < epoch_us(q.feh_fecha_hora)) AS reclamaciones,
  (SELECT count(DISTINCT session_id) FROM web_events x WHERE x.cliente = q.cod_cliente AND x.contrato = q.cod_contrato
     AND x.fecha_evento * 1000 < epoch_us(q.feh_fecha_hora)) AS sesiones,
  (SELECT count(DISTINCT x.cod_accion_cliente) FROM q x WHERE x.cod_cliente = q.cod_cliente AND x.cod_contrato = q.cod_contrato
     AND x.feh_fecha_hora < q.feh_fecha_hora) AS quejas_previas,
  CAST(q.tip_canal = 'WE' AS DOUBLE) AS label
FROM q LEFT JOIN billed b ON b.cod_cliente = q.cod_cliente AND b.cod_contrato = q.cod_contrato AND b.feh_fecha_hora = q.feh_fecha_hora"""

REPEAT_CONTACT_RATE_SQL = f"""WITH {_TABLE_CTES},
c AS (SELECT cod_cliente, tipo, cod_interac_cli, tip_canal, feh_fecha_hora, bool_or(cod_llamada IS NOT NULL) AS phone
      FROM action_table WHERE tipo <> '' GROUP BY ALL),
f AS (SELECT c.tipo, c.tip_canal,
        EXISTS (SELECT 1 FROM c n WHERE n.cod_cliente = c.cod_cliente AND n.tipo = c.tipo AND n.cod_interac_cli <> c.cod_interac_cli
                AND n.feh_fecha_hora > c.feh_fecha_hora AND n.feh_fecha_hora <= c.feh_fecha_hora + INTERVAL 720 HOUR) AS again,
        EXISTS (SELECT 1 FROM c n WHERE n.cod_cliente = c.cod_cliente AND n.tipo = c.tipo AND n.cod_interac_cli <> c.cod_interac_cli
                AND n.phone AND n.feh_fecha_hora > c.feh_fecha_hora AND n.feh_fecha_hora <= c.feh_fecha_hora + INTERVAL 720 HOUR) AS by_phone
      FROM c)
SELECT tipo, tip_canal, count(*) AS contactos, count(*) FILTER (WHERE again) AS repetidos,
       count(*) FILTER (WHERE by_phone) AS repetidos_telefono, CAST(count(*) FILTER (WHERE again) AS DOUBLE) / count(*) AS tasa
FROM f GROUP BY tipo, tip_canal"""

WEB_TOPIC_CONVERSION_SQL = f"""WITH {_TABLE_CTES},
topics(tema, tipo) AS (VALUES ('facturaelectronica', 'FacturaElectronica'), ('cuentabancaria', 'CambioCuenta'), ('potencia', 'CambioPotencia'),
  ('quejas', 'QuejasReclamaciones'), ('certificado', 'CertificadoE'), ('colaboracionAECC', 'JuntosContraElCancer')),
hits AS (SELECT DISTINCT t.tema, t.tipo, w.cliente, w.contrato, w.fecha_evento * 1000 AS h
         FROM web_events w JOIN topics t ON strpos(w.url, t.tema) > 0 WHERE w.contrato IS NOT NULL),
done AS (SELECT DISTINCT h.tema, h.cliente, h.contrato FROM hits h JOIN action_table a
         ON a.cod_cliente = h.cliente AND a.cod_contrato = h.contrato AND a.tipo = h.tipo
         AND epoch_us(a.feh_fecha_hora) > h.h AND epoch_us(a.feh_fecha_hora) <= h.h + 2592000000000),
v AS (SELECT tema, count(DISTINCT (cliente, contrato)) AS n FROM hits GROUP BY tema),
d AS (SELECT tema, count(*) AS n FROM done GROUP BY tema)
SELECT t.tema, t.tipo, coalesce(v.n, 0) AS visitantes, coalesce(d.n, 0) AS convertidos, CAST(coalesce(d.n, 0) AS DOUBLE) / v.n AS tasa
FROM topics t LEFT JOIN v USING (tema) LEFT JOIN d USING (tema)"""

CUSTOMER_JOURNEYS_SQL = f"""WITH {_TABLE_CTES},
topics(tema, marker) AS (VALUES {", ".join(f"('{t}', '{m}')" for t, m in WEB_TOPICS)}),
ev AS (
  SELECT cliente AS cod_cliente, session_id AS id, min(fecha_evento) * 1000 AS moment, 'session' AS kind
  FROM web_events WHERE session_id IS NOT NULL AND cliente IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT cod_cliente, cod_interac_cli, epoch_us(min(feh_fecha_hora)), CASE WHEN count(cod_llamada) > 0 THEN 'call' ELSE 'contact' END
  FROM action_table GROUP BY cod_cliente, cod_interac_cli),
gaps AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER w <= 7 * 86400000000 THEN 0 ELSE 1 END AS starts FROM ev
  WINDOW w AS (PARTITION BY cod_cliente ORDER BY moment, kind, id)),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY cod_cliente ORDER BY moment, kind, id ROWS UNBOUNDED PRECEDING) AS run FROM gaps),
seen AS (
  SELECT r.cod_cliente, r.run, list_sort(list(DISTINCT t.tema)) AS temas
  FROM runs r JOIN web_events w ON r.kind = 'session' AND w.cliente = r.cod_cliente AND w.session_id = r.id
  JOIN topics t ON strpos(w.url, t.marker) > 0 GROUP BY ALL)
SELECT r.cod_cliente, make_timestamptz(min(moment)) AS inicio, make_timestamptz(max(moment)) AS fin,
       count(*) FILTER (kind = 'session') AS sesiones, count(*) FILTER (kind <> 'session') AS contactos,
       count(*) FILTER (kind = 'call') AS llamadas, coalesce(any_value(s.temas), []) AS temas,
       CAST(coalesce(max(moment) FILTER (kind = 'call') > min(moment) FILTER (kind = 'session'), false) AS INT) AS llamada_tras_web
FROM runs r LEFT JOIN seen s ON s.cod_cliente = r.cod_cliente AND s.run = r.run
GROUP BY r.cod_cliente, r.run"""

CALL_REDUCTION_SQL = f"""WITH {_TABLE_CTES},
topics(tema, marker) AS (VALUES {", ".join(f"('{name}', '{marker}')" for name, marker in WEB_TOPICS)}),
p AS (SELECT min(epoch_us(feh_fecha_hora)) AS low, max(epoch_us(feh_fecha_hora)) AS high FROM interactions),
first_visit AS (SELECT t.tema, w.cliente, min(w.fecha_evento) * 1000 AS v FROM web_events w JOIN topics t ON strpos(w.url, t.marker) > 0
                GROUP BY t.tema, w.cliente),
f AS (SELECT first_visit.* FROM first_visit, p WHERE v >= low + 7776000000000 AND v <= high - 7776000000000),
calls AS (SELECT DISTINCT cod_cliente, cod_interac_cli, epoch_us(feh_fecha_hora) AS c FROM action_table WHERE cod_llamada IS NOT NULL),
n AS (SELECT f.tema, count(DISTINCT (f.cliente, c.cod_interac_cli)) FILTER (WHERE c.c >= f.v - 7776000000000 AND c.c < f.v) AS a,
             count(DISTINCT (f.cliente, c.cod_interac_cli)) FILTER (WHERE c.c >= f.v AND c.c < f.v + 7776000000000) AS b,
             count(DISTINCT f.cliente) AS k
      FROM f LEFT JOIN calls c ON c.cod_cliente = f.cliente GROUP BY f.tema)
SELECT t.tema, coalesce(n.k, 0) AS clientes, coalesce(n.a, 0) AS llamadas_antes, coalesce(n.b, 0) AS llamadas_despues,
       CASE WHEN n.a > 0 THEN CAST(n.b - n.a AS DOUBLE) / n.a END AS variacion
FROM topics t LEFT JOIN n USING (tema)"""

FEATURE_TABLE_ORACLES.update({
    "complaint_history_features": COMPLAINT_HISTORY_SQL,
    "repeat_contact_rate": REPEAT_CONTACT_RATE_SQL,
    "web_topic_conversion": WEB_TOPIC_CONVERSION_SQL,
    "call_reduction_by_topic": CALL_REDUCTION_SQL,
    "customer_journeys": CUSTOMER_JOURNEYS_SQL,
})
