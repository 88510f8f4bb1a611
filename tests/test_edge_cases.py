"""Small hand-built tables with known answers, including odd rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from omnicx.operators import actions as act
from omnicx.operators import customers as cust
from omnicx.operators import facts, web
from omnicx.sources.schemas import ACTIONS, CUSTOMERS, INTERACTIONS
from omnicx.spec import NO_DATE_MS

DAY = 86_400_000


def _customers(spark, rows):
    """Customers with only the given columns filled; every other column NULL."""
    names = [f.name for f in CUSTOMERS.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, CUSTOMERS)


def test_dates_sentinel_and_age(spark):
    born = (dt.date(1979, 4, 8) - dt.date(1970, 1, 1)).days * DAY
    df = _customers(spark, [
        {"cod_cliente": 1, "fec_alta_cliente": -1, "fec_verificacion": NO_DATE_MS, "fec_baja_cliente": NO_DATE_MS,
         "fec_nac_cte": born},
        {"cod_cliente": 2, "fec_alta_cliente": 0, "fec_nac_cte": NO_DATE_MS},
    ])
    got = {r.cod_cliente: r for r in cust.customer_dates_and_age(df).collect()}
    assert got[1].fec_alta_cliente == dt.date(1969, 12, 31)
    assert got[1].fec_verificacion == dt.date(9999, 1, 1)
    assert got[1].fec_baja_cliente is None and got[1].edad == 40
    assert got[2].fec_nac_cte is None and got[2].edad is None


def test_presence_flags_and_trim(spark):
    # Contact values are made up for the test.
    df = _customers(spark, [
        {"cod_cliente": 1, "dir_email": None, "dir_email_2": "", "num_telefono": "a", "tip_sexo": "  M\t ",
         "cod_pais": "   "},
    ])
    flags = cust.contact_presence_flags(df).first()
    assert (flags.mail1, flags.mail2, flags.telefono) == (0, 1, 1)
    trimmed = cust.trim_customer_codes(df).first()
    assert trimmed.tip_sexo == "M\t" and trimmed.cod_pais == "" and trimmed.tip_cliente is None


def test_customer_without_contract_is_absent_and_copies_collapse(spark):
    c = _customers(spark, [{"cod_cliente": 1, "fec_alta_cliente": 0}, {"cod_cliente": 1, "fec_alta_cliente": 0},
                           {"cod_cliente": 2, "fec_alta_cliente": 0}])
    k = spark.createDataFrame([(10, 1, 1), (11, 1, 0), (12, 3, 1)], "cod_contrato long, cod_cliente long, ind_facturacion_eltrn int")
    for col in cust.CONTRACT_ORDER:
        if col not in k.columns:
            k = k.withColumn(col, F.lit(None).cast("string"))
    base = cust.customer_base(c, k)
    assert sorted((r.cod_cliente, r.cod_contrato) for r in base.collect()) == [(1, 10), (1, 11)]
    assert len(base.columns) == 73


def test_invoice_mean_and_claim_count(spark):
    inv = spark.createDataFrame(
        [(1, 10, Decimal("1.00")), (1, 10, Decimal("2.00")), (1, 10, Decimal("2.00")), (1, None, None)],
        "cod_cliente long, cod_contrato long, imp_total_factu decimal(18,2)")
    got = {r.cod_contrato: r.importe_medio for r in facts.invoice_mean(inv).collect()}
    assert got == {10: Decimal("1.666667"), None: None}
    claims = spark.createDataFrame([(1, 10, 1), (1, 10, 1), (1, 10, 2), (1, 10, None), (2, 20, None)],
                                   "cod_cliente long, cod_contrato long, num_reclamacion long")
    got = {r.cod_cliente: r.reclamaciones for r in facts.claim_count(claims).collect()}
    assert got == {1: 2, 2: 0}


def test_topics_case_and_several_per_url(spark):
    rows = [(1, 10, "s1", "https://x/quejas", 5), (1, 10, "s1", "https://x/quejas/potencia", 7),
            (1, 10, "s2", "https://x/plan8horas", 9), (1, 10, None, "https://x/QUEJAS", 1),
            (1, None, None, "https://x/lecturacontador?a=1", 3), (1, 10, "s3", None, 2)]
    ev = spark.createDataFrame(rows, "cliente long, contrato long, session_id string, url string, fecha_evento long")
    got = {(r.contrato, r.tema): (r.sesiones, r.min_evento, r.max_evento) for r in web.topic_activity(ev).collect()}
    assert got == {(10, "quejas"): (1, 5, 7), (10, "potencia"): (1, 7, 7), (None, "lecturaconsumo"): (0, 3, 3)}
    wide = {r.contrato: r for r in web.topic_features(ev).collect()}
    assert wide[10].quejas == 1 and wide[10].plan8Horas is None and wide[None].lecturaconsumo == 0


def test_session_sums_example(spark):
    rows = [(1, 10, 2018, 3, 31, 1), (1, 10, 2018, 4, 1, 2), (1, 10, 2019, 3, 1, 4), (1, 10, 2019, 3, 15, -1),
            (1, 10, 2019, 4, 1, 8), (2, 20, 2019, 3, 2, 0), (3, 30, 2017, 1, 1, 5)]
    df = spark.createDataFrame(rows, "cliente long, contrato long, year int, month int, day int, sesiones long")
    got = {r.cliente: (r.sesiones_total, r.sesiones_ult_anyo, r.sesiones_ult_mes) for r in web.session_sums(df).collect()}
    assert got == {1: (7, 6, 4), 3: (5, None, None)}


def test_daily_sessions_cross_midnight(spark):
    rows = [(1, 10, "s", DAY - 1, ), (1, 10, "s", DAY + 1), (1, 10, None, 2 * DAY + 5), (1, 10, "s", DAY + 1)]
    ev = spark.createDataFrame([(a, b, c, "u", d) for a, b, c, d in rows],
                               "cliente long, contrato long, session_id string, url string, fecha_evento long")
    got = sorted((r.year, r.month, r.day, r.sesiones) for r in web.daily_sessions_from_web(ev).collect())
    assert got == [(1970, 1, 1, 1), (1970, 1, 2, 1), (1970, 1, 3, 0)]


def _actions(spark, rows):
    names = [f.name for f in ACTIONS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ACTIONS)


def test_classification_and_key_matching(spark):
    ts = dt.datetime(2019, 1, 2, 23, 30, tzinfo=dt.timezone.utc)
    acts = _actions(spark, [
        {"cod_accion_cliente": 1, "cod_interac_cli": "  c1", "cod_entidad": " T-CLIENTE ", "cod_clave_entidad": " 7 ",
         "cod_subtip_acc_cli": " GW ", "feh_fecha_alta": ts},
        {"cod_accion_cliente": 2, "cod_interac_cli": "c1", "cod_entidad": "T-CLIENTE", "cod_clave_entidad": "007",
         "cod_subtip_acc_cli": "G W", "feh_fecha_alta": ts},
        {"cod_accion_cliente": 3, "cod_interac_cli": "c1", "cod_entidad": "T-CLIENTE", "cod_clave_entidad": "x",
         "cod_subtip_acc_cli": None, "feh_fecha_alta": ts},
        {"cod_accion_cliente": 4, "cod_interac_cli": "c1", "cod_entidad": "T-CONTRATO", "cod_clave_entidad": "71",
         "cod_subtip_acc_cli": "h3", "feh_fecha_alta": ts},
    ])
    types = {r.cod_accion_cliente: r.tipo for r in act.classify_action_subtypes(acts).collect()}
    assert types == {1: "QuejasReclamaciones", 2: "", 3: "", 4: ""}
    names = [f.name for f in INTERACTIONS.fields]
    inter = spark.createDataFrame([("c1   ", None, "WE ", ts, None), ("c1   ", None, "WE ", ts, None)], INTERACTIONS)
    assert inter.columns == names
    ca = act.customer_actions(acts, inter)
    assert ca.count() == 6
    assert {r.feh_fecha_alta for r in ca.collect()} == {dt.date(2019, 1, 2)}
    pairs = spark.createDataFrame([(7, 70), (7, 71), (8, 80)], "cod_cliente long, cod_contrato long")
    linked = act.attach_actions(ca, act.contract_actions(acts, inter), pairs)
    got = sorted((r.cod_accion_cliente, r.cod_contrato) for r in linked.collect())
    assert got == [(1, 70), (1, 71), (4, 71)]


def test_channel_pivot_and_fanout_example(spark):
    counts = spark.createDataFrame(
        [(1, 10, "CambioCuenta", "WE", 2), (1, 10, "CambioCuenta", "PH", 3), (1, 10, "CambioCuenta", "ST", 4),
         (1, 10, "CambioCuenta", None, 9), (1, 10, "CambioCuenta", "WE ", 1)],
        "cod_cliente long, cod_contrato long, tipo string, tip_canal string, total long")
    p = act.channel_pivot(counts).first()
    assert (p.CambioCuenta_Web, p.CambioCuenta_Otros, p.CambioCuenta_Total) == (2, 8, 10)
    assert (p.CertificadoE_Web, p.CertificadoE_Otros, p.CertificadoE_Total) == (0, 0, 0)
    enriched = spark.createDataFrame([(1, 10), (2, 20)], "cod_cliente long, cod_contrato long")
    table = act.with_channel_counts(enriched, act.channel_pivot(counts))
    assert table.count() == 2 and table.where("cod_cliente = 2").first().CambioCuenta_Total == 0
    fan = sorted((r.CambioCuenta_Web, r.CambioCuenta_Otros, r.CambioCuenta_Total)
                 for r in act.with_channel_counts_fanout(enriched, counts).where("cod_cliente = 1").collect())
    assert fan == [(2, 1, 3), (2, 3, 5), (2, 4, 6)]


def test_latest_version_prefers_modification_then_load(spark):
    t1 = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2019, 2, 1, tzinfo=dt.timezone.utc)
    acts = _actions(spark, [
        {"cod_accion_cliente": 1, "feh_fecha_modif": None, "fec_carga": dt.date(2019, 3, 1), "tip_cer_accion": "A"},
        {"cod_accion_cliente": 1, "feh_fecha_modif": t1, "fec_carga": dt.date(2019, 1, 1), "tip_cer_accion": "B"},
        {"cod_accion_cliente": 2, "feh_fecha_modif": t2, "fec_carga": dt.date(2019, 2, 1), "tip_cer_accion": "A"},
        {"cod_accion_cliente": 2, "feh_fecha_modif": t2, "fec_carga": dt.date(2019, 2, 2), "tip_cer_accion": "C"},
        {"cod_accion_cliente": None, "feh_fecha_modif": t2, "fec_carga": dt.date(2019, 2, 2)},
    ])
    got = {r.cod_accion_cliente: r.tip_cer_accion for r in act.latest_action_versions(acts).collect()}
    assert got == {1: "B", 2: "C"}


def test_wide_topics_from_long_table_equal_direct(spark, sf001):
    from omnicx.sources.loader import read_source
    events = read_source(spark, sf001, "web_events")
    direct = sorted((tuple(r) for r in web.topic_features(events).collect()), key=repr)
    via_long = web.topic_features_from_activity(web.topic_activity(events))
    got = sorted((tuple(r) for r in via_long.select(*web.topic_features(events).columns).collect()), key=repr)
    assert got == direct
