"""Ends of intervals, ties and repeated rows in the queries on what follows what in time. All rows are made up."""

import datetime as dt
import random

from omnicx.operators import contacts
from omnicx.operators.timeline import totals_before

T0 = dt.datetime(2018, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
MS = dt.timedelta(milliseconds=1)
DAYS = lambda n: dt.timedelta(days=n)
ACTION = "cod_accion_cliente long, cod_cliente long, cod_contrato long, tipo string, cod_interac_cli string, tip_canal string, cod_llamada string, feh_fecha_hora timestamp"
HIT = "cliente long, contrato long, session_id string, url string, fecha_evento long"


def ms(t):
    return round(t.timestamp() * 1000)


def test_totals_before_equal_a_direct_sum(spark):
    rng = random.Random(3)
    day = 86_400_000_000
    at = lambda: rng.choice([rng.randrange(-3 * day, 5 * day), rng.randrange(-3, 5) * day, 17])
    facts = [(rng.choice([1, 2, None]), at(), rng.randrange(9)) for _ in range(800)]
    asked = [(rng.choice([1, 2, 3, None]), at(), i) for i in range(300)]
    got = totals_before(spark.createDataFrame(facts, "k long, at long, n long"), spark.createDataFrame(asked, "k long, at long, i long"), ["k"], ["n"])
    same_key = lambda a, b: a is not None and a == b
    direct = {i: sum(n for key, t, n in facts if same_key(key, k) and t < when) for k, when, i in asked if k is not None}
    rows = got.collect()
    assert len(rows) == len(asked) and {r.i: r.n for r in rows if r.k is not None} == direct


def test_only_earlier_facts_describe_a_complaint(spark):
    q = "QuejasReclamaciones"
    actions = spark.createDataFrame([(1, 5, 6, q, "a", "WE", None, T0), (1, 5, 6, q, "a", "WE", None, T0), (2, 5, 6, q, "b", "TL", "x", T0),
                                     (3, 5, 6, q, "c", None, None, T0 + MS), (4, 5, 6, "", "d", "WE", None, T0)], ACTION)
    invoices = spark.createDataFrame([(5, 6, T0.date(), 50), (5, 6, T0.date() - DAYS(1), 1), (5, 6, T0.date() - DAYS(9), 2), (5, None, T0.date() - DAYS(9), 9)],
                                     "cod_cliente long, cod_contrato long, fec_emision date, imp_total_factu int").withColumn("imp_total_factu", contacts.F.col("imp_total_factu").cast("decimal(18,2)"))
    claims = spark.createDataFrame([(5, 6, 1, T0 - MS), (5, 6, 1, T0 - DAYS(4)), (5, 6, 2, T0), (5, 6, None, T0 - DAYS(4))],
                                   "cod_cliente long, cod_contrato long, num_reclamacion long, fec_reclamacion timestamp")
    hits = spark.createDataFrame([(5, 6, "s", "u", ms(T0 - MS)), (5, 6, "t", "u", ms(T0)), (5, 6, None, "u", 0)], HIT)
    got = {r.cod_accion_cliente: (float(r.importe_medio), r.reclamaciones, r.sesiones, r.quejas_previas, r.label)
           for r in contacts.complaint_history(actions, invoices, claims, hits).collect()}
    assert got == {1: (1.5, 1, 1, 0, 1.0), 2: (1.5, 1, 1, 0, 0.0), 3: (1.5, 2, 2, 2, None)}


def test_a_repeat_is_another_later_contact_within_thirty_days(spark):
    row = lambda i, customer, contact, at, call=None: (i, customer, i, "CambioCuenta", contact, "WE", call, at)
    actions = spark.createDataFrame([
        row(1, 1, "a", T0), row(2, 1, "a", T0), row(3, 1, "b", T0 + DAYS(30), "call"),  # just in time, by phone
        row(4, 2, "c", T0), row(5, 2, "d", T0 + DAYS(30) + MS),  # too late
        row(6, 3, "e", T0), row(7, 3, "f", T0),  # at the same instant
        row(8, 4, "g", T0), row(9, 4, "g", T0 + DAYS(1)),  # the same contact, stored with two times
    ], ACTION)
    row, = contacts.repeat_contact_rate(actions).collect()
    assert (row.contactos, row.repetidos, row.repetidos_telefono) == (8, 1, 1)


def test_conversions_follow_a_visit_within_thirty_days(spark):
    hit = lambda pair, at: (pair, pair, "s", "https://web.example/quejas", ms(at))
    act = lambda pair, at: (pair, pair, pair, "QuejasReclamaciones", "a", None, None, at)
    hits = spark.createDataFrame([hit(1, T0), hit(1, T0), hit(2, T0), hit(3, T0), hit(4, T0), hit(5, T0 - DAYS(50)), hit(5, T0 - DAYS(3)), hit(6, T0), (7, None, "s", "quejas", 0)], HIT)
    actions = spark.createDataFrame([act(1, T0 + DAYS(30)), act(2, T0 + DAYS(30) + MS), act(3, T0), act(4, T0 + MS), act(4, T0 + MS), act(5, T0), act(8, T0)], ACTION)
    rows = {r.tema: (r.visitantes, r.convertidos, r.tasa) for r in contacts.web_topic_conversion(actions, hits).collect()}
    assert len(rows) == 6 and rows["quejas"] == (6, 3, 0.5) and rows["potencia"] == (0, 0, None)


def test_calls_count_on_the_side_of_the_first_visit_where_they_fall(spark):
    hits = spark.createDataFrame([(1, None, "s", "quejas", ms(T0)), (1, 2, "s", "quejas", ms(T0 + DAYS(9))), (2, 2, "s", "quejas", ms(T0 - MS))], HIT)
    call = lambda contact, at: (1, 1, 1, "", contact, "TL", "call", at)
    actions = spark.createDataFrame([call("a", T0 - DAYS(90)), call("b", T0 - DAYS(90) - MS), call("c", T0), call("d", T0 + DAYS(90) - MS), call("e", T0 + DAYS(90)),
                                     call("c", T0), (1, 1, 1, "", "f", "WE", None, T0)], ACTION)
    period = spark.createDataFrame([(T0 - DAYS(90),), (T0 + DAYS(90),)], "feh_fecha_hora timestamp")
    rows = {r.tema: tuple(r)[1:] for r in contacts.call_reduction_by_topic(actions, hits, period).collect()}
    assert len(rows) == 10 and rows["quejas"] == (1, 1, 2, 1.0) and rows["potencia"] == (0, 0, 0, None)


def test_a_pause_of_over_seven_days_ends_a_journey(spark):
    hit = lambda customer, session, at, page="": (customer, None, session, f"https://web.example/{page}", ms(at))
    row = lambda i, customer, contact, at, call=None: (i, customer, i, "", contact, "WE", call, at)
    hits = spark.createDataFrame([
        hit(1, "a", T0, "quejas"), hit(1, "a", T0 + DAYS(20), "potencia"), hit(1, "a", T0), hit(1, None, T0 + DAYS(3)),  # a session counts at its start
        hit(2, "b", T0), hit(3, "c", T0), hit(None, "d", T0)], HIT)
    actions = spark.createDataFrame([
        row(1, 1, "x", T0 + DAYS(7), "call"), row(2, 1, "x", T0 + DAYS(7)), row(3, 1, "y", T0 + DAYS(14) + MS),  # just in time, too late
        row(4, 2, "z", T0, "call"), row(5, 4, "v", T0, "call")], ACTION)  # a call at the instant of a session isn't after it
    got = {(r.cod_cliente, ms(r.inicio.astimezone(dt.timezone.utc)) - ms(T0)): (r.sesiones, r.contactos, r.llamadas, r.temas, r.llamada_tras_web)
           for r in contacts.customer_journeys(actions, hits).collect()}
    assert got == {(1, 0): (1, 1, 1, ["potencia", "quejas"], 1), (1, ms(T0 + DAYS(14) + MS) - ms(T0)): (0, 1, 0, [], 0),
                   (2, 0): (1, 1, 1, [], 0), (3, 0): (1, 0, 0, [], 0), (4, 0): (0, 1, 1, [], 0)}
