"""The forecast of phone contacts: which instants count, what the model may see, and how well it ranks. Small rows are made up."""

import datetime as dt
from omnicx.plans import contact_forecast

CUTOFF = dt.date(2019, 4, 1)
T0 = dt.datetime(2019, 4, 1, tzinfo=dt.timezone.utc)
MS = dt.timedelta(milliseconds=1)
DAYS = lambda n: dt.timedelta(days=n)
ACTION = "cod_cliente long, cod_interac_cli string, cod_llamada string, feh_fecha_hora timestamp"


def history(spark, customers, actions, hits=()):
    attributes = ", ".join(f"{c} int" for c in contact_forecast.ATTRIBUTES) + ", " + ", ".join(f"{c} string" for c in contact_forecast.CATEGORIES)
    base = spark.createDataFrame([(c, c * 10) + (c % 5,) * 6 + ("x",) * 5 for c in customers], f"cod_cliente long, cod_contrato long, {attributes}")
    return contact_forecast.customer_history(
        base, spark.createDataFrame(list(actions), ACTION),
        spark.createDataFrame(list(hits), "cliente long, session_id string, fecha_evento long"),
        spark.createDataFrame([], "cod_cliente long, num_reclamacion long, fec_reclamacion timestamp"),
        spark.createDataFrame([], "cod_cliente long, num_factura long, fec_emision date"), CUTOFF)


def test_labels_cover_ninety_days_from_the_cutoff(spark):
    actions = [(1, "a", "call", T0), (2, "b", "call", T0 - MS), (3, "c", "call", T0 + DAYS(90) - MS), (4, "d", "call", T0 + DAYS(90)),
               (5, "e", None, T0 + DAYS(1)), (1, "a", "call", T0)]
    rows = {r.cod_cliente: r for r in history(spark, range(1, 7), actions).collect()}
    assert {c: r.label for c, r in rows.items()} == {1: 1.0, 2: 0.0, 3: 1.0, 4: 0.0, 5: 0.0, 6: 0.0}
    assert [c for c, r in sorted(rows.items()) if r.calls_all > 0] == [2]


def test_later_facts_of_other_customers_change_no_score(spark):
    earlier = [(c, f"{c}-{i}", "call" if c % 3 else None, T0 - DAYS(5 * i + 1)) for c in range(60) for i in range(c % 4)]
    later = [(c, f"{c}-later", "call", T0 + DAYS(3)) for c in range(60) if c % 4 > 1]
    first = contact_forecast.forecast(history(spark, range(60), earlier + later)).collect()
    aside = [r.cod_cliente for r in first if r.conjunto == "validation"]
    more = [(c, "new", "call", T0 + DAYS(9)) for c in aside]
    hits = [(c, "s", round((T0 + DAYS(1)).timestamp() * 1000)) for c in aside]
    again = {r.cod_cliente: r for r in contact_forecast.forecast(history(spark, range(60), earlier + later + more, hits)).collect()}
    assert aside and all(again[c].label == 1.0 for c in aside)
    assert all(abs(again[r.cod_cliente].score - r.score) < 1e-9 for r in first)


def test_no_customers_give_no_rows(spark):
    empty = history(spark, range(1), []).where("false")
    assert contact_forecast.forecast(empty).count() == 0
