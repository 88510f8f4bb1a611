"""How web visits, contacts and complaints follow each other in time.

All functions take the narrow action table: one row per CRM action and reached
customer-contract pair, with the category and the contact of the action.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnicx.operators.timeline import DAY, day_start, totals_before
from omnicx.operators.web import topic_hits
from omnicx.spec import DEFAULT_SPEC, FeatureSpec


def complaint_history(action_rows: DataFrame, invoices: DataFrame, claims: DataFrame, events: DataFrame,
                      spec: FeatureSpec = DEFAULT_SPEC, category: str = "QuejasReclamaciones") -> DataFrame:
    """One row per complaint, reached pair and contact, with what was known of the pair before that contact.

    A claim, session or complaint counts from its first appearance on, so each
    id is counted once; an invoice is known from the day after its issue. Facts
    and complaints form one stream per pair and are never joined with each other.
    """
    pair = list(spec.keys)
    (ck, kk), (wc, wk) = spec.keys, spec.web_keys
    complaints = (action_rows.where(F.col("tipo") == F.lit(category))
                  .select("cod_accion_cliente", *pair, "tip_canal", "feh_fecha_hora").distinct())
    measures = {"importe": "decimal(28,2)", "importes": "bigint", "reclamaciones": "bigint", "sesiones": "bigint", "quejas_previas": "bigint"}

    def known(rows: DataFrame, at: Column, **values: Column) -> DataFrame:
        return rows.select(*pair, at.alias("at"), *[values.get(m, F.lit(0)).cast(t).alias(m) for m, t in measures.items()])

    def first_seen(rows: DataFrame, number: str, at: Column, measure: str) -> DataFrame:
        once = rows.where(F.col(number).isNotNull() & F.col(kk).isNotNull()).groupBy(*pair, number).agg(F.min(at).alias("at"))
        return known(once, F.col("at"), **{measure: F.lit(1)})

    billed = (invoices.where(F.col(kk).isNotNull()).groupBy(*pair, "fec_emision")
              .agg(F.sum("imp_total_factu").alias("importe"), F.count("imp_total_factu").alias("importes")))
    issued = F.unix_date("fec_emision").cast("long") * DAY
    hits = events.withColumnRenamed(wc, ck).withColumnRenamed(wk, kk)
    facts = (known(billed, issued + DAY - 1, importe=F.coalesce("importe", F.lit(0)), importes=F.col("importes"))
             .union(first_seen(claims, "num_reclamacion", F.unix_micros("fec_reclamacion"), "reclamaciones"))
             .union(first_seen(hits, "session_id", F.col("fecha_evento") * 1000, "sesiones"))
             .union(first_seen(complaints, "cod_accion_cliente", F.unix_micros("feh_fecha_hora"), "quejas_previas")))
    asked = complaints.withColumn("at", F.unix_micros("feh_fecha_hora"))
    told = totals_before(facts, asked, pair, list(measures))
    mean = F.when(F.col("importes") > 0, F.try_divide(F.col("importe"), F.col("importes").cast("decimal(10,0)")))
    return told.select("cod_accion_cliente", *pair, "tip_canal", "feh_fecha_hora", mean.cast("decimal(22,6)").alias("importe_medio"),
                       "reclamaciones", "sesiones", "quejas_previas", (F.col("tip_canal") == F.lit(spec.web_channel)).cast("double").alias("label"))


def repeat_contact_rate(action_rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, days: int = 30) -> DataFrame:
    """Per category and channel: contacts, and those after which the customer made another about the same matter within `days`.

    A contact has a follow-up if the customer has more contacts of the category
    in the days after it than the contact itself accounts for.
    """
    customer = spec.keys[0]
    matter, contact = [customer, "tipo"], ["cod_interac_cli", "tip_canal", "feh_fecha_hora"]
    contacts = (action_rows.where(F.col("tipo") != F.lit("")).groupBy(*matter, *contact)
                .agg(F.max(F.col("cod_llamada").isNotNull().cast("long")).alias("phone"))
                .withColumn("at", F.unix_micros("feh_fecha_hora")).withColumn("n", F.lit(1).cast("long")))
    # The same contact may be stored with several times or channels.
    itself = Window.partitionBy(*matter, "cod_interac_cli").orderBy("at").rangeBetween(1, days * DAY)
    contacts = contacts.withColumn("own_n", F.coalesce(F.sum("n").over(itself), F.lit(0))).withColumn(
        "own_phone", F.coalesce(F.sum("phone").over(itself), F.lit(0)))
    ends = F.explode(F.array(F.struct((F.col("at") + 1).alias("at"), F.lit(-1).alias("sign")),
                             F.struct((F.col("at") + days * DAY + 1).alias("at"), F.lit(1).alias("sign"))))
    asked = contacts.select(*matter, *contact, "own_n", "own_phone", ends.alias("end")).select(*matter, *contact, "own_n", "own_phone", "end.*")
    counted = (totals_before(contacts.select(*matter, "at", "n", "phone"), asked, matter, ["n", "phone"])
               .groupBy(*matter, *contact).agg((F.sum(F.col("sign") * F.col("n")) > F.max("own_n")).alias("again"),
                                               (F.sum(F.col("sign") * F.col("phone")) > F.max("own_phone")).alias("by_phone")))
    return (counted.groupBy("tipo", "tip_canal")
            .agg(F.count("*").alias("contactos"), F.count_if("again").alias("repetidos"), F.count_if("by_phone").alias("repetidos_telefono"))
            .withColumn("tasa", F.col("repetidos") / F.col("contactos")))


def _all_topics(df: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """One row per topic of `columns`, whose lists run in step, also for topics that `df` lacks."""
    names = list(columns)
    rows = F.explode(F.arrays_zip(*[F.array(*map(F.lit, v)).alias(n) for n, v in columns.items()]))
    return df.sparkSession.range(1).select(rows.alias("t")).select("t.*").join(df, names, "left")


def web_topic_conversion(action_rows: DataFrame, events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, days: int = 30) -> DataFrame:
    """Per web topic: pairs that visited its pages, and those with an action of its category within `days` after a visit.

    Hits and actions are reduced to their first and last instant per day. An
    action follows a visit in time if it does so on the same day, or if the last
    hit of the days before is recent enough.
    """
    pair = list(spec.keys)
    category = dict(spec.topic_categories)
    no_time = F.lit(None).cast("long")
    visits = topic_hits(events.where(F.col(spec.web_keys[1]).isNotNull()), spec).where(F.col("tema").isin(*category)).select(
        *[F.col(w).alias(k) for w, k in zip(spec.web_keys, pair, strict=True)], "tema", (F.col("fecha_evento") * 1000).alias("hit"), no_time.alias("action"))
    topic_of = F.create_map(*[F.lit(x) for topic, name in category.items() for x in (name, topic)])
    actions = action_rows.where(F.col("tipo").isin(*category.values())).select(
        *pair, F.try_element_at(topic_of, "tipo").alias("tema"), no_time.alias("hit"), F.unix_micros("feh_fecha_hora").alias("action"))
    by_day = (visits.union(actions).groupBy(*pair, "tema", day_start(F.coalesce("hit", "action")).alias("day"))
              .agg(F.min("hit").alias("first_hit"), F.max("hit").alias("last_hit"), F.min("action").alias("first_action"), F.max("action").alias("last_action")))
    before = Window.partitionBy(*pair, "tema").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    recent = F.col("first_action") - F.max("last_hit").over(before) <= days * DAY
    followed = F.coalesce(recent, F.lit(False)) | F.coalesce(F.col("first_hit") < F.col("last_action"), F.lit(False))
    pairs = (by_day.select(*pair, "tema", "first_hit", followed.alias("followed"))
             .groupBy(*pair, "tema").agg(F.count("first_hit").alias("days"), F.max("followed").alias("followed")).where("days > 0"))
    counts = pairs.groupBy("tema").agg(F.count("*").alias("visitantes"), F.count_if("followed").alias("convertidos"))
    visitors, converted = (F.coalesce(c, F.lit(0)) for c in ("visitantes", "convertidos"))
    return _all_topics(counts.withColumn("tipo", F.element_at(F.create_map(*[F.lit(x) for t in category.items() for x in t]), F.col("tema"))),
                       {"tema": list(category), "tipo": list(category.values())}).select(
        "tema", "tipo", visitors.alias("visitantes"), converted.alias("convertidos"), F.try_divide(converted, visitors).alias("tasa"))


def call_reduction_by_topic(action_rows: DataFrame, events: DataFrame, interactions: DataFrame,
                            spec: FeatureSpec = DEFAULT_SPEC, days: int = 90) -> DataFrame:
    """Per web topic: phone contacts of its visitors in the `days` before and after their first visit.

    Only first visits with that many days of contacts on both sides count. A
    customer has one first visit per topic, so a contact meets at most as many
    rows as there are topics.
    """
    customer, span = spec.keys[0], days * DAY
    period = interactions.agg(F.min(F.unix_micros("feh_fecha_hora")).alias("start"), F.max(F.unix_micros("feh_fecha_hora")).alias("end"))
    visits = (topic_hits(events, spec).groupBy(F.col(spec.web_keys[0]).alias(customer), "tema").agg((F.min("fecha_evento") * 1000).alias("visit"))
              .join(F.broadcast(period), F.col("visit").between(F.col("start") + span, F.col("end") - span)).select(customer, "tema", "visit"))
    visitors = visits.groupBy("tema").agg(F.count("*").alias("clientes"))
    calls = (action_rows.where(F.col("cod_llamada").isNotNull())
             .select(customer, "cod_interac_cli", F.unix_micros("feh_fecha_hora").alias("at")).distinct())
    listed = visits.groupBy(customer).agg(F.collect_list(F.struct("tema", "visit")).alias("visits"))
    near = F.filter("visits", lambda v: (F.col("at") >= v["visit"] - span) & (F.col("at") < v["visit"] + span))
    sides = (calls.join(listed, customer).select(customer, "cod_interac_cli", "at", F.explode(near).alias("v"))
             .select("v.tema", customer, "cod_interac_cli", (F.col("at") < F.col("v.visit")).alias("before")).distinct()
             .groupBy("tema").agg(F.count_if("before").alias("llamadas_antes"), F.count_if(~F.col("before")).alias("llamadas_despues")))
    whole = _all_topics(visitors.join(sides, "tema", "left"), {"tema": [name for name, _ in spec.topics]}).na.fill(0)
    change = F.try_divide(F.col("llamadas_despues") - F.col("llamadas_antes"), F.col("llamadas_antes"))
    return whole.select("tema", "clientes", "llamadas_antes", "llamadas_despues", change.alias("variacion"))


def customer_journeys(action_rows: DataFrame, events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, days: int = 7) -> DataFrame:
    """Runs of a customer's web sessions and contacts without a pause of more than `days`, one row per run.

    A session or contact counts once, at its first appearance. Whatever happens
    on one day belongs together (`days` is at least 1), so each day is summed up
    before a customer's days are put in order. Columns: first and last instant,
    sessions, contacts, calls, the topics visited, and whether a call came after
    a session.
    """
    customer, visitor = spec.keys[0], spec.web_keys[0]
    no_time = F.lit(None).cast("long")
    met = [f"met_{topic}" for topic, _ in spec.topics]
    sessions = (events.where(F.col(visitor).isNotNull() & F.col("session_id").isNotNull())
                .groupBy(F.col(visitor).alias(customer), "session_id")
                .agg((F.min("fecha_evento") * 1000).alias("session"),
                     *[F.max(F.coalesce(F.col("url").contains(marker), F.lit(False))).alias(m) for m, (_, marker) in zip(met, spec.topics, strict=True)])
                .select(customer, "session", no_time.alias("contact"), no_time.alias("call"), *met))
    contacts = (action_rows.where(F.col("cod_interac_cli").isNotNull()).groupBy(customer, "cod_interac_cli")
                .agg(F.min(F.unix_micros("feh_fecha_hora")).alias("contact"), F.max(F.col("cod_llamada").isNotNull()).alias("by_phone"))
                .select(customer, no_time.alias("session"), "contact", F.when(F.col("by_phone"), F.col("contact")).alias("call"),
                        *[F.lit(False).alias(m) for m in met]))
    at = F.coalesce("session", "contact")
    by_day = (sessions.union(contacts).groupBy(customer, day_start(at).alias("day"))
              .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.min("session").alias("first_session"), F.max("call").alias("last_call"),
                   *[F.count(c).alias(f"{c}s") for c in ("session", "contact", "call")], *[F.max(m).alias(m) for m in met]))
    in_order = Window.partitionBy(customer).orderBy("day")
    pause = F.col("first") - F.lag("last").over(in_order)
    runs = (by_day.withColumn("starts", F.coalesce(pause > days * DAY, F.lit(True)).cast("long"))
            .withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    topics = F.array_compact(F.array(*[F.when(F.max(m), F.lit(topic)) for m, (topic, _) in zip(met, spec.topics, strict=True)]))
    return runs.groupBy(customer, "run").agg(
        F.timestamp_micros(F.min("first")).alias("inicio"), F.timestamp_micros(F.max("last")).alias("fin"),
        F.sum("sessions").alias("sesiones"), F.sum("contacts").alias("contactos"), F.sum("calls").alias("llamadas"),
        F.array_sort(topics).alias("temas"),
        F.coalesce(F.max("last_call") > F.min("first_session"), F.lit(False)).cast("int").alias("llamada_tras_web")).drop("run")
