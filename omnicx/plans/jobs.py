"""Named jobs: each takes a session and the folder of source tables.

These are the entry points a scheduler or notebook calls. Each reads the
raw sources it needs with their declared schemas and returns the job's
result as a lazy DataFrame; jobs that must write tables do so under the
session's shared work folder (see `omnicx.sources.tables.work_dir`).
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicx.operators import actions as act
from omnicx.operators import contacts
from omnicx.operators import customers as cust
from omnicx.operators import evaluation as ev
from omnicx.operators import facts, quality, reports, sampling, web
from omnicx.operators import features as feat
from omnicx.plans import campaigns, contact_forecast, modeling, pipeline, segments
from omnicx.plans import datasets as ds
from omnicx.plans import feature_tables as ft
from omnicx.plans.incremental import restricted_sources
from omnicx.sources import delimited, tables
from omnicx.sources.loader import Sources
from omnicx.sources.schemas import FEATURE_SOURCES
from omnicx.spec import DEFAULT_SPEC
from omnicx.streaming import jobs as streams
from omnicx.streaming import merge

SPEC = DEFAULT_SPEC


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# --- customers and contracts -------------------------------------------------

def customer_dates_and_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer epoch dates as calendar dates, no-date marker handled, and age at the analysis date."""
    return cust.customer_dates_and_age(_src(spark, source_dir).customers, SPEC)


def contact_presence_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact details reduced to 0/1 presence flags; no raw value leaves the source."""
    return cust.contact_presence_flags(_src(spark, source_dir).customers)


def trim_customer_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 21 customer code columns without fixed-width padding."""
    return cust.trim_customer_codes(_src(spark, source_dir).customers)


def build_customer_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per customer-contract pair: key and the 40 changed or derived columns."""
    base = pipeline.replace_current(ft.customer_base(_src(spark, source_dir), SPEC), "customer_base")
    return base.select(*cust.BASE_DERIVED_COLUMNS)


# --- per-pair features -------------------------------------------------------

def invoice_mean_per_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact mean invoice amount per pair over all billing history."""
    return pipeline.replace_current(facts.invoice_mean(_src(spark, source_dir).invoices, SPEC.keys), "invoice_means")


def claim_count_per_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct claims per pair."""
    return pipeline.replace_current(facts.claim_count(_src(spark, source_dir).claims, SPEC.keys), "claim_counts")


def web_topic_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pair and web topic: distinct sessions, first and last hit, from one scan of the log."""
    return pipeline.replace_current(web.topic_activity(_src(spark, source_dir).web_events, SPEC), "web_topic_activity")


def session_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive session sums per pair before the analysis date, last year and last month."""
    return web.session_sums(_src(spark, source_dir).daily_sessions, SPEC)


def daily_sessions_from_web(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Daily distinct-session counts per pair derived from raw page hits.

    The result replaces a table partitioned by year and month, so period
    filters on it read only the partitions they need; the stored rows are returned.
    """
    daily = web.daily_sessions_from_web(_src(spark, source_dir).web_events, SPEC)
    path = target or tables.table_path(spark, f"daily_sessions_from_web-{uuid.uuid4().hex[:8]}")
    stored = tables.replace_table(daily, path, partition_by=["year", "month"])
    return stored.select(*daily.columns)


def build_customer_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer base plus the 35 billing, claim, session and topic features (key and features shown)."""
    enriched = pipeline.replace_current(ft.customer_enriched(_src(spark, source_dir), SPEC), "customer_enriched")
    return enriched.select(*SPEC.keys, *ft.feature_columns(SPEC))


# --- CRM actions -------------------------------------------------------------

def classify_action_subtypes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each action's stripped subtype and its business category."""
    return act.classify_action_subtypes(_src(spark, source_dir).actions, SPEC)


def build_customer_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, categorised customer-level actions with their contact's channel."""
    return pipeline.replace_current(ft.customer_actions(_src(spark, source_dir), SPEC), "customer_actions")


def build_contract_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, categorised contract-level actions with their contact's channel."""
    return pipeline.replace_current(ft.contract_actions(_src(spark, source_dir), SPEC), "contract_actions")


def build_action_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (action, reached pair) rows: the 21 action columns and the pair."""
    table = pipeline.replace_current(ft.action_table(_src(spark, source_dir), SPEC), "action_table")
    return table.select(*act.ACTION_COLUMNS, *SPEC.keys)


def latest_action_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every action id: the loads are merged into a table keyed by it."""
    loads = _src(spark, source_dir).actions
    table = os.path.join(streams.stream_folder(spark, "latest_actions", source_dir), "result")
    streams.merge_action_loads(spark, table, loads)
    return merge.read_table(spark, table, ["cod_accion_cliente"], loads.schema)


def action_channel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classified actions per pair, category and raw channel."""
    return pipeline.replace_current(ft.action_channel_counts(_src(spark, source_dir), SPEC), "action_channel_counts")


def channel_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web, other and total classified actions per pair for each category."""
    return ft.channel_pivot(_src(spark, source_dir), SPEC)


def build_customer_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship customer table: key and the 18 zero-filled channel counts shown."""
    table = pipeline.replace_current(ft.customer_table(_src(spark, source_dir), SPEC), "customer_table")
    return table.select(*SPEC.keys, *act.channel_column_names(SPEC))


def build_customer_table_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table as the original left-join chain builds it (pairs may repeat)."""
    table = ft.customer_table_fanout(_src(spark, source_dir), SPEC)
    return table.select(*SPEC.keys, *act.channel_column_names(SPEC))


# --- model evaluation over scored validation rows ----------------------------

def _scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _src(spark, source_dir).model_scores


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four true-versus-predicted cells per task and model, empty cells included."""
    return ev.confusion_matrix(_scores(spark, source_dir))


def confusion_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion cells as shares of their true class."""
    return ev.confusion_normalized(_scores(spark, source_dir))


def binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy, error, recall, FPR, precision, specificity and F1 per task and model."""
    return ev.binary_metrics(_scores(spark, source_dir))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC per task and model."""
    return ev.roc_auc(_scores(spark, source_dir))


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC points per task and model."""
    return ev.roc_curve(_scores(spark, source_dir))


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every metric and AUC per task and model, ranked by AUC within the task."""
    return ev.compare_models(_scores(spark, source_dir))


def approx_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """AUC per task and model from at most 1,000 quantile thresholds."""
    return ev.approx_roc_auc(_scores(spark, source_dir))


# --- sampling, balancing and data sets ---------------------------------------

def sample_customer_base(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """A repeatable half sample of the customer base, capped at one million rows, for trial runs."""
    base = ft.customer_base(_src(spark, source_dir), SPEC)
    return sampling.sample_rows(base, list(SPEC.keys), 0.5, seed, cap=1_000_000).select(*SPEC.keys)


def undersample_classes(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """The same number of pairs of each e-billing label value (150,000 at full size)."""
    base = ft.customer_base(_src(spark, source_dir), SPEC)
    chosen = sampling.undersample(base, ds.EBILLING_LABEL, 150_000, list(SPEC.keys), seed)
    return chosen.select(*SPEC.keys, ds.EBILLING_LABEL)


def train_validation_split(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """Balanced pairs assigned 70/30 to training and validation, by customer."""
    balanced = undersample_classes(spark, source_dir, seed)
    return ds.split_by_customer(balanced, seed).select(*SPEC.keys, "conjunto")


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and share per e-billing label value, with the imbalance ratio."""
    base = ft.customer_base(_src(spark, source_dir), SPEC)
    return reports.class_balance(base, ds.EBILLING_LABEL).withColumnRenamed(ds.EBILLING_LABEL, "label")


def ebilling_dataset(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """Balanced e-billing examples from the customer table (key and label shown)."""
    table = ft.customer_table(_src(spark, source_dir), SPEC)
    return ds.ebilling_dataset(table, 150_000, seed, SPEC).select(*SPEC.keys, "label")


def complaint_channel_dataset(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """Balanced complaint examples labelled by whether they came through the web."""
    rows = ft.action_links(_src(spark, source_dir), SPEC)
    return ds.complaint_channel_dataset(rows, 90_000, seed, SPEC)


# --- business summaries ------------------------------------------------------

def ebilling_rate_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-billing share of contracts per tariff and customer segment."""
    return reports.ebilling_rate_by_segment(ft.customer_base(_src(spark, source_dir), SPEC))


def ebilling_by_web_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-billing uptake of pairs that visited the e-billing web pages versus those that did not."""
    return reports.ebilling_by_web_visit(ft.customer_enriched(_src(spark, source_dir), SPEC))


def complaint_channel_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly complaint actions by web, other and unknown channel."""
    return reports.complaint_channel_by_month(ft.action_links(_src(spark, source_dir), SPEC), SPEC)


def customer_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct contacts per customer and channel."""
    src = _src(spark, source_dir)
    return reports.customer_channel_mix(src.actions, src.interactions, SPEC)


def approx_topic_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct sessions per web topic over the whole log."""
    return reports.approx_topic_sessions(_src(spark, source_dir).web_events, SPEC)


def approx_invoice_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice count and approximate median and 90th percentile per invoice kind."""
    return reports.approx_invoice_quantiles(_src(spark, source_dir).invoices)


def approx_active_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct self-service web customers per month."""
    return reports.approx_active_customers_by_month(_src(spark, source_dir).web_events)


# --- source checks -----------------------------------------------------------

def load_sources_with_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts and exact repeated rows of the eight sources, read with declared types."""
    src = _src(spark, source_dir)
    return quality.source_repeats({name: src[name] for name in FEATURE_SOURCES})


_FACT_KEYS = {
    "invoices": ("cod_cliente", "cod_contrato"),
    "claims": ("cod_cliente", "cod_contrato"),
    "web_events": ("cliente", "contrato"),
    "daily_sessions": ("cliente", "contrato"),
}


def source_key_integrity(spark: SparkSession, source_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows and orphaned rows per fact table; orphans are written to a quarantine table."""
    src = _src(spark, source_dir)
    flagged = {"contracts": (quality.flag_orphans(src.contracts, ("cod_cliente",), src.customers, ("cod_cliente",)),
                             ("cod_cliente", "cod_contrato"))}
    for name, keys in _FACT_KEYS.items():
        flagged[name] = (quality.flag_orphans(src[name], keys, src.contracts, SPEC.keys), keys)
    quarantine = None
    for name, (df, keys) in flagged.items():
        q = quality.quarantine_rows(name, df, keys)
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    tables.replace_table(quarantine, quarantine_path or tables.table_path(spark, f"quarantine-{uuid.uuid4().hex}"))
    summary = None
    for name, (df, _) in flagged.items():
        s = quality.integrity_summary(name, df)
        summary = s if summary is None else summary.unionByName(s)
    return summary


# --- feature preparation for models ------------------------------------------

def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return ft.customer_enriched(_src(spark, source_dir), SPEC)


def date_feature_columns() -> list[str]:
    return ["fec_alta_cliente", "fec_baja_cliente", "fec_nac_cte", "fec_verificacion"] + [
        c for name, _ in SPEC.topics for c in (f"prim_{name}", f"ult_{name}")]


def fill_missing_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base text columns with NULL or '' replaced by their own category, 'NULO'."""
    base = ft.customer_base(_src(spark, source_dir), SPEC)
    return feat.fill_missing_categories(base, SPEC.keys, cust.BASE_STRING_COLUMNS)


def missing_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """0/1 flags of missing numeric features, set before imputation."""
    return feat.missing_indicators(_enriched(spark, source_dir), SPEC.keys, feat.NUMERIC_FEATURES)


def impute_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric features as doubles with missing values replaced by the column mean."""
    return feat.impute_mean(_enriched(spark, source_dir), SPEC.keys, feat.NUMERIC_FEATURES)


def dates_to_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date features as yyyyMMdd integers."""
    return feat.dates_to_int(_enriched(spark, source_dir), SPEC.keys, date_feature_columns())


def scale_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imputed numeric features scaled to the unit interval by their minimum and maximum."""
    imputed = impute_mean(spark, source_dir)
    return feat.scale_unit(imputed, SPEC.keys, feat.NUMERIC_FEATURES)


def index_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category numbered by frequency (ties by text), unseen values in one extra slot."""
    filled = fill_missing_categories(spark, source_dir)
    cols = list(cust.BASE_STRING_COLUMNS)
    indexer = StringIndexer(inputCols=cols, outputCols=[f"{c}_idx" for c in cols], handleInvalid="keep",
                            stringOrderType="frequencyDesc").fit(filled)
    return indexer.transform(filled).select(*SPEC.keys, *[f"{c}_idx" for c in cols])


def one_hot_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category index as a 0/1 array with one extra slot for unseen values."""
    indexed = index_categories(spark, source_dir)
    cols = list(cust.BASE_STRING_COLUMNS)
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_v" for c in cols],
                            handleInvalid="keep", dropLast=True).fit(indexed)
    out = encoder.transform(indexed)
    return out.select(*SPEC.keys, *[vector_to_array(f"{c}_v").alias(f"{c}_vec") for c in cols])


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scaled numerics, missing flags and one-hot categories as one feature array, with the e-billing label."""
    enriched = _enriched(spark, source_dir)
    prep = feat.FeaturePrep(feat.NUMERIC_FEATURES, cust.BASE_STRING_COLUMNS).fit(enriched)
    labelled = enriched.where(F.col(ds.EBILLING_LABEL).isNotNull())
    return prep.transform(labelled).select(
        *SPEC.keys, vector_to_array("features").alias("features"),
        F.col(ds.EBILLING_LABEL).cast("double").alias("label"))


# --- task data sets, models and experiments ----------------------------------

def _customer_table_of(src: Sources, base: DataFrame, drawn: DataFrame) -> DataFrame:
    """The customer table of the rows `drawn` from `base`: all others are left out before the wide features are joined."""
    keys = list(SPEC.keys)
    reached = base.select(*keys).join(drawn.select(*keys).distinct(), keys, "left_semi")
    counts = ft.action_channel_counts(src, SPEC, ft.action_links(src, SPEC, reached))
    return ft.customer_table(src, SPEC, ft.customer_enriched(src, SPEC, drawn), counts)


def _task_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer base, stored once for all passes that draw task data sets."""
    return tables.stored(ft.customer_base(_src(spark, source_dir), SPEC), "task-base")


def _task_dataset(spark: SparkSession, source_dir: str, task: str, seed: int, base: DataFrame | None = None) -> DataFrame:
    """Rows are drawn by their keys and label alone; only the rows drawn get the wide features.

    The number of rows drawn has a bound, so the sources are filtered by their pairs before anything is grouped or joined.
    """
    src = _src(spark, source_dir)
    keys = list(SPEC.keys)
    base = _task_base(spark, source_dir) if base is None else base
    if task == ds.EBILLING:
        drawn = tables.stored(ds.ebilling_dataset(base, 150_000, seed, SPEC), "ebilling-rows")
        few = restricted_sources(src, drawn.select(*keys).distinct(), SPEC, few=True)
        table = _customer_table_of(few, base, drawn.drop("label"))
        return table.withColumn("label", F.col(ds.EBILLING_LABEL).cast("double"))
    links = ft.action_links(src, SPEC, base.select(*keys)).where(F.col("tipo") == F.lit(ds.COMPLAINT_CATEGORY))
    drawn = tables.stored(ds.complaint_channel_dataset(tables.stored(links, "complaints"), 90_000, seed, SPEC), "complaint-rows")
    drawn_pairs = drawn.select(*keys).distinct()
    # A repeated pair has repeated its action rows already.
    pairs = base.join(drawn_pairs, keys, "left_semi").dropDuplicates(keys)
    enriched = ft.customer_enriched(restricted_sources(src, drawn_pairs, SPEC, few=True), SPEC, pairs)
    return drawn.join(enriched, keys).select(*act.ACTION_COLUMNS, *enriched.columns, "label")


def _model_dir(spark: SparkSession, source_dir: str) -> str:
    """A fresh folder for the models fitted in this call on data from one source folder."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return os.path.join(tables.work_dir(spark), "models", tag, uuid.uuid4().hex)


def prepare_model_features(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """The e-billing data set as feature arrays, with the preparation fitted on its training side."""
    dataset = _task_dataset(spark, source_dir, ds.EBILLING, seed)
    marked = ds.split_by_customer(dataset, seed).checkpoint()
    prep = modeling.task_features(ds.EBILLING, marked.columns).fit(marked.where(F.col("conjunto") == "train"))
    return prep.transform(marked).select(*SPEC.keys, "conjunto", "label",
                                         vector_to_array("features").alias("features"))


def _fit_both_tasks(spark: SparkSession, source_dir: str, model_name: str, seed: int) -> DataFrame:
    out = None
    base = _task_base(spark, source_dir)
    for task in (ds.EBILLING, ds.COMPLAINT_CHANNEL):
        train, validation = modeling.split_sides(_task_dataset(spark, source_dir, task, seed, base), seed)
        fitted = modeling.fit_task_model(train, validation, task, model_name,
                                         os.path.join(_model_dir(spark, source_dir), task, model_name))
        out = fitted.validation_scores if out is None else out.unionByName(fitted.validation_scores)
    return out


def fit_logistic_regression(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """Logistic regression per task: fitted on training rows, validation rows scored."""
    return _fit_both_tasks(spark, source_dir, "logistic_regression", seed)


def fit_decision_tree(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """One classification tree per task: fitted on training rows, validation rows scored."""
    return _fit_both_tasks(spark, source_dir, "decision_tree", seed)


def fit_random_forest(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """A 20-tree random forest per task: fitted on training rows, validation rows scored."""
    return _fit_both_tasks(spark, source_dir, "random_forest", seed)


def fit_gradient_boosted_trees(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """Ten rounds of gradient-boosted trees per task: fitted on training rows, validation rows scored."""
    return _fit_both_tasks(spark, source_dir, "gbt", seed)


def fit_linear_svm(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """A linear support-vector classifier per task: fitted on training rows, validation rows scored."""
    return _fit_both_tasks(spark, source_dir, "linear_svm", seed)


def score_with_saved_model(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED,
                           model_name: str = "logistic_regression") -> DataFrame:
    """Fit and save each task's model, reload it, and score every row of the task data set."""
    out = None
    models = _model_dir(spark, source_dir)
    base = _task_base(spark, source_dir)
    for task in (ds.EBILLING, ds.COMPLAINT_CHANNEL):
        path = os.path.join(models, task, model_name)
        dataset = _task_dataset(spark, source_dir, task, seed, base).checkpoint()
        train, validation = modeling.split_sides(dataset, seed)
        modeling.fit_task_model(train, validation, task, model_name, path)
        scored = modeling.score(modeling.load_model(path), dataset, task, model_name)
        out = scored if out is None else out.unionByName(scored)
    return out


def _experiment(spark: SparkSession, source_dir: str, task: str, seed: int) -> DataFrame:
    dataset = _task_dataset(spark, source_dir, task, seed)
    table, scores = modeling.run_experiment(spark, dataset, task, seed, _model_dir(spark, source_dir))
    root = os.path.join(tables.table_root(spark), "experiments", uuid.uuid4().hex)
    tables.replace_table(scores, os.path.join(root, f"validation_scores_{task}"))
    stored = tables.replace_table(table, os.path.join(root, f"model_comparison_{task}"))
    return stored.select("modelo", "accuracy", "error", "recall", "fpr", "precision", "specificity", "f1", "auc",
                         "rango")


def ebilling_experiment(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """E-billing end to end: balanced data, split by customer, five models, metrics and AUC."""
    return _experiment(spark, source_dir, ds.EBILLING, seed)


def complaint_channel_experiment(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """Complaint channel end to end: balanced complaints, split by customer, five models, metrics and AUC."""
    return _experiment(spark, source_dir, ds.COMPLAINT_CHANNEL, seed)


# --- full rebuild, audit log and exports -------------------------------------

def build_all_feature_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily full rebuild of every derived table and both exports; one row per table with its rows."""
    summary, _ = pipeline.build_all_feature_tables(spark, source_dir, spec=SPEC)
    return summary


def audit_log_of_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit-log rows appended by one full rebuild, in run order."""
    root = tables.table_root(spark)
    _, run_id = pipeline.build_all_feature_tables(spark, source_dir, root, SPEC)
    return pipeline.audit_rows(spark, root, run_id).select("fecha", "operacion")


def _export_dir(spark: SparkSession, name: str) -> str:
    """A fresh export folder for this call; earlier exports are left as they are."""
    return os.path.join(tables.table_root(spark), "exports", f"{name}-{uuid.uuid4().hex}")


EXPORT_ACTION_COLUMNS = [c for c in act.ACTION_COLUMNS if c != "des_comentario"] + list(SPEC.keys)
EXPORT_CUSTOMER_COLUMNS = [
    "cod_cliente", "cod_contrato", "importe_medio", "reclamaciones", "sesiones_total", "sesiones_ult_mes",
    "sesiones_ult_anyo", "fec_alta_cliente", "edad", "ind_facturacion_eltrn", "tip_cliente",
] + act.channel_column_names(SPEC)


def _action_export_rows(spark: SparkSession, source_dir: str, cap: int) -> DataFrame:
    """At most `cap` classified action-table rows: chosen by action and pair, so that only they get the wide features."""
    src = _src(spark, source_dir)
    # A pair may have several base rows, which the hash tells apart.
    row_keys = [SPEC.keys[0], "_row"]
    base = ft.customer_base(src, SPEC)
    base = tables.stored(base.withColumn("_row", F.xxhash64(*base.columns)), "export-base")
    links = ft.action_links(src, SPEC, base.select(*SPEC.keys, "_row")).where(F.col("tipo") != F.lit("")).drop("des_comentario")
    chosen = tables.stored(pipeline.capped(tables.stored(links, "export-links"), cap), "export-chosen")
    # A repeated base row has repeated its action rows already.
    reached = tables.stored(base.join(chosen.select(*row_keys).distinct(), row_keys, "left_semi").dropDuplicates(row_keys), "export-reached")
    table = chosen.drop(SPEC.keys[1]).join(ft.customer_enriched(src, SPEC, reached), row_keys)
    enriched = [c for c in reached.columns if c != "_row"] + ft.feature_columns(SPEC)
    return ft.action_export_rows(table.select(*[c for c in act.ACTION_COLUMNS if c != "des_comentario"], *enriched), SPEC)


def export_action_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classified action rows as capped pipe-delimited text, read back as text."""
    rows = _action_export_rows(spark, source_dir, SPEC.export_cap)
    back = pipeline.replace_export(rows, "export_action_table", SPEC.export_cap)
    return back.select(*EXPORT_ACTION_COLUMNS)


def _customer_export_rows(spark: SparkSession, source_dir: str, cap: int) -> DataFrame:
    """At most `cap` customer-table rows, chosen from the base, so that only they get the wide features."""
    src = _src(spark, source_dir)
    base = tables.stored(ft.customer_base(src, SPEC), "export-base")
    chosen = tables.stored(pipeline.capped(base, cap), "export-chosen")
    return ft.customer_export_rows(_customer_table_of(src, base, chosen), SPEC)


def export_customer_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table without customer-identifying columns as capped pipe-delimited text, read back."""
    rows = _customer_export_rows(spark, source_dir, SPEC.export_cap)
    back = pipeline.replace_export(rows, "export_customer_table", SPEC.export_cap)
    return back.select(*EXPORT_CUSTOMER_COLUMNS)


def import_exported_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """An exported customer table loaded back with its declared column types."""
    rows = _customer_export_rows(spark, source_dir, SPEC.export_cap)
    path = _export_dir(spark, "customer_table_for_import")
    pipeline.export_table(tables.stored(rows, "export-rows"), path, SPEC.export_cap)
    result = delimited.import_delimited(spark, path, rows.schema)
    rejected = result.rejected_count()
    if rejected:
        tables.replace_table(result.rejected, _export_dir(spark, "customer_table_rejected"))
        logging.getLogger(__name__).warning("%d exported rows did not parse and were set aside", rejected)
    return result.rows.select(*EXPORT_CUSTOMER_COLUMNS)


# --- streaming -----------------------------------------------------------------

def stream_web_topic_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web topic activity per pair, maintained from the page-hit stream."""
    return streams.web_topic_activity(spark, source_dir, SPEC)


def stream_daily_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily distinct sessions per pair, maintained from the page-hit stream."""
    return streams.daily_sessions(spark, source_dir, SPEC)


def stream_invoice_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean invoice amount per pair, maintained from the invoice stream."""
    return streams.invoice_means(spark, source_dir, SPEC)


def stream_action_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version per action id, maintained from the action loads."""
    return streams.action_upserts(spark, source_dir)


def stream_action_channel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classified action counts per pair, category and channel, maintained from the action loads."""
    return streams.action_channel_counts(spark, source_dir, SPEC)


def incremental_customer_table_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table built from rows before a cutoff, then refreshed from the changes since.

    After the refresh it must equal the full rebuild; key and channel counts are shown.
    """
    from omnicx.plans import incremental

    cutoff = SPEC.as_of
    path = os.path.join(tables.work_dir(spark), "incremental", uuid.uuid4().hex, "customer_table")
    incremental.full_build(spark, incremental.sources_before(spark, source_dir, cutoff), path, SPEC)
    refreshed = incremental.refresh(spark, source_dir, path, cutoff, SPEC)
    return refreshed.select(*SPEC.keys, *act.channel_column_names(SPEC))


def complaint_rate_by_tariff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complaint actions per 1,000 contracts and contracts with any complaint, per tariff and customer segment."""
    src = _src(spark, source_dir)
    return reports.complaint_rate_by_segment(ft.customer_base(src, SPEC), ft.action_links(src, SPEC), SPEC)


# --- what follows what in time -------------------------------------------------

def complaint_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each complaint with what was known of its pair before the contact, and whether it came through the web."""
    src = _src(spark, source_dir)
    return contacts.complaint_history(ft.action_links(src, SPEC), src.invoices, src.claims, src.web_events, SPEC)


def repeat_contact_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of contacts with a further one about the same matter within 30 days, per category and channel."""
    return contacts.repeat_contact_rate(ft.action_links(_src(spark, source_dir), SPEC), SPEC)


def web_topic_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each web topic's visitors with an action of its category within 30 days."""
    src = _src(spark, source_dir)
    return contacts.web_topic_conversion(ft.action_links(src, SPEC), src.web_events, SPEC)


def call_reduction_by_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone contacts in the 90 days before and after the first visit to each web topic."""
    src = _src(spark, source_dir)
    return contacts.call_reduction_by_topic(ft.action_links(src, SPEC), src.web_events, src.interactions, SPEC)


def customer_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web sessions and contacts of each customer joined into journeys, with those that end in a phone call marked."""
    src = _src(spark, source_dir)
    return contacts.customer_journeys(ft.action_links(src, SPEC), src.web_events, SPEC)


# --- segments and campaigns ------------------------------------------------------

def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five segments of customer-contract pairs by claims, web sessions, web actions and other actions."""
    return segments.customer_segments(ft.customer_table(_src(spark, source_dir), SPEC), SPEC)


def ebilling_campaign_ranking(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """Contracts still billed on paper, ranked by the best e-billing model; all others come along without a rank."""
    table = ft.customer_table(_src(spark, source_dir), SPEC, base=_task_base(spark, source_dir))
    ranked = campaigns.ebilling_ranking(table, _model_dir(spark, source_dir), 150_000, seed, SPEC)
    return pipeline.replace_current(ranked, "ebilling_campaign_ranking")


def phone_contact_forecast(spark: SparkSession, source_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """Each customer's chance of a phone contact in the 90 days after the reference date, and whether there was one."""
    src = _src(spark, source_dir)
    history = contact_forecast.customer_history(ft.customer_base(src, SPEC), ft.action_links(src, SPEC), src.web_events, src.claims,
                                                src.invoices, SPEC.as_of, 90, SPEC)
    return contact_forecast.forecast(history, seed, SPEC)
