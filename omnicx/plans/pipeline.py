"""The daily full rebuild of every derived table and both exports.

Each run writes a complete new set of tables into its own folder and, once
every table exists, records itself as completed; readers take the latest
completed run. Nothing from earlier runs is removed or altered, so a rerun
with unchanged sources reproduces the same tables and a run stopped midway
is simply started again. Within a run each step's table is written once
and the next steps read the stored table rather than recomputing its
lineage. Every step is preceded by an audit-log row; the log is append-only.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnicx.operators import actions as act
from omnicx.operators import facts, web
from omnicx.operators.sampling import cap_by_hash, uniform_hash
from omnicx.plans import feature_tables as ft
from omnicx.sources import delimited, fs, tables
from omnicx.sources.loader import Sources
from omnicx.sources.schemas import FEATURE_SOURCES
from omnicx.spec import DEFAULT_SPEC, FeatureSpec

log = logging.getLogger(__name__)

AUDIT_TABLE = "audit_log"


def capped(df: DataFrame, cap: int) -> DataFrame:
    """At most `cap` rows, chosen by a hash of each row's values, spread over the cluster."""
    return cap_by_hash(df.withColumn("_u", uniform_hash(0, df.columns)), "_u", cap).drop("_u")


def export_table(df: DataFrame, path: str, cap: int, sep: str = "|") -> DataFrame:
    """Write a capped pipe-delimited export and return it read back as text."""
    delimited.export_delimited(capped(df, cap), path, sep)
    return delimited.read_delimited_text(df.sparkSession, path, df.columns, sep)


COMPLETED_RUNS = "completed_runs"
CURRENT_TABLES = "current_tables"


@dataclass
class RunContext:
    """One rebuild: its tables go to `<root>/runs/<run_id>/`, its log rows to the shared log."""

    spark: SparkSession
    root: str
    run_id: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, "runs", self.run_id, name)

    def log_step(self, step: str) -> None:
        row = self.spark.range(1).select(
            F.current_timestamp().alias("fecha"), F.lit(step).alias("operacion"), F.lit(self.run_id).alias("ejecucion"))
        tables.append_rows(row.coalesce(1), os.path.join(self.root, AUDIT_TABLE))

    def make_current(self, names: list[str]) -> None:
        """Let readers of the tables `names` see this run's version from now on, all of them at once."""
        rows = self.spark.range(1).select(
            F.explode(F.array(*map(F.lit, names))).alias("tabla"), F.lit(self.run_id).alias("ejecucion"), F.current_timestamp().alias("fecha"))
        tables.append_rows(rows.coalesce(1), os.path.join(self.root, CURRENT_TABLES))


def new_run(spark: SparkSession, root: str | None = None, run_id: str | None = None) -> RunContext:
    return RunContext(spark, tables.table_root(spark, root), run_id or uuid.uuid4().hex)


def replace_current(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replace the named table in full, with an audit-log row, and return the stored rows.

    Readers see the earlier version until the new one is complete, so a job
    that stops midway leaves the table as it was.
    """
    run = new_run(df.sparkSession, root)
    run.log_step(name)
    stored = tables.replace_table(df, run.path(name))
    run.make_current([name])
    return stored


def replace_export(df: DataFrame, name: str, cap: int, root: str | None = None) -> DataFrame:
    """Replace the named text export the same way, and return it read back as text.

    The rows are stored first, because choosing those below the cap reads them several times.
    """
    run = new_run(df.sparkSession, root)
    run.log_step(name)
    back = export_table(tables.stored(df, f"{name}-rows"), run.path(name), cap)
    run.make_current([name])
    return back


def current_path(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """Folder of the current version of a named table or export; None before the first."""
    root = tables.table_root(spark, root)
    path = os.path.join(root, CURRENT_TABLES)
    if not fs.exists(spark, path):
        return None
    last = spark.read.parquet(path).where(F.col("tabla") == name).orderBy(F.desc("fecha"), "ejecucion").first()
    return os.path.join(root, "runs", last.ejecucion, name) if last else None


def audit_rows(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The audit log under `root`, optionally only the rows of one run."""
    schema = T.StructType(tables.AUDIT_SCHEMA.fields + [T.StructField("ejecucion", T.StringType(), True)])
    rows = spark.read.schema(schema).parquet(os.path.join(root, AUDIT_TABLE))
    return rows if run_id is None else rows.where(F.col("ejecucion") == run_id)


def latest_run_folder(spark: SparkSession, root: str) -> str | None:
    """Folder of the tables of the most recent completed rebuild under `root`."""
    path = os.path.join(root, COMPLETED_RUNS)
    if not fs.exists(spark, path):
        return None
    last = spark.read.parquet(path).orderBy(F.col("fecha").desc()).select("ejecucion").first()
    return os.path.join(root, "runs", last[0]) if last else None


def check_sources(src: Sources) -> None:
    """Fail before any write when a source table or declared column is missing."""
    for name in FEATURE_SOURCES:
        src[name]


def build_all_feature_tables(spark: SparkSession, source_dir: str, root: str | None = None,
                             spec: FeatureSpec = DEFAULT_SPEC, run_id: str | None = None) -> tuple[DataFrame, str]:
    """Rebuild every derived table and both exports under `root`.

    Returns one row per written table with its row count, and the run id
    whose rows the audit log holds.
    """
    ctx = new_run(spark, root, run_id)
    src = Sources(spark, source_dir)
    check_sources(src)
    ctx.log_step("start")
    counts: dict[str, int] = {}
    stored: dict[str, DataFrame] = {}

    def step(name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        ctx.log_step(name)
        out = tables.replace_table(build(), ctx.path(name), partition_by)
        stored[name] = out
        counts[name] = out.count()
        return out

    (ck, kk), (wc, wk) = spec.keys, spec.web_keys
    base = step("customer_base", lambda: ft.customer_base(src, spec))
    inv = step("invoice_means", lambda: facts.invoice_mean(src.invoices, spec.keys))
    clm = step("claim_counts", lambda: facts.claim_count(src.claims, spec.keys))
    activity = step("web_topic_activity", lambda: web.topic_activity(src.web_events, spec))
    ses = step("session_sums", lambda: web.session_sums(src.daily_sessions, spec))
    topics = web.topic_features_from_activity(activity, spec)
    enriched = step("customer_enriched", lambda: ft.enrich(
        base, [inv, clm, ses.withColumnRenamed(wc, ck).withColumnRenamed(wk, kk),
               topics.withColumnRenamed(wc, ck).withColumnRenamed(wk, kk)], spec
    ).select(*base.columns, *ft.feature_columns(spec)))
    ca = step("customer_actions", lambda: ft.customer_actions(src, spec))
    ka = step("contract_actions", lambda: ft.contract_actions(src, spec))
    table = step("action_table", lambda: act.attach_actions(ca, ka, enriched, spec))
    counts_t = step("action_channel_counts", lambda: act.action_channel_counts(table, spec))
    customer = step("customer_table", lambda: act.with_channel_counts(enriched, act.channel_pivot(counts_t, spec), spec))

    ctx.log_step("export_action_table")
    exported = export_table(ft.action_export_rows(table, spec), ctx.path("export_action_table"), spec.export_cap)
    counts["export_action_table"] = exported.count()
    ctx.log_step("export_customer_table")
    exported = export_table(ft.customer_export_rows(customer, spec), ctx.path("export_customer_table"), spec.export_cap)
    counts["export_customer_table"] = exported.count()
    ctx.log_step("end")
    done = spark.range(1).select(F.lit(ctx.run_id).alias("ejecucion"), F.current_timestamp().alias("fecha"))
    tables.append_rows(done.coalesce(1), os.path.join(ctx.root, COMPLETED_RUNS))
    ctx.make_current(list(counts))
    summary = spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "tabla string, filas bigint")
    return summary, ctx.run_id
