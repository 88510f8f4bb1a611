"""Streaming jobs: keep feature tables current while source rows arrive.

Sources are read with `readStream` in file order. Each job keeps its
progress (and any aggregation state) in a checkpoint folder, so a stopped
job restarts where it left off without losing or double-counting rows, and
merges its result into a keyed table (see `merge`). No row
is dropped for lateness: the aggregations have no watermark, so a late row
updates the group it belongs to.

Distinct counts are kept exact by storing the distinct members (sessions per
pair and topic or day, distinct action rows) and recounting only the keys a
micro-batch touched.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicx.functions import epoch_ms_to_date
from omnicx.operators import actions as act
from omnicx.operators.web import topic_hits
from omnicx.sources.fs import is_folder
from omnicx.sources.loader import Sources, source_path
from omnicx.sources.schemas import SOURCE_SCHEMAS
from omnicx.sources import tables
from omnicx.sources.tables import work_dir
from omnicx.spec import DEFAULT_SPEC, FeatureSpec
from omnicx.streaming import merge


# Version of the on-disk layout of stream state and result tables.
LAYOUT_VERSION = 5

# Input of one micro-batch, in bytes of its files. Every batch looks up what is stored under
# its keys, so a backlog of many small files is taken in a few large batches.
BATCH_BYTES = 1 << 30


def stream_folder(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder of one streaming job over one source folder: checkpoint and result tables."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return os.path.join(work_dir(spark), "streams", f"v{LAYOUT_VERSION}", f"{job}-{tag}")


def read_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table as a stream of its files, with the declared schema.

    A table stored as a folder of part files is streamed file by file; a
    table stored as one file is picked out of its folder by name.
    """
    path = source_path(source_dir, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run_to_end(stream: DataFrame, folder: str, handle: Callable[[DataFrame, int], None],
               output_mode: str = "append", reduce_batch: Callable[[DataFrame], DataFrame] | None = lambda batch: batch) -> None:
    """Process every available row, then stop; progress is kept in `folder`/checkpoint.

    Each micro-batch, after `reduce_batch`, is stored once before the handler
    runs, because the handler reads it several times and a stateful micro-batch
    plan must not be executed more than once. The handler gets it in the
    caller's session, where adaptive execution applies as in any batch job.
    Without `reduce_batch` the handler reads the source files themselves: for
    streams without state whose rows it needs in full only once.
    """
    spark = stream.sparkSession

    def once(batch: DataFrame, batch_id: int) -> None:
        if reduce_batch is None:
            if not batch.isEmpty():
                handle(batch, batch_id)
            return
        path = os.path.join(folder, "batches", f"{batch_id}-{uuid.uuid4().hex}")
        reduced = reduce_batch(batch)
        reduced.write.parquet(path)
        rows = spark.read.schema(reduced.schema).parquet(path)
        if not rows.isEmpty():
            handle(rows, batch_id)

    q = (stream.writeStream.outputMode(output_mode).foreachBatch(once)
         .option("checkpointLocation", os.path.join(folder, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def web_topic_activity(spark: SparkSession, source_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-pair topic activity kept current from the page-hit stream."""
    folder = stream_folder(spark, "web_topic_activity", source_dir)
    sessions, result = os.path.join(folder, "sessions"), os.path.join(folder, "result")
    ck, kk = spec.web_keys
    member_keys, group_keys = [ck, kk, "tema", "session_id"], [ck, kk, "tema"]
    hits = topic_hits(read_stream(spark, source_dir, "web_events"), spec).select(
        *member_keys, F.col("fecha_evento").alias("mn"), F.col("fecha_evento").alias("mx"))

    def per_session(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*member_keys).agg(F.min("mn").alias("mn"), F.max("mx").alias("mx"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = merge.rows_for_keys(spark, sessions, batch, group_keys, member_keys)
        # All sessions of the touched groups, so that they are counted from the same rows that are stored.
        touched = batch if known is None else tables.stored(per_session(known.unionByName(batch)), "topic-sessions")
        merge.upsert(spark, sessions, touched, member_keys, bucket_keys=group_keys)
        recount = touched.groupBy(*group_keys).agg(
            F.count("session_id").alias("sesiones"), F.min("mn").alias("min_evento"), F.max("mx").alias("max_evento"))
        merge.upsert(spark, result, recount, group_keys)

    run_to_end(hits, folder, handle, reduce_batch=per_session)
    return merge.read_table(spark, result, group_keys, f"{ck} long, {kk} long, tema string, sesiones long, min_evento long, max_evento long")


def daily_sessions(spark: SparkSession, source_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily distinct sessions per pair kept current from the page-hit stream."""
    folder = stream_folder(spark, "daily_sessions", source_dir)
    sessions, result = os.path.join(folder, "sessions"), os.path.join(folder, "result")
    ck, kk = spec.web_keys
    member_keys, group_keys = [ck, kk, "dia", "session_id"], [ck, kk, "dia"]
    members = read_stream(spark, source_dir, "web_events").withColumn("dia", epoch_ms_to_date("fecha_evento")).select(*member_keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = merge.rows_for_keys(spark, sessions, batch, group_keys, member_keys)
        touched = batch if known is None else known.unionByName(batch).distinct()
        recount = touched.groupBy(*group_keys).agg(F.count("session_id").alias("sesiones"))
        merge.upsert(spark, result, recount, group_keys)
        merge.upsert(spark, sessions, batch, member_keys, bucket_keys=group_keys)

    run_to_end(members, folder, handle, reduce_batch=lambda batch: batch.distinct())
    return merge.read_table(spark, result, group_keys, f"{ck} long, {kk} long, dia date, sesiones long").select(
        ck, kk, F.year("dia").alias("year"), F.month("dia").alias("month"), F.dayofmonth("dia").alias("day"),
        "sesiones")


def invoice_means(spark: SparkSession, source_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean invoice amount per pair kept current from the invoice stream.

    The running sum and count live in the stream's state store, so each
    micro-batch emits the new exact mean of the pairs it touched.
    """
    folder = stream_folder(spark, "invoice_means", source_dir)
    result = os.path.join(folder, "result")
    keys = list(spec.keys)
    means = (read_stream(spark, source_dir, "invoices").groupBy(*keys)
             .agg(F.avg("imp_total_factu").alias("importe_medio")))
    run_to_end(means, folder, lambda batch, _: merge.upsert(spark, result, batch, keys), "update")
    return merge.read_table(spark, result, keys, f"{keys[0]} long, {keys[1]} long, importe_medio decimal(22,6)")


def row_digest(cols: list[str]):
    """SHA-256 of a row's values: one join key standing for a whole wide row."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def merge_action_loads(spark: SparkSession, path: str, loads: DataFrame) -> None:
    """Merge action loads, in any order, into a table that holds each action's current version.

    Loads and stored versions are gathered by bucket once; the latest are found and written there.
    """
    keys = ["cod_accion_cliente"]
    loads = loads.where(F.col(keys[0]).isNotNull())
    known = merge.rows_for_keys(spark, path, loads, keys, keys)
    versions = loads if known is None else known.select(*loads.columns).unionByName(loads)
    merge.upsert(spark, path, act.latest_action_versions(merge.gathered(versions, keys), [merge.BUCKET]), keys)


def action_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """A table keyed by action id that always holds each action's current version."""
    folder = stream_folder(spark, "action_upserts", source_dir)
    result = os.path.join(folder, "result")
    run_to_end(read_stream(spark, source_dir, "actions"), folder, lambda batch, _: merge_action_loads(spark, result, batch), reduce_batch=None)
    return merge.read_table(spark, result, ["cod_accion_cliente"],
                            "cod_accion_cliente long, feh_fecha_modif timestamp, fec_carga date, tip_cer_accion string")


def action_channel_counts(spark: SparkSession, source_dir: str, spec: FeatureSpec = DEFAULT_SPEC,
                          pairs: DataFrame | None = None) -> DataFrame:
    """Classified action counts per pair, category and channel kept current from action loads.

    Interactions and the customer-contract pairs are static. Distinct action
    rows are stored, so a repeated row arriving in a later load counts once;
    only pairs reached by a micro-batch are recounted.
    """
    from omnicx.plans import feature_tables as ft

    folder = stream_folder(spark, "action_channel_counts", source_dir)
    distinct_rows, result = os.path.join(folder, "actions"), os.path.join(folder, "result")
    src = Sources(spark, source_dir)
    pairs = ft.customer_base(src, spec).select(*spec.keys) if pairs is None else pairs
    interactions = src.interactions
    count_keys = [*spec.keys, "tipo", "tip_canal"]
    stored_keys = ["cod_clave_entidad", "_row"]

    def classified(loads: DataFrame) -> DataFrame:
        """What a count needs of each distinct action row, with a digest standing for the whole row."""
        rows = act.customer_actions(loads, interactions, spec).unionByName(act.contract_actions(loads, interactions, spec))
        return (rows.where(F.col("tipo") != F.lit(""))
                .select("cod_entidad", "cod_clave_entidad", "tipo", "tip_canal", row_digest(list(act.ACTION_COLUMNS)).alias("_row")).distinct())

    def attached(rows: DataFrame, to: DataFrame) -> DataFrame:
        return act.attach_actions(rows.where(F.col("cod_entidad") == spec.customer_entity),
                                  rows.where(F.col("cod_entidad") == spec.contract_entity), to, spec)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Stored rows are bucketed by their entity key, so the rows reaching a
        # touched customer or contract are found by reading only its buckets.
        merge.upsert(spark, distinct_rows, batch, stored_keys, bucket_keys=["cod_clave_entidad"])
        touched_pairs = tables.stored(attached(batch, pairs).select(*spec.keys).distinct(), "touched-pairs")
        entity_keys = (touched_pairs.select(F.col(spec.keys[0]).cast("string").alias("cod_clave_entidad"))
                       .unionByName(touched_pairs.select(F.col(spec.keys[1]).cast("string").alias("cod_clave_entidad"))))
        stored = merge.rows_for_keys(spark, distinct_rows, entity_keys, ["cod_clave_entidad"], stored_keys)
        merge.upsert(spark, result, act.action_channel_counts(attached(stored, touched_pairs), spec), count_keys)

    run_to_end(read_stream(spark, source_dir, "actions"), folder, handle, reduce_batch=classified)
    return merge.read_table(spark, result, count_keys, f"{spec.keys[0]} long, {spec.keys[1]} long, tipo string, tip_canal string, total long")
