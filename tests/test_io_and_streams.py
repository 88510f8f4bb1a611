"""Exports round-trip, the rebuild is logged and repeatable, streams equal batch results."""

import os
import tempfile
from decimal import Decimal

import datetime as dt

import pytest
from pyspark.sql import functions as F

from omnicx.plans import jobs, pipeline
from omnicx.streaming import jobs as streams


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rebuild_is_logged_and_repeatable(spark, sf0001):
    root = tempfile.mkdtemp(prefix="omnicx-rebuild-")
    first, run1 = pipeline.build_all_feature_tables(spark, sf0001, root)
    second, run2 = pipeline.build_all_feature_tables(spark, sf0001, root)
    assert _sorted(first) == _sorted(second)
    counts = dict(first.collect())
    assert counts["customer_table"] == counts["customer_enriched"] == counts["customer_base"]
    assert counts["customer_table"] == jobs.build_customer_table(spark, sf0001).count()
    assert counts["action_table"] == jobs.build_action_table(spark, sf0001).count()
    log = pipeline.audit_rows(spark, root)
    assert log.count() == 2 * (len(counts) + 2)
    one = [r for r in pipeline.audit_rows(spark, root, run2).orderBy("fecha").collect()]
    assert one[0].operacion == "start" and one[-1].operacion == "end"
    assert len({r.operacion for r in one}) == len(one)
    assert pipeline.current_path(spark, "customer_table", root).endswith(f"{run2}/customer_table")
    latest = pipeline.latest_run_folder(spark, root)
    assert latest.endswith(run2)
    stored_enriched = spark.read.parquet(os.path.join(latest, "customer_enriched"))
    lazy = jobs.build_customer_enriched(spark, sf0001)
    assert _sorted(stored_enriched.select(*lazy.columns)) == _sorted(lazy)
    stored_table = spark.read.parquet(os.path.join(latest, "customer_table"))
    lazy = jobs.build_customer_table(spark, sf0001)
    assert _sorted(stored_table.select(*lazy.columns)) == _sorted(lazy)


def test_named_tables_are_replaced_in_full(spark, scratch):
    assert pipeline.current_path(spark, "numbers", scratch) is None
    pipeline.replace_current(spark.range(5), "numbers", scratch)
    first = pipeline.current_path(spark, "numbers", scratch)
    pipeline.replace_current(spark.range(3), "numbers", scratch)
    pipeline.replace_current(spark.range(9), "others", scratch)
    assert spark.read.parquet(pipeline.current_path(spark, "numbers", scratch)).count() == 3
    assert spark.read.parquet(first).count() == 5  # a reader that began earlier isn't disturbed
    assert [r.operacion for r in pipeline.audit_rows(spark, scratch).orderBy("fecha").collect()] == ["numbers", "numbers", "others"]


def test_interrupted_replacement_keeps_the_earlier_table(spark, scratch):
    pipeline.replace_current(spark.range(5), "numbers", scratch)
    failing = spark.range(5).selectExpr("if(id < 4, id, raise_error('stopped')) as id")
    with pytest.raises(Exception, match="stopped"):
        pipeline.replace_current(failing, "numbers", scratch)
    assert spark.read.parquet(pipeline.current_path(spark, "numbers", scratch)).count() == 5


def test_build_jobs_replace_their_tables(spark, sf0001):
    jobs_and_tables = {
        jobs.build_customer_base: "customer_base", jobs.invoice_mean_per_contract: "invoice_means",
        jobs.claim_count_per_contract: "claim_counts", jobs.web_topic_activity: "web_topic_activity",
        jobs.build_customer_actions: "customer_actions", jobs.build_contract_actions: "contract_actions",
        jobs.build_action_table: "action_table"}
    for job, name in jobs_and_tables.items():
        shown = job(spark, sf0001)
        path = pipeline.current_path(spark, name)
        assert spark.read.parquet(path).count() == shown.count() > 0, name


def _split_source(spark, src_dir, name, target):
    """Write a source as a folder of three files; the last repeats some earlier rows."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    n = df.count()
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    out = os.path.join(target, f"{name}.parquet")
    parts = [ordered.where(F.col("_i") % 3 == k).drop("_i") for k in range(3)]
    parts[2] = parts[2].unionByName(parts[0].limit(max(1, n // 20)))
    for k, p in enumerate(parts):
        p.coalesce(1).write.mode("append").parquet(out)
    return out


def test_streams_equal_batch_after_several_loads_and_restart(spark, sf0001, monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)  # every file is a load of its own
    target = tempfile.mkdtemp(prefix="omnicx-stream-src-")
    for name in ("web_events", "invoices", "actions"):
        _split_source(spark, sf0001, name, target)
    for name in ("customers", "contracts", "interactions"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(os.path.join(target, f"{name}.parquet"))
    cases = [
        (streams.web_topic_activity, jobs.web_topic_activity),
        (streams.daily_sessions, jobs.daily_sessions_from_web),
        (streams.invoice_means, jobs.invoice_mean_per_contract),
        (streams.action_channel_counts, jobs.action_channel_counts),
    ]
    for stream_job, batch_job in cases:
        expected = _sorted(batch_job(spark, target))
        assert _sorted(stream_job(spark, target)) == expected
        assert _sorted(stream_job(spark, target)) == expected
    latest = _sorted(jobs.latest_action_versions(spark, target).select(
        "cod_accion_cliente", "feh_fecha_modif", "fec_carga", "tip_cer_accion"))
    assert _sorted(streams.action_upserts(spark, target)) == latest


def test_stream_reads_a_folder_by_uri_and_survives_a_first_file_without_hits(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)  # every file is a load of its own
    events = spark.read.parquet(os.path.join(sf0001, "web_events.parquet"))
    folder = os.path.join(scratch, "web_events.parquet")
    events.limit(0).coalesce(1).write.parquet(folder)
    # Made-up hit on a page without a topic: the first file has nothing to count.
    events.limit(5).withColumn("url", F.lit("https://example.com/none")).coalesce(1).write.mode("append").parquet(folder)
    events.coalesce(1).write.mode("append").parquet(folder)
    got = streams.web_topic_activity(spark, "file://" + scratch)
    assert _sorted(got) == _sorted(streams.web_topic_activity(spark, sf0001))


def test_a_backlog_of_small_files_is_taken_in_one_batch(spark, scratch):
    rows = spark.range(60).selectExpr("id as num_factura", "id % 7 as cod_cliente", "id % 7 as cod_contrato", "date'2019-01-01' as fec_emision",
                                      "cast(id as decimal(18,2)) as imp_total_factu", "'N' as tip_factura")
    rows.repartition(6).write.parquet(os.path.join(scratch, "invoices.parquet"))
    assert _sorted(streams.invoice_means(spark, scratch)) == _sorted(jobs.invoice_mean_per_contract(spark, scratch))
    commits = os.path.join(streams.stream_folder(spark, "invoice_means", scratch), "checkpoint", "commits")
    assert [n for n in os.listdir(commits) if n.isdigit()] == ["0"]


def test_an_export_over_its_cap_computes_its_rows_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(value):
        seen.add(1)
        return value

    rows = spark.range(100).withColumn("v", F.udf(counted, "long")("id"))
    assert pipeline.replace_export(rows, "numbers", 10, scratch).count() == 10
    assert seen.value == 100
