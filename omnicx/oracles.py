"""Collects the DuckDB oracle statements kept beside the jobs.

Each `<name>.sql` file in the library, and each entry of the feature-table
oracle dictionary, states in SQL what the job of the same name returns.
"""

from __future__ import annotations

from importlib import resources


def _sql_files() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in ("omnicx.operators", "omnicx.plans", "omnicx.streaming"):
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out


def oracle_queries() -> dict[str, str]:
    from omnicx.plans.reference_sql import FEATURE_TABLE_ORACLES

    out = _sql_files()
    out.update(FEATURE_TABLE_ORACLES)
    # A stream, once fully consumed, must equal the batch job over the same rows.
    out["stream_web_topic_activity"] = out["web_topic_activity"]
    out["stream_daily_sessions"] = out["daily_sessions_from_web"]
    out["stream_invoice_means"] = out["invoice_mean_per_contract"]
    out["stream_action_channel_counts"] = out["action_channel_counts"]
    # A refresh from the changes since a cutoff must reproduce the full rebuild.
    out["incremental_customer_table_refresh"] = out["build_customer_table"]
    return out
