"""Snapshots of prepared tables that a later job can resume from.

A snapshot is a run folder holding one Parquet folder per table and a commit
marker that lists the tables with their row counts and schemas. The marker
is published last, so a snapshot is either complete or invisible: saving
again creates a newer snapshot that replaces the old one as a whole, and a
stop midway leaves the previous snapshot as the current one.

Restoring checks the marker against what is on storage (every table present
and committed, same schema, same row count) and refuses a snapshot that does
not match instead of returning partial rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trolley.sources.tables import RunFolder, commit_meta, latest_committed


class IncompleteSnapshot(RuntimeError):
    """The snapshot is missing, half-written or does not match its manifest."""


def save_snapshot(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> list[dict]:
    """Write ``tables`` as a new snapshot under ``root``; return its manifest entries."""
    run = RunFolder.open(spark, root)
    manifest = []
    for name, df in tables.items():
        written = run.table(name, lambda df=df: df)
        manifest.append({
            "table_name": name,
            "n_rows": written.count(),
            "n_columns": len(written.columns),
            "schema": written.schema.json(),
        })
    run.commit({"tables": manifest})
    return manifest


def snapshot_tables(spark: SparkSession, root: str) -> list[dict]:
    """The manifest of the current snapshot (empty when there is none)."""
    run = latest_committed(spark, root)
    return [] if run is None else commit_meta(spark, run).get("tables", [])


def restore_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the current snapshot, after checking it against the manifest."""
    run = latest_committed(spark, root)
    if run is None:
        raise IncompleteSnapshot(f"no complete snapshot under {root}")
    entries = {e["table_name"]: e for e in commit_meta(spark, run).get("tables", [])}
    if name not in entries:
        raise IncompleteSnapshot(f"snapshot {run.run_id} has no table {name}")
    entry = entries[name]
    if not run.has(name):
        raise IncompleteSnapshot(f"table {name} of snapshot {run.run_id} is not on storage")
    df = run.read(name)
    if df.schema != StructType.fromJson(json.loads(entry["schema"])):
        raise IncompleteSnapshot(f"table {name} of snapshot {run.run_id} has another schema")
    if df.count() != entry["n_rows"]:
        raise IncompleteSnapshot(f"table {name} of snapshot {run.run_id} lost rows")
    return df
