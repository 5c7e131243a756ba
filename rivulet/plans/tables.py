"""Table upkeep jobs over the snapshot file listings (``snapshot_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import upkeep
from rivulet.sources.tables import read_table


def current_table_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files a scan of each table's current snapshot reads."""
    return upkeep.current_files(read_table(spark, tables_dir, "snapshot_files"))


def expired_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots that expire under the ten-minute rule."""
    return upkeep.expired_snapshots(read_table(spark, tables_dir, "snapshot_files"))


def expired_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that only expired snapshots use, with the last such snapshot."""
    return upkeep.retention_plan(read_table(spark, tables_dir, "snapshot_files"))


_HEADS_SQL = """
WITH h AS (SELECT table_name, arg_max(snapshot_id, (committed_at, snapshot_id)) AS cur, max(committed_at) AS now
           FROM snapshot_files GROUP BY table_name),
s AS (SELECT f.table_name, f.snapshot_id, f.committed_at, count(*) AS files, sum(f.file_size) AS bytes,
             (f.committed_at < h.now - INTERVAL 10 MINUTE AND f.snapshot_id <> h.cur) AS expired
      FROM snapshot_files f JOIN h USING (table_name) GROUP BY ALL)
"""

CURRENT_TABLE_FILES_SQL = _HEADS_SQL + """
SELECT f.table_name, f.snapshot_id, f.file_path, f.file_size, f.record_count
FROM snapshot_files f JOIN h ON f.table_name = h.table_name AND f.snapshot_id = h.cur
"""

EXPIRED_SNAPSHOTS_SQL = _HEADS_SQL + """
SELECT table_name, snapshot_id, committed_at, files, bytes FROM s WHERE expired
"""

EXPIRED_SNAPSHOT_FILES_SQL = _HEADS_SQL + """
, t AS (SELECT f.*, s.expired FROM snapshot_files f JOIN s USING (table_name, snapshot_id))
SELECT table_name, file_path,
       arg_max(file_size, (committed_at, snapshot_id)) AS file_size,
       arg_max(snapshot_id, (committed_at, snapshot_id)) AS last_snapshot_id
FROM t GROUP BY table_name, file_path
HAVING bool_and(expired)
"""
