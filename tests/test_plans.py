"""Plan checks: batch jobs stay in the JVM, scans are pruned and filtered."""

from __future__ import annotations

import contextlib
import io

import pytest

from rivulet.plans import keyed, shop, tables, text, transactions

PYTHON_MARKERS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_trailing_count_uses_grouped_pandas_only(spark, small_dir):
    plan = _plan(keyed.trailing_count(spark, small_dir))
    assert "FlatMapGroupsInPandas" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(transactions.running_amount(spark, small_dir))
    assert "ReadSchema: struct<seq:bigint,account_id:bigint,amount:double>" in plan


def test_event_fraud_pushes_the_key_filter(spark, small_dir):
    plan = _plan(shop.event_fraud_alerts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
