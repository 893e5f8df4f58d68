import contextlib
import datetime as dt
import io

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import bruteforce as bf
from conftest import data_dir
from hushflow.operators import changelog
from hushflow.plans import batch
from logs import log_df

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

record = st.tuples(
    st.sampled_from(["a:b", "b:a", "A:b", "", " a:b", None]),
    st.sampled_from(["true", "false", None, "TRUE", "true ", "1"]),
    st.integers(0, 1),
    st.integers(0, 30),
    st.integers(0, 600),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, max_size=25), st.randoms(use_true_random=False))
def test_reduction_matches_bruteforce_in_any_order(spark, records, rnd):
    # Copies share (partition, seq): keep the first row of each offset so the log is consistent.
    seen, rows = set(), []
    for key, value, part, seq, minute in records:
        if (part, seq) not in seen:
            seen.add((part, seq))
            rows.append((key, value, part, seq, BASE + dt.timedelta(minutes=minute)))
    rows += rows[: len(rows) // 3]  # exact copies of some records
    rnd.shuffle(rows)
    expect = {k: (r["value"], r["seq"]) for k, r in bf.latest(
        [dict(zip(["key", "value", "partition", "seq", "ts"], r)) for r in rows]).items() if r["value"] is not None}
    got = {r["key"]: (r["value"], r["seq"]) for r in changelog.latest_by_key(log_df(spark, rows)).collect()}
    assert got == expect


PLAN_QUERIES = ["decode_messages", "message_quarantine", "encode_messages", "latest_block_values",
                "active_blocks", "block_intervals", "with_block_key", "lookup_block_flag",
                "lookup_block_flag_asof", "drop_blocked", "blocked_messages", "censor_messages",
                "censorship_audit", "moderate_asof", "moderation_outcomes", "asof_outcomes", "decode_orders"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_in_moderation_plans(spark, name):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        getattr(batch, name)(spark, data_dir("sf0.001")).explain()
    plan = buffer.getvalue()
    assert "Physical Plan" in plan
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
