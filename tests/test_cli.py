import pyarrow.parquet as pq

from conftest import data_dir
from hushflow.__main__ import jobs, main


def test_job_list_holds_the_jobs_not_the_helpers():
    names = set(jobs())
    assert {"moderate_messages", "moderate_asof", "decode_orders", "consume_orders_batched"} <= names
    assert not names & {"judged_records", "chat_records", "log_table"}


def test_run_one_job(spark, scratch):
    assert main(["active_blocks", data_dir("odd"), f"{scratch}/active"]) == 0
    written = pq.read_table(f"{scratch}/active").num_rows
    assert written == spark.read.parquet(f"{scratch}/active").count() > 0


def test_library_imports_without_a_session():
    """Every module imports in a fresh interpreter with no Spark session running."""
    import os
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    modules = ["hushflow.sources.logs", "hushflow.sources.codecs", "hushflow.functions.masking",
               "hushflow.operators.changelog", "hushflow.operators.moderation", "hushflow.operators.orders",
               "hushflow.plans.batch", "hushflow.plans.streams", "hushflow.plans.snapshots",
               "hushflow.plans.upkeep",
               "hushflow.streaming.jobs", "hushflow.__main__"]
    code = "import importlib\n" + "".join(f"importlib.import_module({m!r})\n" for m in modules)
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
