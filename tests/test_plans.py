"""Plan checks over every table job: no Python evaluation and no exchange
into a single partition (a global window, sort or limit over whole tables)."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from leadsmith import jobs
from leadsmith.plans import batch
from leadsmith.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _single_partition_inputs(plan: str) -> list[str]:
    """Operators feeding each exchange into a single partition."""
    tree, details = plan.split("\n\n(", 1)[0], "(" + plan.split("\n\n(", 1)[1]
    ids = re.findall(r"\((\d+)\) Exchange\nInput[^\n]*\nArguments: SinglePartition", details)
    rows = [ln.strip(" :+-") for ln in tree.splitlines()]
    feeds = []
    for i in ids:
        at = next(k for k, r in enumerate(rows) if r == f"Exchange ({i})")
        feeds.append(rows[at + 1].split(" (")[0])
    return feeds


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_and_partitioned(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan], name
    # Only global aggregates may gather into one partition, and then only
    # their partial results (one row per task).
    assert all(f in ("HashAggregate", "ObjectHashAggregate") for f in _single_partition_inputs(plan)), name


def test_build_limits_windows_before_shuffles(spark, sf001):
    plan = _plan(jobs.build_staging(spark, sf001))
    head = plan.split("\n\n(")[0]
    lines = [ln.strip(" :+-") for ln in head.splitlines()]
    exchanges_after_limit = sum(
        1 for a, b in zip(lines, lines[1:]) if a.startswith("Exchange") and b.startswith("WindowGroupLimit")
    )
    assert exchanges_after_limit >= 4


def test_previews_shuffle_only_the_heads(spark, sf001):
    """Whole contact lines meet the ends of the heads before anything deals them out."""
    head = batch.first_lines(read_table(spark, sf001, "lead_contacts"), 10)
    steps = head._jdf.queryExecution().sparkPlan().toString().splitlines()
    scan = next(i for i, step in enumerate(steps) if "FileScan" in step and "contact_flags" in step)
    above = [step for step in steps[:scan] if "Window" in step or "Join" in step]
    assert "BroadcastHashJoin" in above[-1]
    firsts = sorted({(r.company_id, r.file_id, r.line_no) for r in read_table(spark, sf001, "lead_contacts").collect()})
    expected = [k for i, k in enumerate(firsts) if i < 10 or firsts[i - 10][0] != k[0]]
    assert sorted((r.company_id, r.file_id, r.line_no) for r in head.collect()) == expected


def test_a_run_ranks_contacts_once(spark, sf001):
    """Addresses of property rows and of contacts alone meet one ranking."""
    props, contacts = (read_table(spark, sf001, t) for t in ("property_leads", "lead_contacts"))
    plan = batch.match_all(props, contacts)._jdf.queryExecution().sparkPlan().toString()
    assert len([scan for scan in plan.splitlines() if "FileScan" in scan and "contact_flags" in scan]) == 1


def test_sorting_a_runs_tables_does_not_build_them_again(spark, sf001):
    """What a run writes in order is read from storage: no join or window is left in its plan."""
    props, contacts = (read_table(spark, sf001, t) for t in ("property_leads", "lead_contacts"))
    run = batch.build_run(props, contacts, ["External Id", "Full Address", "Seller"], seed=5)
    for table in (run.import_table, run.seller_summary):
        plan = table._jdf.queryExecution().sparkPlan().toString()
        assert "FileScan" in plan and not re.search("Join|Window|Project", plan)
