"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os
import uuid

from openbell.__main__ import _coerce, jobs, main


def test_every_job_is_runnable_by_name():
    names = jobs()
    assert {"price_ingest", "signals_mean_model", "daily_replay", "broker_event_ingest"} <= set(names)


def test_cli_writes_the_result(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = f"{spark.conf.get('spark.checkpoint.dir')}/cli-{uuid.uuid4().hex[:8]}"
    main(["latest_open", base, out, "as_of=2023-12-31"])
    written = spark.read.parquet(out)
    assert written.columns == ["company", "date", "open"]
    from openbell.plans.prices import latest_open

    assert sorted(map(tuple, written.collect())) == sorted(
        map(tuple, latest_open(spark, base, "2023-12-31").collect()))


def test_parameters_take_the_type_the_job_expects():
    assert _coerce(jobs()["company_scan"], {"active_only": "false"}) == {"active_only": False}
    assert _coerce(jobs()["price_history_scan"], {"companies": "ZQX"}) == {"companies": ["ZQX"]}
    assert _coerce(jobs()["price_history_scan"], {"companies": "A,B"}) == {"companies": ["A", "B"]}
