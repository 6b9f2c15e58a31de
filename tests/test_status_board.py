"""The pipelines' status board against a plain walk over the runs."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from sluice import jobs
from sluice.plans import runs
from sluice.session import new_run_dir
from sluice.sources.tables import read_landed
from sluice.streaming.status_board import StatusBoard
from tests.conftest import data_dir


def plain_board(events):
    pipelines = defaultdict(list)
    for r in runs.current_state(events).collect():
        pipelines[r["pipeline"]].append(r)
    for name, own in pipelines.items():
        own.sort(key=lambda r: (r["started_at"], r["run_id"]))
        success, failed, interrupted = None, 0, 0
        for r in own:
            stopped = r["status"] == "running" and r is not own[-1]
            interrupted += stopped
            failed += stopped or r["status"] == "failed"
            if r["status"] == "succeeded":
                success, failed = r["run_id"], 0
        last = own[-1]
        yield name, last["run_id"], last["status"], last["stage"], success, failed, interrupted


def test_board_equals_a_walk_over_the_runs(spark):
    for folder in ("odd", "sf0.1"):
        base = data_dir(folder)
        assert sorted(map(tuple, jobs.run_status_board(spark, base).collect())) == sorted(plain_board(read_landed(spark, base, "run_events")))


def test_order_repeats_and_restarts_do_not_matter(spark):
    events = read_landed(spark, data_dir("odd"), "run_events")
    root = new_run_dir(spark, "board_test")
    # Newest events first, each file with some that come again in the next; a run moves to another pipeline.
    moved = events.filter("pipeline_id is not null").orderBy("event_id").limit(1).withColumns(
        {"event_id": F.lit(10**9), "event_at": F.lit("2040-01-01").cast("timestamp"), "pipeline_id": F.lit("moved")})
    everything = events.unionByName(moved)
    ordered = everything.orderBy(F.col("event_at").desc(), "event_id").toArrow()
    board = StatusBoard(spark, f"{root}/state")
    third = len(ordered) // 3
    for k in range(3):
        part = spark.createDataFrame(ordered.slice(k * third - 20 * (k > 0), third + 40), events.schema)
        part.coalesce(1).write.mode("append").parquet(f"{root}/events")
        if k != 1:  # two files wait for the second start
            found = StatusBoard(spark, board.state_dir).run(f"{root}/events", files=1)
    wanted = sorted(plain_board(everything))
    assert "moved" in {w[0] for w in wanted} and sorted(map(tuple, found.collect())) == wanted
    assert sorted(map(tuple, board.run(f"{root}/events").collect())) == wanted
