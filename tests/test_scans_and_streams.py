"""Credential scan on made-up text, and the landing stream stopped and resumed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sluice.plans import opportunities as opp
from sluice.plans.credentials import credential_scan
from sluice.plans.loads import opportunity_load_spec
from sluice.session import new_run_dir
from sluice.sources.tables import read_landed
from sluice.streaming.loader import StopRequested, StreamingLoad
from tests.conftest import data_dir


def test_credential_scan_rules(spark):
    # All tokens below are made up for the test; none is a real credential.
    text = ("Authorization: Bearer abc.def token 'sk_live_fake' -----BEGIN key secret:prod/db "
            "env:API_KEY field:user.id {{name}} AKIAFAKEFAKE "
            "Zm9vYmFyYmF6cXV4MTIzNDU2Nzg5MA== projects/p1/secrets/s1/versions/3 gcp-sm://proj/sec123456789012345678901 "
            "abcdefghijklmnopqrstuvwxyzabcdef token secret:/prod/key token field:/a env:/b env:x")
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = {(r.token_index, r.rule) for r in credential_scan(docs).collect()}
    assert got == {(2, "auth_scheme"), (4, "auth_scheme"), (5, "pem"), (11, "known_prefix"), (12, "high_entropy")}


def test_stream_restart_equals_one_run(spark):
    run = new_run_dir(spark, "restart_test")
    changes = read_landed(spark, data_dir("odd"), "opportunity_changes")
    piece = F.pmod(F.xxhash64("batch_id"), F.lit(3))
    for i in range(3):
        changes.filter(piece == i).coalesce(1).write.mode("append").parquet(f"{run}/landing")
    spec = opportunity_load_spec(f"{run}/landing")
    first = StreamingLoad(spark, spec, f"{run}/state")

    def stop(_batch):
        raise StopRequested("stop after publication, before commit")

    first.batch_hook = stop
    try:
        first.run(max_files_per_trigger=1)
    except Exception:
        pass
    resumed = StreamingLoad(spark, spec, f"{run}/state").run(max_files_per_trigger=1)
    want = opp.scd1_current(changes)
    assert resumed.exceptAll(want).count() == 0 and want.exceptAll(resumed).count() == 0
    again = StreamingLoad(spark, spec, f"{run}/state").run(max_files_per_trigger=1)
    assert again.exceptAll(want).count() == 0


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_path):
    from sluice import jobs

    base = data_dir("sf0.001")
    for name in ("opportunity_changes", "run_events"):
        spark.read.parquet(f"{base}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.load_opportunities_scd1, jobs.load_opportunities_incremental, jobs.run_events_daily_stream):
        one, several = job(spark, base), job(spark, str(tmp_path))
        assert one.count() > 0
        assert one.exceptAll(several).isEmpty() and several.exceptAll(one).isEmpty()


def test_a_stopped_publication_leaves_the_old_version_and_the_next_succeeds(spark, tmp_path, monkeypatch):
    from sluice.sinks.versioned import VersionedTable, VersionMarkers

    table = VersionedTable(spark, str(tmp_path / "t"))
    table.publish(spark.range(3))
    with monkeypatch.context() as patched:
        patched.setattr(VersionMarkers, "create", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        try:
            table.publish(spark.range(5))
        except RuntimeError:
            pass
    assert table.read().count() == 3
    table.publish(spark.range(7))
    assert table.read().count() == 7
