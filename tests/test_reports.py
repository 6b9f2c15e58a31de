"""Reports and stored tables on small rows that the tests make up, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluice.functions.size import logical_row_size, plain_decimal_text
from sluice.plans import accounts, forecasts, modes, runs, staging
from sluice.plans.evolution import EvolvingTable
from sluice.session import new_run_dir
from sluice.sources.tables import OPPORTUNITY_CHANGES

EVENT = (
    "event_id long, run_id string, pipeline_id string, source_name string, status string, stage string, event_at timestamp, "
    "started_at timestamp, finished_at timestamp, endpoints long, extracted long, affected long, models long, assertions long, "
    "assets long, failure_stage string, exception_chain array<string>, http_status int, error_text string"
)


def event(i, status, started, affected=0, chain=()):
    return (i, f"r{i}", "p", "s", status, "ingest", started, started, None, 1, 0, affected, 0, 0, 0, None, list(chain), None, None)


def test_volume_is_compared_with_exactly_seven_days(spark):
    t = dt.datetime(2026, 3, 10, 12)
    week, second = dt.timedelta(days=7), dt.timedelta(seconds=1)
    events = spark.createDataFrame([
        event(1, "failed", t - 5 * week), event(2, "succeeded", t - week - second, 900), event(3, "succeeded", t - week, 10),
        event(4, "succeeded", t - second, 30), event(5, "succeeded", t, 40), event(6, "succeeded", t, 7),
    ], EVENT)
    found = {r["run_id"]: r for r in runs.volume_watch(events).collect()}
    last = found["r5"]
    assert (last["reference_runs"], last["average_affected"], last["lowest_affected"], last["volume_ratio"]) == (2, 20.0, 10, 2.0)
    assert last["last_failure_at"] == t - 5 * week
    assert found["r2"]["reference_runs"] == 0 and found["r2"]["volume_ratio"] is None


def test_objective_leaves_out_source_faults_and_the_running_run(spark):
    t = dt.datetime(2026, 3, 10)
    rows = [event(i, "succeeded", t + dt.timedelta(minutes=i)) for i in range(99)]
    rows += [event(200, "failed", t, chain=["Unauthorized"]), event(201, "running", t), event(202, "running", t + dt.timedelta(days=1))]
    r = runs.success_objective(spark.createDataFrame(rows, EVENT)).first()
    assert (r["qualifying_runs"], r["succeeded_runs"], r["meets_objective"], r["is_sample"]) == (100, 99, True, False)


def test_industry_revenue_follows_the_version_valid_at_month_end(spark):
    schema = "account_id string, industry string, annual_revenue decimal(38,9), is_deleted boolean, system_modified_at timestamp, valid_to timestamp"
    jan, mar, apr = dt.datetime(2026, 1, 5), dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 2)
    versions = spark.createDataFrame([
        ("a", "x", Decimal(5), False, jan, mar), ("a", "y", None, False, mar, apr), ("a", "y", None, True, apr, None),
        ("b", "x", Decimal(2), None, mar, None),
    ], schema)
    got = {(r["month"].month, r["industry"]): (r["accounts"], r["annual_revenue"]) for r in accounts.revenue_by_industry(versions).collect()}
    assert got == {(1, "x"): (1, 5), (2, "x"): (1, 5), (3, "x"): (1, 2), (3, "y"): (1, None), (4, "x"): (1, 2)}
    assert accounts.revenue_by_industry(versions.limit(0)).count() == 0


def test_forecast_of_a_won_deal_is_its_last_open_record_before(spark):
    def change(n, amount, day, is_open, won):
        row = dict.fromkeys(OPPORTUNITY_CHANGES.names)
        stamp = dt.datetime(2026, 1, n)
        row.update(Id="d", Amount=amount, CloseDate=dt.date(2026, 5, day), IsClosed=not is_open, IsWon=won, IsDeleted=False,
                   SystemModstamp=stamp, extracted_at=stamp, batch_id=str(n), batch_ordinal=0)
        return tuple(row.values())

    rows = [change(1, Decimal(10), 1, True, False), change(2, Decimal(50), 9, True, False), change(3, Decimal(40), 4, True, True)]
    r = forecasts.won_deal_forecast_error(spark.createDataFrame(rows, OPPORTUNITY_CHANGES)).first()
    assert (r["forecast_amount"], r["amount_error"], r["error_percent"], r["days_off"]) == (50, 10, 25.0, 5)
    assert forecasts.won_deal_forecast_error(spark.createDataFrame(rows[2:], OPPORTUNITY_CHANGES)).count() == 0


def test_weighted_forecast_rounds_once(spark):
    schema = "close_date date, owner_id string, amount decimal(38,9), probability decimal(38,9), is_closed boolean"
    deal = (dt.date(2026, 2, 3), None, Decimal("0.01"), Decimal(25), False)
    odd = [(dt.date(2026, 3, 31), None, Decimal(1), Decimal(150), False), (dt.date(2026, 1, 1), None, None, Decimal(-5), False)]
    r = forecasts.weighted_sales_forecast(spark.createDataFrame([deal, deal, *odd], schema)).first()
    assert (r["quarter_start"], r["deals"], r["weighted_amount"]) == (dt.date(2026, 1, 1), 4, Decimal("1.01"))


def test_write_modes_after_waves_replay_and_late_delivery(spark):
    facts = [(1, 1, Decimal(10), 1), (2, 1, Decimal(20), 1), (1, 1, Decimal(15), 2), (3, 1, Decimal(5), 2)]
    table = spark.createDataFrame(facts, "id long, dimension_id long, amount decimal(38,9), updated_at long")
    got = {(r["mode"], r["phase"]): (r["stored_rows"], int(r["stored_amount"])) for r in modes.qualify_modes(spark, new_run_dir(spark, "modes"), table).collect()}
    expected = {
        "scd1": [(3, 40), (3, 40), (3, 35)], "incremental": [(3, 40), (3, 40), (3, 40)], "snapshot": [(4, 50), (4, 50), (4, 50)],
        "scd2": [(4, 50), (4, 50), (5, 60)], "replace": [(2, 20), (2, 20), (2, 30)],
    }
    assert got == {(m, p): v for m, vs in expected.items() for p, v in zip(["waves", "replay", "late"], vs)}


def test_new_columns_are_refused_or_added(spark):
    table = EvolvingTable(spark, new_run_dir(spark, "evolving"), "id", ["at"])
    table.upsert(spark.createDataFrame([(1, 1), (2, 1)], "id long, at long"))
    wider = spark.createDataFrame([(2, 2, "new")], "id long, at long, kind string")
    with pytest.raises(staging.SchemaEvolutionError):
        table.upsert(wider)
    assert sorted(map(tuple, table.upsert(wider, "additive").collect())) == [(1, 1, None), (2, 2, "new")]
    with pytest.raises(staging.SchemaEvolutionError):
        table.upsert(spark.createDataFrame([(3, 3)], "id long, at long"), "additive")


def test_staged_parts_keep_their_bounds_and_every_row(spark):
    rows = [(i, "x" * (i % 40)) for i in range(300)] + [(7, "y" * 900)] * 2
    df = spark.createDataFrame(rows, "n long, t string").repartition(3)
    size = logical_row_size(df.schema, plain_decimal_text)
    root = new_run_dir(spark, "parts")
    manifest = staging.stage_parts(spark, df, root, max_rows=20, max_bytes=500).collect()
    assert all(m["rows"] == 1 or (m["rows"] <= 20 and m["logical_bytes"] <= 500) for m in manifest)
    assert sum(m["logical_bytes"] for m in manifest) == df.agg(F.sum(size)).first()[0]
    back = [tuple(r) for r in spark.read.schema(df.schema).parquet(f"{root}/parts").select("n", "t").collect()]
    assert Counter(back) == Counter(rows)
