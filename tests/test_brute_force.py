"""Jobs without reference SQL, checked against direct Python versions of their rules on the
landed tables (the small odd tables and sf0.01)."""

from __future__ import annotations

import json
import math
import unicodedata

import pandas as pd
import pytest

from sluice import jobs
from sluice.functions.jsontext import canonical_json_text
from tests.conftest import data_dir
from tests.helpers import norm

SETS = ["odd", "sf0.01"]


def _pdf(spark, base, name):
    return spark.read.parquet(f"{base}/{name}.parquet").toPandas()


def _none(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _landed_jobs(spark, base):
    raw = _pdf(spark, base, "job_postings")
    seen, best = set(), {}
    for r in raw.to_dict("records"):
        r = {k: _none(v) for k, v in r.items()}
        key = repr(norm(r))
        if key in seen:
            continue
        seen.add(key)
        items = r["data_compliance"]
        items = None if items is None else list(items)
        if items is not None and any(i is None for i in items):
            continue
        meta = r["metadata"]
        canon = canonical_json_text(meta) if meta is not None else None
        if meta is not None and canon is None:
            continue
        r["metadata"] = canon
        r["data_compliance"] = items if items is not None else []
        order = (norm(r["fetched_at"]), norm(r["updated_at"]))
        if r["id"] not in best or order > best[r["id"]][0]:
            best[r["id"]] = (order, r)
    return {i: v[1] for i, v in best.items()}


@pytest.mark.parametrize("name", SETS)
def test_job_posting_family(spark, name):
    base = data_dir(name)
    want = _landed_jobs(spark, base)
    got = {r["id"]: r for r in jobs.land_job_postings(spark, base).toPandas().to_dict("records")}
    assert set(got) == set(want)
    for i, r in want.items():
        assert got[i]["metadata"] == r["metadata"]
        assert norm(got[i]["data_compliance"]) == norm(r["data_compliance"])
        assert norm(got[i]["fetched_at"] if "fetched_at" in got[i] else r["fetched_at"]) == norm(r["fetched_at"])
    flat = jobs.job_compliance_flatten(spark, base).toPandas()
    assert len(flat) == sum(len(r["data_compliance"]) for r in want.values())
    staged = jobs.stg_jobs(spark, base).toPandas()
    assert sorted(staged.job_id) == sorted(str(i) for i in want)
    metrics = jobs.job_board_metrics(spark, base).toPandas()
    total = metrics[metrics.company_name.isna()].iloc[0]
    assert total.published_job_count == len(want)
    assert total.with_location == sum(1 for r in want.values() if r["location"] is not None and _none(r["location"].get("name")) is not None)
    graph = jobs.graph_jobs_target(spark, base).toPandas()
    assert list(graph.columns) == ["id", "title", "company_name", "updated_at"] and len(graph) == len(want)


@pytest.mark.parametrize("name", SETS)
def test_canonical_page_records_match_python(spark, name):
    base = data_dir(name)
    pages = _pdf(spark, base, "page_envelopes").drop_duplicates()
    want = {}
    for p in pages.to_dict("records"):
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        sel = body.get("results" if p["feed"] == "companies" else "items") if isinstance(body, dict) else None
        if not isinstance(sel, list):
            continue
        for i, rec in enumerate(sel):
            if isinstance(rec, dict):
                rec = {k: v for k, v in rec.items() if k != "links"}
            want[(p["page_key"], i)] = json.dumps(rec, sort_keys=True, separators=(",", ":"), ensure_ascii=True)
    got = {(r.page_key, r.record_index): r.record_json for r in jobs.canonical_page_records(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("name", SETS)
def test_worker_name_groups_match_python(spark, name):
    base = data_dir(name)
    landed = jobs.land_workers(spark, base).toPandas()
    groups = {}
    for n in landed.preferred_name.dropna():
        key = unicodedata.normalize("NFC", n).strip()
        groups.setdefault(key, []).append(n)
    want = {k: (len(v), len(set(v))) for k, v in groups.items()}
    got = {r.name_key: (r.workers, r.spellings) for r in jobs.worker_name_groups(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("name", SETS)
def test_company_landing_and_chain_checks(spark, name):
    base = data_dir(name)
    pages = _pdf(spark, base, "page_envelopes").drop_duplicates()
    companies = pages[pages.feed == "companies"]
    allowed = {"id", "properties", "createdAt", "updatedAt", "archived", "links"}
    best = {}
    for p in companies.to_dict("records"):
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        sel = body.get("results") if isinstance(body, dict) else None
        if not isinstance(sel, list):
            continue
        for rec in sel:
            if not isinstance(rec, dict) or set(rec) - allowed or rec.get("id") is None:
                continue
            props = rec.get("properties") if isinstance(rec.get("properties"), dict) else {}
            extra = set(props) - {"name", "domain", "hs_object_id", "createdate", "hs_lastmodifieddate"}
            if extra:
                continue
            upd = pd.Timestamp(rec["updatedAt"]).tz_convert("UTC").tz_localize(None) if rec.get("updatedAt") else None
            order = ((0,) if upd is None else (1, upd), p["fetched_at"], p["page_no"])
            if rec["id"] not in best or order > best[rec["id"]][0]:
                best[rec["id"]] = (order, (props.get("name"), upd))
    got = {r.company_id: (r.company_name, pd.Timestamp(r.updated_at) if r.updated_at else None)
           for r in jobs.land_company_pages(spark, base).collect()}
    assert got == {k: v[1] for k, v in best.items()}
    # Cursor chains: walk from page 0 of each extraction.
    viol = {(r.extraction_id, r.page_no, r.violation) for r in jobs.cursor_chain_integrity(spark, base).collect()}
    for ex, g in companies.groupby("extraction_id"):
        by_loc = {}
        for r in g.itertuples():
            by_loc.setdefault(r.locator, []).append(r.page_no)
        reached, cur = set(), 0 if 0 in set(g.page_no) else None
        while cur is not None and cur not in reached:
            reached.add(cur)
            nxt = g[g.page_no == cur].next_locator.iloc[0]
            cur = min(by_loc[nxt]) if nxt in by_loc else None
        for page in set(g.page_no) - reached:
            assert (ex, page, "unreached") in viol


def test_staging_manifest_laws(spark):
    base = data_dir("sf0.01")
    manifest = jobs.staging_manifest(spark, base).toPandas()
    total = spark.read.parquet(f"{base}/opportunity_changes.parquet").count()
    assert manifest.rows.sum() == total and (manifest.rows <= 100_000).all() and (manifest.rows >= 1).all()
    assert manifest.sha256.str.fullmatch("[0-9a-f]{64}").all() and (manifest.compressed_bytes > 0).all()


def test_digests_fingerprints_and_compare(spark):
    base = data_dir("odd")
    d1 = {r.batch_id: r.digest for r in jobs.batch_content_digest(spark, base).collect()}
    d2 = {r.batch_id: r.digest for r in jobs.batch_content_digest(spark, base).collect()}
    assert d1 == d2 and len(set(d1.values())) == len(d1)
    f1 = jobs.table_fingerprint_report(spark, base).collect()
    f2 = jobs.table_fingerprint_report(spark, base).collect()
    assert f1 == f2
    from sluice.operators.fingerprint import compare_tables
    from sluice.plans import opportunities as opp
    from sluice.sources.tables import read_landed

    changes = read_landed(spark, base, "opportunity_changes")
    a, b = opp.incremental_current(changes), opp.model_perkey(changes)
    cmp = jobs.table_compare_report(spark, base).collect()[0]
    assert (cmp.rows_a, cmp.rows_b) == (a.count(), b.count())
    from collections import Counter

    ca = Counter(norm(tuple(r)) for r in a.collect())
    cb = Counter(norm(tuple(r)) for r in b.collect())
    assert (cmp.only_in_a, cmp.only_in_b) == (sum((ca - cb).values()), sum((cb - ca).values()))
    same = compare_tables(a, a).collect()[0]
    assert same.equal and same.only_in_a == 0 and same.only_in_b == 0


def test_staged_content_is_published_once(spark):
    from sluice.session import new_run_dir
    from sluice.sinks.versioned import VersionedTable

    target_root = new_run_dir(spark, "staging_ledger_test")
    jobs.staging_manifest(spark, data_dir("odd"), target_root)
    jobs.staging_manifest(spark, data_dir("odd"), target_root)
    table = VersionedTable(spark, f"{target_root}/target")
    assert table.current_version() == 1
    assert table.read().count() == spark.read.parquet(f"{data_dir('odd')}/opportunity_changes.parquet").count()
