"""Runnable jobs and reports. Each takes a session and the folder holding the landed tables
(``<base>/<table>.parquet``) and returns the resulting DataFrame. Jobs that publish tables,
keep ledgers or stream write under a fresh run folder inside ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.checks import raise_on_failures
from sluice.operators.metrics import evaluate_metrics
from sluice.operators.fingerprint import compare_tables, table_fingerprint
from sluice.plans import accounts as acc
from sluice.plans import bench
from sluice.plans import credentials
from sluice.plans import crm
from sluice.plans import cursors
from sluice.plans import forecasts
from sluice.plans import hr_jobs
from sluice.plans import itsm
from sluice.plans import modes
from sluice.plans import opportunities as opp
from sluice.plans import outages
from sluice.plans import owner_match
from sluice.plans import pages
from sluice.plans import resume
from sluice.plans import runs
from sluice.plans import staging
from sluice.plans import sync
from sluice.plans.directory import company_directory as directory_of
from sluice.plans.loads import load_opportunities, load_opportunity_history, load_posting_history
from sluice.plans.owner_portfolio import owner_portfolio
from sluice.session import RunFolder, new_run_dir
from sluice.sinks.clustering import publish_clustered
from sluice.sinks.compared import ComparedTable, differences
from sluice.sinks.versioned import AppendLog, PublicationLedger, VersionedTable, publish_once
from sluice.sources.tables import DECLARED, read_landed
from sluice.streaming import status_board
from sluice.streaming.daily_counts import run_daily_event_counts


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_landed(spark, base, name)


def _publish(spark: SparkSession, job: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    table = VersionedTable(spark, f"{new_run_dir(spark, job)}/target")
    table.publish(df, partition_by=partition_by)
    return table.read()


# Opportunity feed ------------------------------------------------------------------------------

def load_opportunities_scd1(spark: SparkSession, base: str) -> DataFrame:
    """Stream landed opportunity batches into a current-state table (last arrival wins)."""
    return load_opportunities(spark, base, mode="scd1")


def load_opportunities_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Stream landed batches with a cursor guard: late rows never overwrite newer data."""
    return load_opportunities(spark, base, mode="incremental")


def resume_opportunity_sync(spark: SparkSession, base: str) -> DataFrame:
    """Monthly syncs that each resume at the stored cursor, then a full refresh; one row per run."""
    return resume.monthly_syncs(spark, new_run_dir(spark, "opportunity_sync"), _read(spark, base, "opportunity_changes"))


def opportunity_keep_latest(spark: SparkSession, base: str) -> DataFrame:
    return opp.keep_latest(_read(spark, base, "opportunity_changes"))


def opportunity_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Stream landed batches into the stored history of every opportunity."""
    return load_opportunity_history(spark, base, new_run_dir(spark, "opportunity_history"))


def opportunity_snapshot_append(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Append landed rows not already stored under ``root``, partitioned by snapshot day; reruns add nothing."""
    changes = _read(spark, base, "opportunity_changes")
    return opp.append_snapshots(spark, changes, root or new_run_dir(spark, "opportunity_snapshot"))


def opportunity_changes_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Publish all landed rows by month, clustered for lookups by Id, account, owner or close date, and
    report what each month holds."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'opportunity_changes')}/by_month")
    publish_clustered(table, _read(spark, base, "opportunity_changes"), opp.LOOKUP_COLUMNS, time_column="extracted_at", partition="month")
    return opp.monthly_content(table.read())


def replace_opportunity_target(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the current state from all landed rows and swap it in as one new version,
    clustered by Id so point lookups skip most row groups."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'opportunity_replace')}/target")
    table.publish(opp.replace_current(_read(spark, base, "opportunity_changes")), cluster_by=["Id"])
    return table.read()


def opportunity_late_rows(spark: SparkSession, base: str) -> DataFrame:
    return opp.late_rows(_read(spark, base, "opportunity_changes"))


def opportunity_batch_observation(spark: SparkSession, base: str) -> DataFrame:
    return opp.batch_observation(_read(spark, base, "opportunity_changes"))


def opportunity_point_lookup(spark: SparkSession, base: str, key: str = opp.DEFAULT_LOOKUP_KEY) -> DataFrame:
    return opp.point_lookup(_read(spark, base, "opportunity_changes"), key)


def opportunity_model_highwater(spark: SparkSession, base: str) -> DataFrame:
    return opp.model_highwater(_read(spark, base, "opportunity_changes"))


def opportunity_model_drift(spark: SparkSession, base: str) -> DataFrame:
    """Where the incremental model has drifted from a full refresh, and in which columns."""
    changes = _read(spark, base, "opportunity_changes")
    root = new_run_dir(spark, "opportunity_drift")
    full, model = ComparedTable(spark, f"{root}/full", "Id"), ComparedTable(spark, f"{root}/model", "Id")
    full.publish(opp.replace_current(changes))
    model.publish(opp.model_highwater(changes))
    return differences(full, model)


def opportunity_model_perkey(spark: SparkSession, base: str) -> DataFrame:
    return opp.model_perkey(_read(spark, base, "opportunity_changes"))


def opportunity_stage_transitions(spark: SparkSession, base: str) -> DataFrame:
    return opp.stage_transitions(_read(spark, base, "opportunity_changes"))


def filter_rows_counts(spark: SparkSession, base: str) -> DataFrame:
    return opp.filter_counts(_read(spark, base, "opportunity_changes"))


def count_endpoint_estimate(spark: SparkSession, base: str) -> DataFrame:
    return opp.endpoint_count_estimate(_read(spark, base, "opportunity_changes"))


# Accounts ---------------------------------------------------------------------------------------

def land_accounts_csv(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land CSV account pages: quarantine failing rows, publish the newest valid versions, commit the cursor."""
    return sync.land(spark, base, root or new_run_dir(spark, "accounts"), "accounts")


def account_cast_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return acc.cast_quarantine(_read(spark, base, "account_rows"))


def account_page_chain_check(spark: SparkSession, base: str) -> DataFrame:
    return acc.page_chain_violations(_read(spark, base, "account_rows"))


def account_tombstones(spark: SparkSession, base: str) -> DataFrame:
    return acc.tombstones(acc.land_accounts(_read(spark, base, "account_rows")))


def account_hierarchy_depth(spark: SparkSession, base: str) -> DataFrame:
    """Depth of each landed account in its ParentId hierarchy."""
    return acc.hierarchy_depth(acc.land_accounts(_read(spark, base, "account_rows")))


def accounts_after_tombstones(spark: SparkSession, base: str) -> DataFrame:
    """Current accounts with the deleted-key feed applied (tombstoned keys removed)."""
    landed = acc.land_accounts(_read(spark, base, "account_rows"))
    return acc.apply_deletes(landed, acc.tombstones(landed))


def account_logical_row_size(spark: SparkSession, base: str) -> DataFrame:
    return acc.row_sizes(_read(spark, base, "account_rows"))


def graph_account_target(spark: SparkSession, base: str) -> DataFrame:
    return _publish(spark, "graph_accounts", acc.account_graph_target(_read(spark, base, "account_rows")))


def account_revenue_by_industry_history(spark: SparkSession, base: str) -> DataFrame:
    """Write all account versions with their validity, then report revenue per industry and month end."""
    versions = _publish(spark, "account_versions", acc.account_versions(_read(spark, base, "account_rows")))
    return acc.revenue_by_industry(versions)


# CRM models and mart reports --------------------------------------------------------------------

def _crm_inputs(spark: SparkSession, base: str):
    opportunities = opp.scd1_current(_read(spark, base, "opportunity_changes"))
    accounts = acc.land_accounts(_read(spark, base, "account_rows"))
    users = _read(spark, base, "crm_users")
    return opportunities, accounts, users


def _mart(spark: SparkSession, base: str) -> DataFrame:
    o, a, u = _crm_inputs(spark, base)
    return crm.build_crm(spark, new_run_dir(spark, "crm_models"), o, a, u)["fct_opportunities"]


def build_crm_models(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land opportunities by stream and accounts from CSV pages, then build and test the CRM models.

    Test results, governed metrics and the run's record are kept under ``root``.
    """
    root = root or new_run_dir(spark, "crm_models")
    with sync.recorded_run(spark, root, uuid.uuid4().hex) as run:
        opportunities, accounts = load_opportunities(spark, base, mode="scd1"), land_accounts_csv(spark, base)
        built = sync.build_models(spark, root, run, opportunities, accounts, _read(spark, base, "crm_users"))
    return built["fct_opportunities"]


def crm_data_tests(spark: SparkSession, base: str) -> DataFrame:
    o, a, u = _crm_inputs(spark, base)
    mart = crm.build_crm(spark, new_run_dir(spark, "crm_models"), o, a, u)["fct_opportunities"]
    return crm.mart_test_results(spark, mart, a, u)


def crm_governed_metrics(spark: SparkSession, base: str) -> DataFrame:
    return crm.governed_metrics(_mart(spark, base))


def owner_open_amount_rank(spark: SparkSession, base: str) -> DataFrame:
    return crm.owner_open_amount_rank(_mart(spark, base))


def account_running_amount(spark: SparkSession, base: str) -> DataFrame:
    return crm.account_running_amount(_mart(spark, base))


def top_open_opportunities(spark: SparkSession, base: str) -> DataFrame:
    return crm.top_open_opportunities(_mart(spark, base))


def owners_with_many_deals(spark: SparkSession, base: str) -> DataFrame:
    return crm.owners_with_many_deals(_mart(spark, base))


def stage_forecast_grid(spark: SparkSession, base: str) -> DataFrame:
    return crm.stage_forecast_grid(_mart(spark, base))


def owner_month_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Monthly opportunities, open and won amounts per owner, with owner subtotals."""
    return crm.owner_month_rollup(_mart(spark, base))


def account_owner_pairs(spark: SparkSession, base: str) -> DataFrame:
    return crm.account_owner_pairs(_mart(spark, base))


def opportunity_conditional_counts(spark: SparkSession, base: str) -> DataFrame:
    return crm.conditional_counts(_mart(spark, base))


def graph_join_types(spark: SparkSession, base: str) -> DataFrame:
    o, a, _ = _crm_inputs(spark, base)
    return crm.join_type_counts(o, a)


def accounts_without_opportunities(spark: SparkSession, base: str) -> DataFrame:
    o, a, _ = _crm_inputs(spark, base)
    return crm.accounts_without_opportunities(a, o)


def users_with_open_opportunities(spark: SparkSession, base: str) -> DataFrame:
    o, _, u = _crm_inputs(spark, base)
    return crm.users_with_open_opportunities(u, o)


def crm_readback_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per entity and deletion flag over several pipelines' current-state tables."""
    o, a, _ = _crm_inputs(spark, base)
    inc = itsm.stg_incidents(_read(spark, base, "incident_rows"))
    par = itsm.stg_partners(_read(spark, base, "partner_rows"))
    stacked = (
        o.select(F.lit("opportunity").alias("entity"), F.col("IsDeleted").alias("deleted"))
        .unionByName(a.select(F.lit("account").alias("entity"), F.col("is_deleted").alias("deleted")))
        .unionByName(inc.select(F.lit("incident").alias("entity"), (F.col("is_active") == F.lit(False)).alias("deleted")))
        .unionByName(par.select(F.lit("partner").alias("entity"), (F.col("is_active") == F.lit(False)).alias("deleted")))
    )
    return stacked.groupBy("entity", "deleted").agg(F.count(F.lit(1)).alias("rows"))


def weighted_sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    return forecasts.weighted_sales_forecast(_mart(spark, base))


def won_deal_forecast_error(spark: SparkSession, base: str) -> DataFrame:
    return forecasts.won_deal_forecast_error(_read(spark, base, "opportunity_changes"))


def _owner_match(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    folder = RunFolder(spark, "owner_match_inputs")
    opportunities, accounts, _ = _crm_inputs(spark, base)
    deals, accounts = folder.keep(opportunities), folder.keep(accounts)
    return deals, accounts, _publish(spark, "owner_match", owner_match.deal_owner_match(deals, accounts))


def graph_deal_owner_match(spark: SparkSession, base: str) -> DataFrame:
    """Replace the target that pairs deals with accounts of the same owner and keeps the rest of both."""
    return _owner_match(spark, base)[2]


def graph_owner_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """Replace the target that lists every user's deals with their accounts and customers."""
    folder = RunFolder(spark, "owner_portfolio_inputs")
    opportunities, accounts, users = _crm_inputs(spark, base)
    return _publish(spark, "owner_portfolio", owner_portfolio(folder.keep(opportunities), folder.keep(accounts), users))


def graph_field_tests(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Run all data tests declared on the owner match's fields. ``strict`` then raises one error that
    names the failed tests, instead of returning the report."""
    results = owner_match.field_tests(spark, *_owner_match(spark, base))
    if strict:
        raise_on_failures(results)
    return results


def company_directory(spark: SparkSession, base: str) -> DataFrame:
    """Which of the four systems know each company name, and with how many records."""
    envelopes = _read(spark, base, "page_envelopes")
    return directory_of({
        "accounts": acc.land_accounts(_read(spark, base, "account_rows")).select("account_name"),
        "companies": pages.land_companies(envelopes)[0].select("company_name"),
        "customers": pages.land_customers(envelopes)[0].select("company_name"),
        "partners": stg_partners(spark, base).filter("is_company").select("partner_name"),
    })


def crm_sync_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One full sync run of the CRM; its final record, with counters or a classified failure."""
    return sync.run_crm_sync(spark, base, root or new_run_dir(spark, "crm_sync"), uuid.uuid4().hex)


def sync_all_sources(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The nightly run over all nine endpoints; what each loaded and the cursor it left. Runs that share
    ``root`` continue from each other."""
    return sync.sync_all(spark, base, root or new_run_dir(spark, "nightly_sync"), uuid.uuid4().hex)


# Benchmark workload -----------------------------------------------------------------------------

def _bench(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return bench.run_workload(spark, new_run_dir(spark, "bench"), _read(spark, base, "bench_facts"), _read(spark, base, "bench_dimensions"))


def bench_transform_workload(spark: SparkSession, base: str) -> DataFrame:
    return _bench(spark, base)["aggregate_records"]


def bench_incremental_model(spark: SparkSession, base: str) -> DataFrame:
    return _bench(spark, base)["incremental_records"]


def bench_shape_check(spark: SparkSession, base: str) -> DataFrame:
    return bench.shape_check(_bench(spark, base)["incremental_records"])


def bench_fact_tests(spark: SparkSession, base: str) -> DataFrame:
    built = _bench(spark, base)
    return bench.raw_fact_tests(spark, built["raw_facts"], _read(spark, base, "bench_dimensions"))


def bench_scd1_replay(spark: SparkSession, base: str) -> DataFrame:
    return bench.scd1_replay(spark, new_run_dir(spark, "bench_replay"), _read(spark, base, "bench_facts"))


def write_mode_qualification(spark: SparkSession, base: str) -> DataFrame:
    """State of one table per write mode after the same waves, replay and late delivery."""
    return modes.qualify_modes(spark, new_run_dir(spark, "write_modes"), _read(spark, base, "bench_facts"))


# ITSM incidents and ERP partners ----------------------------------------------------------------

def stg_incidents(spark: SparkSession, base: str) -> DataFrame:
    return itsm.stg_incidents(_read(spark, base, "incident_rows"))


def incident_resolution_stats(spark: SparkSession, base: str) -> DataFrame:
    return itsm.resolution_stats(stg_incidents(spark, base))


def incident_text_functions(spark: SparkSession, base: str) -> DataFrame:
    return itsm.text_functions(stg_incidents(spark, base))


def stg_partners(spark: SparkSession, base: str) -> DataFrame:
    return itsm.stg_partners(_read(spark, base, "partner_rows"))


def partner_incremental_read(spark: SparkSession, base: str) -> DataFrame:
    return itsm.partner_incremental_read(_read(spark, base, "partner_rows"))


# Job board and HR reports -----------------------------------------------------------------------

def land_job_postings(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land nested job postings: quarantine what breaks the schema, publish the latest of each."""
    return sync.land(spark, base, root or new_run_dir(spark, "job_postings"), "jobs")


def job_posting_history(spark: SparkSession, base: str) -> DataFrame:
    """Stream landed job postings into the stored history of every posting."""
    return load_posting_history(spark, base, new_run_dir(spark, "job_posting_history"))


def _landed_jobs(spark: SparkSession, base: str) -> DataFrame:
    return hr_jobs.land_postings(_read(spark, base, "job_postings"))[0]


def stg_jobs(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Staged job postings. Their data tests and the published job count are kept under ``root``."""
    root = root or new_run_dir(spark, "staged_jobs")
    staged = VersionedTable(spark, f"{root}/stg_jobs")
    staged.publish(hr_jobs.stg_jobs(_landed_jobs(spark, base)))
    tests = VersionedTable(spark, f"{root}/test_results")
    tests.publish(hr_jobs.stg_jobs_checks(spark, staged.read()))
    VersionedTable(spark, f"{root}/metrics").publish(evaluate_metrics(staged.read(), [hr_jobs.PUBLISHED_JOB_COUNT]))
    raise_on_failures(tests.read())
    return staged.read()


def job_board_metrics(spark: SparkSession, base: str) -> DataFrame:
    return hr_jobs.job_board_metrics(hr_jobs.stg_jobs(_landed_jobs(spark, base)))


def graph_jobs_target(spark: SparkSession, base: str) -> DataFrame:
    return _publish(spark, "graph_jobs", hr_jobs.job_graph_target(_landed_jobs(spark, base)))


def job_compliance_flatten(spark: SparkSession, base: str) -> DataFrame:
    return hr_jobs.compliance_flatten(_landed_jobs(spark, base))


def land_workers(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land HR report rows: quarantine failing casts, publish the latest row per worker."""
    return sync.land(spark, base, root or new_run_dir(spark, "workers"), "workers")


def worker_cast_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return hr_jobs.worker_quarantine(_read(spark, base, "worker_rows"))


def reland_quarantined_workers(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Repair the HR rows that landing put in quarantine and land them with the others."""
    return hr_jobs.reland_quarantine(spark, _read(spark, base, "worker_rows"), root or new_run_dir(spark, "reland_workers"))


def worker_pay_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every change of a worker's base pay across HR reports."""
    return hr_jobs.pay_changes(_read(spark, base, "worker_rows"))


def worker_name_groups(spark: SparkSession, base: str) -> DataFrame:
    return hr_jobs.worker_name_groups(hr_jobs.land_workers(_read(spark, base, "worker_rows")))


# Paged API feeds ---------------------------------------------------------------------------------

def land_company_pages(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land the companies feed: quarantine records that break the schema, publish the latest of each."""
    return sync.land(spark, base, root or new_run_dir(spark, "companies"), "companies")


def land_customer_pages(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land the customers feed and record the faults of its pages."""
    root = root or new_run_dir(spark, "customers")
    VersionedTable(spark, f"{root}/page_checks").publish(pages.offset_page_violations(_read(spark, base, "page_envelopes")))
    return sync.land(spark, base, root, "customers")


def offset_page_integrity(spark: SparkSession, base: str) -> DataFrame:
    return pages.offset_page_violations(_read(spark, base, "page_envelopes"))


def extraction_completeness(spark: SparkSession, base: str) -> DataFrame:
    return pages.extraction_completeness(_read(spark, base, "page_envelopes"))


def cursor_chain_integrity(spark: SparkSession, base: str) -> DataFrame:
    return pages.cursor_chain_violations(_read(spark, base, "page_envelopes"))


def page_record_conformance(spark: SparkSession, base: str) -> DataFrame:
    return pages.record_conformance(_read(spark, base, "page_envelopes"))


def page_extract_observation(spark: SparkSession, base: str) -> DataFrame:
    return pages.extract_observation(_read(spark, base, "page_envelopes"))


def canonical_page_records(spark: SparkSession, base: str) -> DataFrame:
    return pages.canonical_records(_read(spark, base, "page_envelopes"))


# Run history --------------------------------------------------------------------------------------

def run_current_state(spark: SparkSession, base: str) -> DataFrame:
    return runs.current_state(_read(spark, base, "run_events"))


def failure_classification(spark: SparkSession, base: str) -> DataFrame:
    return runs.classify_failures(_read(spark, base, "run_events"))


def retryable_runs(spark: SparkSession, base: str) -> DataFrame:
    return runs.retryable_runs(_read(spark, base, "run_events"))


def interrupted_runs(spark: SparkSession, base: str) -> DataFrame:
    return runs.interrupted_runs(_read(spark, base, "run_events"))


def recent_runs(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return runs.recent_runs(_read(spark, base, "run_events"), n)


def run_totals(spark: SparkSession, base: str) -> DataFrame:
    return runs.run_totals(_read(spark, base, "run_events"))


def run_throughput(spark: SparkSession, base: str) -> DataFrame:
    return runs.run_throughput(_read(spark, base, "run_events"))


def run_volume_watch(spark: SparkSession, base: str) -> DataFrame:
    return runs.volume_watch(_read(spark, base, "run_events"))


def run_success_objective(spark: SparkSession, base: str) -> DataFrame:
    return runs.success_objective(_read(spark, base, "run_events"))


def run_status_board(spark: SparkSession, base: str) -> DataFrame:
    """Stream run events into a board with the status of every pipeline."""
    return status_board.run_status_board(spark, base, new_run_dir(spark, "run_status_board"))


def run_outages(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken series of unsuccessful runs of each pipeline, and how long they lasted."""
    return outages.run_outages(_read(spark, base, "run_events"))


def run_stage_steps(spark: SparkSession, base: str) -> DataFrame:
    return runs.stage_steps(_read(spark, base, "run_events"))


def run_events_daily_stream(spark: SparkSession, base: str) -> DataFrame:
    return run_daily_event_counts(spark, base, new_run_dir(spark, "run_event_counts"))


# Cursor watermarks --------------------------------------------------------------------------------

def watermark_replay(spark: SparkSession, base: str) -> DataFrame:
    return cursors.watermark_summary(_read(spark, base, "cursor_commits"))


def watermark_cas_rejections(spark: SparkSession, base: str) -> DataFrame:
    return cursors.cas_rejections(_read(spark, base, "cursor_commits"))


def cursor_literal_normalize(spark: SparkSession, base: str) -> DataFrame:
    return cursors.normalize_literals(_read(spark, base, "cursor_commits"))


def max_cursor_per_entity(spark: SparkSession, base: str) -> DataFrame:
    return cursors.max_cursor(_read(spark, base, "cursor_commits"))


# Evidence: fingerprints, compares, staging, schemas, digests, scans ------------------------------

def table_fingerprint_report(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of the SCD1 opportunity current state as the loader publishes it."""
    return table_fingerprint(opp.scd1_current(_read(spark, base, "opportunity_changes")))


def table_compare_report(spark: SparkSession, base: str) -> DataFrame:
    changes = _read(spark, base, "opportunity_changes")
    return compare_tables(opp.incremental_current(changes), opp.model_perkey(changes))


def staging_manifest(spark: SparkSession, base: str, target_root: str | None = None) -> DataFrame:
    """Stage all landed opportunity rows as bounded parts, load them into the target unless
    the ledger shows the same content already published there, and remove this run's parts;
    the manifest stays as a published table of the run."""
    run_dir = new_run_dir(spark, "staging")
    root = target_root or f"{run_dir}/published"
    changes = _read(spark, base, "opportunity_changes")
    try:
        manifest = staging.stage_parts(spark, changes, run_dir)
        loaded = spark.read.schema(changes.schema).parquet(f"{run_dir}/parts")
        publish_once(
            VersionedTable(spark, f"{root}/target"), PublicationLedger(spark, f"{root}/ledger"), loaded,
            staging.schema_fingerprint(changes.schema), staging.manifest_digest(manifest),
        )
    finally:
        staging.remove_parts(spark, run_dir)
    return manifest


def archive_page_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Archive raw API pages as Parquet parts bounded by rows and bytes; returns the manifest.
    A run that fails removes its own parts."""
    run_dir = new_run_dir(spark, "page_archive")
    try:
        return staging.stage_parts(spark, _read(spark, base, "page_envelopes"), run_dir, max_bytes=staging.MAX_PART_BYTES)
    except BaseException:
        staging.remove_parts(spark, run_dir)
        raise


def schema_support_check(spark: SparkSession, base: str) -> DataFrame:
    """Each landed table's schema against its declaration and every target's limits."""
    rows = []
    for name, declared in DECLARED.items():
        found = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet").schema
        try:
            staging.evolve_schema(declared, found, "strict")
            rows.append((name, "declared", "", "strict_evolution", True))
        except staging.SchemaEvolutionError:
            rows.append((name, "declared", "", "strict_evolution", False))
        for target in staging.TARGET_LIMITS:
            rows.extend(staging.support_findings(name, found, target))
    return spark.createDataFrame(rows, "table string, target string, field_path string, check string, ok boolean")


def batch_content_digest(spark: SparkSession, base: str) -> DataFrame:
    return staging.batch_digests(_read(spark, base, "opportunity_changes"), ["batch_id", "batch_ordinal"])


def credential_scan(spark: SparkSession, base: str) -> DataFrame:
    return credentials.credential_scan(_read(spark, base, "documents").select("doc_id", "text"))

