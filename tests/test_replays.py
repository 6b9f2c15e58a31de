"""Jobs whose results come from sequential rules, checked against direct Python replays of
those rules on the landed tables."""

from __future__ import annotations

import pandas as pd
from sluice.plans import opportunities as opp
from sluice.sources.tables import OPPORTUNITY_COLUMNS, read_landed
from tests.conftest import data_dir

REST = sorted(c for c in OPPORTUNITY_COLUMNS if c not in ("Id", "SystemModstamp"))


def _key(v):
    """Sort key: nulls lowest, then the value."""
    return (0, 0) if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else (1, v)


def _runs(changes: pd.DataFrame):
    d = changes.drop_duplicates(["batch_id", "batch_ordinal"])
    batch_at = d.groupby("batch_id")["extracted_at"].min()
    for bid in sorted(batch_at.index, key=lambda b: (batch_at[b], b)):
        yield d[d.batch_id == bid]


def _best(rows: pd.DataFrame) -> dict:
    out = {}
    for r in rows.to_dict("records"):
        r = {k: (None if (v is pd.NaT or (isinstance(v, float) and pd.isna(v))) else v) for k, v in r.items()}
        k = tuple(_key(r[c]) for c in ["SystemModstamp", *REST])
        if r["Id"] not in out or k > out[r["Id"]][0]:
            out[r["Id"]] = (k, r)
    return {i: v[1] for i, v in out.items()}


def _frame(spark, name: str):
    return read_landed(spark, data_dir(name), "opportunity_changes")


def _as_rows(df) -> dict:
    return {r["Id"]: tuple(r[c] for c in OPPORTUNITY_COLUMNS) for r in df.toPandas().to_dict("records")}


def _norm(rows: dict) -> dict:
    def n(v):
        return None if v is None or v is pd.NaT or (isinstance(v, float) and pd.isna(v)) else (pd.Timestamp(v).to_pydatetime() if isinstance(v, pd.Timestamp) else v)
    return {k: tuple(n(x) for x in v) for k, v in rows.items()}


def test_highwater_model_matches_run_by_run_replay(spark):
    for name in ("odd", "sf0.001"):
        df = _frame(spark, name)
        target: dict = {}
        for batch in _runs(df.toPandas()):
            if target:
                marks = [r["SystemModstamp"] for r in target.values() if r["SystemModstamp"] is not None and r["SystemModstamp"] is not pd.NaT]
                if not marks:
                    continue
                mark = max(marks)
                batch = batch[batch.SystemModstamp.notna() & (batch.SystemModstamp >= mark)]
            target.update(_best(batch))
        want = {i: tuple(r[c] for c in OPPORTUNITY_COLUMNS) for i, r in target.items()}
        assert _norm(_as_rows(opp.model_highwater(df))) == _norm(want), name


def test_perkey_model_matches_run_by_run_replay(spark):
    for name in ("odd", "sf0.001"):
        df = _frame(spark, name)
        target: dict = {}
        for batch in _runs(df.toPandas()):
            for i, r in _best(batch).items():
                s = target.get(i)
                inc = r["SystemModstamp"]
                if s is None or s["SystemModstamp"] is None or (inc is not None and inc >= s["SystemModstamp"]):
                    target[i] = r
        want = {i: tuple(r[c] for c in OPPORTUNITY_COLUMNS) for i, r in target.items()}
        assert _norm(_as_rows(opp.model_perkey(df))) == _norm(want), name


def test_scd2_closed_form_matches_batch_by_batch_writes(spark):
    from pyspark.sql import functions as F

    from sluice.operators.writes import scd2_apply

    df = _frame(spark, "sf0.001")
    batches = df.select("batch_id", "extracted_at").groupBy("batch_id").agg(F.min("extracted_at").alias("t")).orderBy("t", "batch_id").collect()
    history = None
    for b in batches:
        rows = df.filter(F.col("batch_id") == b.batch_id).select(*OPPORTUNITY_COLUMNS, "batch_id", "batch_ordinal")
        history = scd2_apply(
            history, rows, ["Id"], ["batch_ordinal"], F.lit(b.t), compare=[c for c in OPPORTUNITY_COLUMNS if c != "Id"]
        ).drop("batch_ordinal").cache()
        history.count()
    cols = [*OPPORTUNITY_COLUMNS, "batch_id", "valid_from", "valid_to", "is_current"]
    iterative = sorted((tuple(r) for r in history.select(*cols).collect()), key=repr)
    closed = sorted((tuple(r) for r in opp.scd2_history(df).select(*cols).collect()), key=repr)
    assert iterative == closed
