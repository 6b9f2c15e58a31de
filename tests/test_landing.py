"""Declared casts, CSV cell rules, JSON canonical text, logical sizes and page checks on small
hand-built inputs, including malformed ones."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from sluice.functions import casts
from sluice.functions.jsontext import canonical_json_text
from sluice.functions.size import logical_row_size
from sluice.plans import accounts as acc
from sluice.sources.tables import ACCOUNT_ROWS


def one(spark, text, fn):
    df = spark.createDataFrame([(text,)], "c string")
    value, failed = fn(F.col("c"))
    r = df.select(value.alias("v"), failed.alias("f")).collect()[0]
    return r.v, r.f


def test_text_casts(spark):
    assert one(spark, "1.025E+07", casts.decimal_text)[0] == Decimal("10250000.000000000")
    assert one(spark, "n/a", casts.decimal_text) == (None, True)
    assert one(spark, None, casts.decimal_text) == (None, False)
    assert one(spark, " 10553", casts.integer_text) == (10553, False)
    assert one(spark, "-", casts.integer_text) == (None, True)
    assert one(spark, "99999999999999999999", casts.integer_text) == (None, True)
    assert one(spark, "TRUE", casts.boolean_text) == (True, False)
    assert one(spark, "0", casts.boolean_text) == (None, True)
    assert one(spark, "2025-01-22T18:44:18+02:00", casts.zoned_timestamp_text)[0] == dt.datetime(2025, 1, 22, 16, 44, 18)
    assert one(spark, "2025-01-22T18:44:18+0200", casts.zoned_timestamp_text)[0] == dt.datetime(2025, 1, 22, 16, 44, 18)
    assert one(spark, "2025-01-22T18:44:18Z", casts.zoned_timestamp_text)[0] == dt.datetime(2025, 1, 22, 18, 44, 18)
    assert one(spark, "2025-01-22T18:44:18", casts.zoned_timestamp_text) == (None, True)
    assert one(spark, "02/30/2021", casts.date_text) == (None, True)


def test_account_cells_quarantine_by_field_name(spark):
    cells = {n: "" for n in ACCOUNT_ROWS.fieldNames()}
    good = dict(cells, Id="A1", IsDeleted="False", SystemModstamp="2025-06-10T05:30:46.244091.000+0000",
                page_locator="L1", next_locator="", page_record_count=2, row_no=1)
    bad = dict(good, row_no=2, AnnualRevenue="n/a", NumberOfEmployees="-", IsDeleted="0", SystemModstamp="2025-06-10T05:30:46")
    df = spark.createDataFrame([tuple(r[n] for n in ACCOUNT_ROWS.fieldNames()) for r in (good, bad)], ACCOUNT_ROWS)
    q = acc.cast_quarantine(df).collect()
    assert [(r.row_no, r.failed_fields) for r in q] == [(2, ["AnnualRevenue", "IsDeleted", "NumberOfEmployees", "SystemModstamp"])]
    landed = acc.land_accounts(df).collect()
    assert len(landed) == 1 and landed[0].system_modified_at == dt.datetime(2025, 6, 10, 5, 30, 46, 244091)
    assert landed[0].annual_revenue is None and landed[0].is_deleted is False


def test_canonical_json_text():
    assert canonical_json_text('{"b": 1, "a": {"z": [1, 2.5], "y": "é"}, "n": null}') == '{"a":{"y":"\\u00e9","z":[1,2.5]},"b":1,"n":null}'
    assert canonical_json_text('{"x": NaN}') is None
    assert canonical_json_text("not json") is None
    assert canonical_json_text('{"links": {}, "id": "1"}', ("links",)) == '{"id":"1"}'


def test_logical_row_size(spark):
    df = spark.createDataFrame([("ab", None, 3, True)], "s string, t string, n int, b boolean")
    size = df.select(logical_row_size(df.schema).alias("z")).collect()[0].z
    assert size == (1 + 2) + (1 + 1) + (1 + 8) + (1 + 1)
