"""Table-level reports against their DuckDB SQL, at sf0.01 and on the table copy with odd rows."""

import math
import os
from collections import Counter
from datetime import timezone

import duckdb
import pytest

from screenlens.plans import reports as R
from screenlens.plans.curation import drop_onset_job
from screenlens.plans.nightly import drop_history_job
from screenlens.plans.sql import result_sql

TABLES = ["image_files", "store_objects", "record_shards", "model_replies", "verdicts", "uploads", "label_records", "captures"]

# Report functions whose name matches their SQL file.
REPORTS = {
    name: getattr(R, name)
    for name in result_sql()
    if callable(getattr(R, name, None))
}
REPORTS["drop_history_job"] = drop_history_job
REPORTS["drop_onset_job"] = drop_onset_job


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, data_root, scale, name):
    tables_dir = os.path.join(data_root, scale)
    df = REPORTS[name](spark, tables_dir)
    cols, rows = duck(tables_dir, result_sql()[name])
    assert df.columns == cols
    got = Counter(tuple(norm(r[c]) for c in df.columns) for r in df.collect())
    want = Counter(tuple(norm(v) for v in r) for r in rows)
    assert got == want
