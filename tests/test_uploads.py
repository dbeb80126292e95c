"""CSV upload ingestion against a plain-Python reading of the same rules."""

import os
import re

import duckdb
import pytest

from quarry.plans import uploads

NULLS = {"", "NA", "NaN"}
TRUE = {"true", "True", "TRUE", "t"}
FALSE = {"false", "False", "FALSE", "f"}
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def split(line):
    out, cur, q = [], [], False
    for ch in line:
        if ch == '"':
            q = not q
        if ch == "," and not q:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    res = []
    for f in out:
        f = f.strip()
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1]
        res.append(f)
    return res


def brute(base):
    rows = duckdb.connect().execute(f"select file_id, line_no, line from '{base}/upload_lines.parquet'").fetchall()
    headers = {f: split(l) for f, n, l in rows if n == 1}
    good = []
    for f, n, l in rows:
        if n == 1 or f not in headers:
            continue
        h, flds = headers[f], split(l)
        if len(h) != len(flds):
            continue
        get = lambda name: (None if flds[h.index(name)] in NULLS else flds[h.index(name)]) if name in h else None
        p, r, m = get("Purchase"), get("Revenue"), get("Member")
        if (p is not None and not NUM.match(p)) or (r is not None and not NUM.match(r)):
            continue
        if m is not None and m not in TRUE | FALSE:
            continue
        i = get("ID")
        good.append((f, n, int(i) if i is not None and re.match(r"^[+-]?\d+$", i) else None, get("Name"), get("State"),
                     float(p) if p is not None else None, float(r) if r is not None else None,
                     None if m is None else m in TRUE))
    return sorted(good, key=lambda t: (t[0], t[1]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted((tuple(r) for r in uploads.ingest_csv_uploads(spark, base).collect()), key=lambda t: (t[0], t[1]))
    assert got == brute(base)


def test_quarantine_and_rows_partition_the_data_lines(spark, base, tmp_path):
    out = str(tmp_path / "ingest")
    good = uploads.ingest_csv_uploads(spark, base, out)
    bad = spark.read.parquet(out + "/quarantine")
    n_data = duckdb.connect().execute(f"select count(*) from '{base}/upload_lines.parquet' where line_no > 1").fetchone()[0]
    assert good.count() + bad.count() == n_data
    assert bad.filter("reason is null").count() == 0


INT = re.compile(r"^[+-]?[0-9]+$")
BOOLS = {"t", "T", "true", "True", "TRUE", "f", "F", "false", "False", "FALSE"}


def brute_types(base):
    rows = duckdb.connect().execute(f"select file_id, line_no, line from '{base}/upload_lines.parquet'").fetchall()
    headers = {f: split(l) for f, n, l in rows if n == 1}
    cells = {f: [[] for _ in h] for f, h in headers.items()}
    for f, n, l in rows:
        if n == 1 or f not in headers:
            continue
        flds = split(l)
        if len(flds) != len(headers[f]):
            continue
        for i, v in enumerate(flds):
            cells[f][i].append(None if v in NULLS else v)
    out = {}
    for f, h in headers.items():
        for i, name in enumerate(h):
            vals = cells[f][i]
            nn = [v for v in vals if v is not None]
            kinds = ["int" if INT.match(v) else "float" if NUM.match(v) else "bool" if v in BOOLS else "string" for v in nn]
            if not nn:
                t = "int" if vals else "string"
            elif all(k == "int" for k in kinds):
                t = "int"
            elif all(k in ("int", "float") for k in kinds):
                t = "float"
            elif all(k == "bool" for k in kinds):
                t = "bool"
            else:
                t = "string"
            out[(f, name)] = (t, len(nn), len(vals) - len(nn))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inferred_types_match_brute_force(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.file_id, r.column_name): (r.inferred_type, r.n_values, r.n_nulls)
           for r in uploads.infer_upload_types(spark, base).collect()}
    assert got == brute_types(base)
