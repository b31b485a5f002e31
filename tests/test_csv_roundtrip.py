"""Round trip: rows written with Python's csv module load back as the same values.

The rows are generated for the test; text values include quotes, commas,
blanks and null markers, numbers include NULLs, and lines end in LF or CRLF.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.functions.nulls import NULL_TOKENS
from farebox.sources.csv import read_typed_csv

HEADER = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag", "trip_distance",
          "note"]

text = st.one_of(
    st.sampled_from(list(NULL_TOKENS) + ['"', '""', ",", ' a, "b" ', "N", "Y", "  ", "12", "-3", "1.5", "1e3"]),
    st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=12),
)
moment = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
    lambda d: d.replace(microsecond=0))
row = st.tuples(
    st.one_of(st.none(), st.integers(min_value=-(2**40), max_value=2**40)),
    moment,
    st.one_of(st.none(), moment),
    text,
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32)),
    text,
)


def _cell(v) -> str:
    if v is None:
        return ""
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def _expected_text(v: str):
    return None if v in NULL_TOKENS else v


def _is_number(v: str) -> bool:
    if v.lower().lstrip("+-") in ("inf", "infinity"):
        return True
    if not re.fullmatch(r"[0-9+\-.eE]+", v):
        return False
    try:
        float(v)
    except ValueError:
        return False
    return True


def _inferred(values: list):
    """An undeclared column's values as the load types them: bigint when all
    present values are whole numbers without a point, double when all are
    numbers or none is present, else text."""
    present = [v for v in values if v is not None]
    if present and all(re.fullmatch(r"[+-]?\d+", v) for v in present):
        return [None if v is None else int(v) for v in values]
    if all(_is_number(v) for v in present):
        return [None if v is None else float(v) for v in values]
    return values


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25), crlf=st.booleans())
def test_rows_round_trip(spark, rows, crlf):
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\r\n" if crlf else "\n")
    writer.writerow(HEADER)
    for r in rows:
        writer.writerow([_cell(v) for v in r])
    folder = f"/tmp/run-roundtrip-{uuid.uuid4().hex[:10]}"
    os.makedirs(folder)
    path = os.path.join(folder, "yellow_tripdata_2021-01.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(buf.getvalue())
    got = sorted(tuple(r) for r in read_typed_csv(spark, path, on_problem="fail").collect())
    notes = _inferred([_expected_text(r[5]) for r in rows])
    want = [
        (i, a, b, c, _expected_text(d), None if e is None else float(_cell(e)), notes[i])
        for i, (a, b, c, d, e, _g) in enumerate(rows)
    ]
    assert got == want
