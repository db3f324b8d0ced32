"""Written outputs: folder layout, file contents and rerun behaviour (tables made up by the tests)."""

from __future__ import annotations

import glob
import json
import os

import pytest
from builders import price_file, write_tables
from pricewise.operators import documents as D
from pricewise.plans import export, files


def _tables(spark):
    closes = [200 - rn for rn in range(181, 0, -1)]
    other = [150 + (i * 13 % 7) for i in range(181)]
    return write_tables(spark, price_file("RAMP", closes, [c - 2 for c in closes])
                        + price_file("WAVE", other), ["RAMP", "WAVE", "GONE"])


def test_per_ticker_files_have_header_and_oldest_first(spark, tmp_path):
    tables = _tables(spark)
    out = str(tmp_path / "files")
    rows = export.per_ticker_forecast_files(spark, tables, out_dir=out).collect()
    assert {r.ticker for r in rows} == {"RAMP", "WAVE"}
    (text_file,) = [f for f in glob.glob(os.path.join(out, "ticker=RAMP", "*")) if not os.path.basename(f).startswith((".", "_"))]
    lines = open(text_file).read().splitlines()
    assert lines[0] == "Date,Trueprice,Predictprice" and len(lines) == 90
    dates = [line.split(",")[0] for line in lines[1:]]
    assert dates == sorted(dates)
    by_line = sorted((r.line_no, r.date.isoformat()) for r in rows if r.ticker == "RAMP")
    assert [d for _, d in by_line] == dates and by_line[0][0] == 1


def test_rerun_overwrites_only_written_tickers(spark, tmp_path):
    tables = _tables(spark)
    out = tmp_path / "files"
    export.per_ticker_forecast_files(spark, tables, out_dir=str(out)).collect()
    # A folder left by an earlier run for a ticker this run does not write.
    keep = out / "ticker=OLD"
    keep.mkdir()
    (keep / "part-00000.txt").write_text("Date,Trueprice,Predictprice\n")
    export.per_ticker_forecast_files(spark, tables, out_dir=str(out)).collect()
    assert (keep / "part-00000.txt").exists()


def test_bulk_files_are_ndjson_in_id_order(spark, tmp_path):
    tables = _tables(spark)
    batches = D.bulk_batches(export.forecast_documents(spark, tables), 40).cache()
    for per_file in (500, 1):
        out = str(tmp_path / f"bulk{per_file}")
        D.write_bulk_files(batches, out, per_file)
        files = sorted(glob.glob(os.path.join(out, "part-*")))
        assert len(files) <= 2 if per_file == 500 else len(files) == 6
        ids = {"RAMP.csv": [], "WAVE.csv": []}
        for f in files:
            lines = [json.loads(x) for x in open(f).read().splitlines()]
            actions, sources = lines[0::2], lines[1::2]
            assert all(set(s) == {"date", "trueprice", "predictprice", "regressionmodel"} for s in sources)
            for a in actions:
                ids[a["index"]["_type"]].append(a["index"]["_id"])
        assert ids == dict.fromkeys(ids, list(range(1, 90)))
