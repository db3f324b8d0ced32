"""Price files are imported once, in any number of runs, and end in the same bar table."""

from __future__ import annotations

import os

import pytest
from pricewise.plans import imports

HEADER = "Date,Open,High,Low,Close,Volume,Adj Close"


def deliver(folder, name, mtime, *rows):
    """Write one price file made up for the test; each row is a date and a price."""
    path = os.path.join(folder, "prices", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write("\n".join([HEADER, *(f"{d},{p},{p},{p},{p},100,{p}" for d, p in rows)]) + "\n")
    os.utime(path, (mtime, mtime))


def counts(log):
    return {r.file_path.removeprefix("prices/"): (r.n_added, r.n_changed, r.n_removed, r.n_unchanged) for r in log.collect()}


def bars(df):
    return sorted((r.ticker, str(r.date), r.close, r.source_file) for r in df.collect())


@pytest.fixture
def places(tmp_path):
    return str(tmp_path / "delivery"), str(tmp_path / "store")


def test_old_files_are_not_opened_and_an_idle_run_changes_nothing(spark, places):
    folder, store = places
    deliver(folder, "1/A.csv", 1000, ("2026-01-05", 1))
    imports.import_new_files(spark, *places)
    before = imports.current_folder(spark, store)
    path = os.path.join(folder, "prices", "1/A.csv")
    with open(path, "r+") as file:  # same size and time, other content: must go unnoticed
        file.write(HEADER.lower())
    os.utime(path, (1000, 1000))
    assert counts(imports.import_new_files(spark, *places)) == {"1/A.csv": (1, 0, 0, 0)}
    assert imports.current_folder(spark, store) == before


def test_a_replaced_file_is_imported_again(spark, places):
    folder, store = places
    deliver(folder, "1/A.csv", 1000, ("2026-01-05", 1), ("2026-01-06", 1))
    deliver(folder, "2/A.csv", 2000, ("2026-01-05", 2), ("2026-01-06", 2))
    imports.import_new_files(spark, *places)
    deliver(folder, "2/A.csv", 3000, ("2026-01-06", 3))
    assert counts(imports.import_new_files(spark, *places))["2/A.csv"] == (0, 1, 0, 0)
    assert [(d, c) for _, d, c, _ in bars(imports.imported_bars(spark, store))] == [("2026-01-05", 1.0), ("2026-01-06", 3.0)]


def test_a_stopped_run_is_repeated(spark, places, monkeypatch):
    folder, store = places
    deliver(folder, "1/A.csv", 1000, ("2026-01-05", 1))
    with monkeypatch.context() as patch:
        patch.setattr(imports, "make_current", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            imports.import_new_files(spark, *places)
    assert imports.imported_bars(spark, store).count() == 0
    assert counts(imports.import_new_files(spark, *places)) == {"1/A.csv": (1, 0, 0, 0)}
