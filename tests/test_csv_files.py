"""CSV files on disk load into staging as written, and the command line reports on them."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.errors import AnalysisException

from compare import rows
from policy_mart import jobs
from policy_mart.schema import FIGURE_COLUMNS, YEAR
from policy_mart.sinks.exports import write_extract
from policy_mart.sources.tables import read_figures

#: Made up for the test: odd vendor names, and amounts in two column orders.
LONG = 'x"y,' * 30_000
FIRST = (
    "\ufeffAGENCY_ID,PROD_ABBR,STAT_PROFILE_DATE_YEAR,WRTN_PREM_AMT,VENDOR\r\n"
    '7,007,2015,10.005,"two\r\nlines"\r\n'
    '7,AUTO,2015,20," spaced, ""quoted"" "\r\n'
    "7,AUTO,2015\r\n"
    "7,AUTO,soon,1,A\r\n"
)
SECOND = f'VENDOR,WRTN_PREM_AMT,EXTRA,STAT_PROFILE_DATE_YEAR,PROD_ABBR,AGENCY_ID\n"{LONG.replace(chr(34), chr(34) * 2)}",5,z,2014,NA,7\n'


@pytest.fixture
def folder(tmp_path):
    made = tmp_path / "new files"
    made.mkdir()
    (made / "a.csv").write_bytes(FIRST.encode())
    (made / "b.csv").write_bytes(SECOND.encode())
    return made


def test_fields_arrive_as_written(spark, folder, tmp_path):
    paths = jobs.load_csv(spark, str(folder), str(tmp_path / "warehouse"))
    stored = jobs.stored_staging(spark, str(tmp_path / "warehouse"))
    found = {(r.PROD_ABBR, r[YEAR], str(r.WRTN_PREM_AMT), r.VENDOR) for r in stored.collect()}
    assert found == {
        ("007", 2015, "10.01", "two\r\nlines"),
        ("AUTO", 2015, "20.00", ' spaced, "quoted" '),
        (None, 2014, "5.00", LONG),
    }
    assert sorted(r.reason for r in spark.read.parquet(paths["quarantine"]).collect()) == ["bad_value", "field_count"]


def test_only_rejected_records_keep_their_text(spark, folder, tmp_path, monkeypatch):
    written = {}
    write = jobs.exports.write_table
    monkeypatch.setattr(jobs.exports, "write_table", lambda df, path, **how: written.setdefault(path.rpartition("/")[2], write(df, path, **how)))
    paths = jobs.load_csv(spark, str(folder), str(tmp_path / "warehouse"))
    records = spark.read.parquet(written["records"]).collect()
    assert sorted((r.reason, r.line) for r in records if r.line is not None) == [("bad_value", "7,AUTO,soon,1,A"), ("field_count", "7,AUTO,2015")]
    assert len(records) == 5
    assert sorted(r.line for r in spark.read.parquet(paths["quarantine"]).collect()) == ["7,AUTO,2015", "7,AUTO,soon,1,A"]


def test_missing_files_leave_the_warehouse(spark, folder, tmp_path):
    root = str(tmp_path / "warehouse")
    jobs.load_csv(spark, str(folder / "a.csv"), root)
    (tmp_path / "empty").mkdir()
    for path, error in (("empty", FileNotFoundError), ("absent", AnalysisException)):
        with pytest.raises(error):
            jobs.load_csv(spark, str(tmp_path / path), root)
    assert jobs.stored_staging(spark, root).count() == 2


def test_table_survives_the_files(spark, odd, tmp_path):
    figures = read_figures(spark, odd).select(*FIGURE_COLUMNS)
    path = write_extract(figures, str(tmp_path / "figures"), "csv")
    jobs.load_csv(spark, path, str(tmp_path / "warehouse"))
    assert rows(jobs.stored_staging(spark, str(tmp_path / "warehouse"))) == rows(figures)
