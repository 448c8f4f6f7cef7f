"""Streams fed in several files and resumed from their checkpoint converge to
the batch reports over the whole table, with copies counted once."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from hrlake.operators import reports as rep
from hrlake.sources import csv_export
from hrlake.sources.tables import HR
from hrlake.streaming import kpis
from hrlake.streaming.changelog import ChangeLog

from conftest import assert_same_rows, duck


def _land(src: str, folder, parts: range, n_parts: int) -> None:
    """Write slices ``parts`` of table ``src`` (in row order) as files in ``folder``."""
    t = pq.read_table(src)
    size = -(-t.num_rows // n_parts)
    os.makedirs(folder, exist_ok=True)
    for i in parts:
        pq.write_table(t.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def _land_copy_of_first(src: str, folder) -> None:
    """A file repeating the first rows again, as a re-sent delivery would."""
    t = pq.read_table(src)
    pq.write_table(t.slice(0, 50), os.path.join(folder, "resent.parquet"))


def test_monthly_and_latest_streams_resume(spark, odd, tmp_path):
    src = os.path.join(odd, "performance_reviews.parquet")
    landing = tmp_path / "landing"
    _land(src, landing, range(0, 3), 6)
    out_m, ck_m = str(tmp_path / "monthly"), str(tmp_path / "monthly_ck")
    out_l, ck_l = str(tmp_path / "latest"), str(tmp_path / "latest_ck")
    kpis.stream_monthly_performance(spark, str(landing), out_m, ck_m, files_per_trigger=1)
    kpis.stream_latest_review(spark, str(landing), out_l, ck_l, files_per_trigger=1)
    _land(src, landing, range(3, 6), 6)
    _land_copy_of_first(src, landing)
    monthly = kpis.stream_monthly_performance(spark, str(landing), out_m, ck_m, files_per_trigger=2)
    latest = kpis.stream_latest_review(spark, str(landing), out_l, ck_l, files_per_trigger=2)
    assert len(os.listdir(out_m)) > 2
    hr = HR.at(spark, odd)
    assert_same_rows(monthly.collect(), rep.monthly_performance(hr).collect())
    assert_same_rows(latest.collect(), duck(odd).execute(kpis.STREAM_LATEST_REVIEW_SQL).fetchall())


def test_department_stream_matches_batch(spark, odd, tmp_path):
    src = os.path.join(odd, "survey_responses.parquet")
    landing = tmp_path / "landing"
    _land(src, landing, range(0, 4), 4)
    _land_copy_of_first(src, landing)
    hr = HR.at(spark, odd)
    got = kpis.stream_department_sentiment(
        spark, str(landing), hr.employees, hr.departments, str(tmp_path / "out"), str(tmp_path / "ck"), 2
    )
    assert_same_rows(got.collect(), rep.department_sentiment(hr).collect())


def test_stream_resumes_after_a_stop_before_commit_and_during_a_write(spark, odd, tmp_path):
    src, landing = os.path.join(odd, "performance_reviews.parquet"), tmp_path / "landing"
    _land(src, landing, range(0, 4), 4)
    out = tmp_path / "monthly"
    want = kpis.stream_monthly_performance(spark, str(landing), str(out), files_per_trigger=2).collect()
    last = max((out / "_checkpoint" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
    for half_written in (False, True):
        last.unlink()  # as if the query had stopped before the commit
        last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
        if half_written:
            (out / f"batch={last.name}" / "_SUCCESS").unlink()
        got = kpis.stream_monthly_performance(spark, str(landing), str(out), files_per_trigger=2)
        assert_same_rows(got.collect(), want)
    other = kpis.stream_monthly_performance(spark, str(landing), str(tmp_path / "other"))
    assert_same_rows(other.collect(), want)


def test_a_folded_log_reads_only_later_batches(spark, tmp_path):
    log, want = ChangeLog(str(tmp_path), ["k"], fold_after=3), {}
    for batch in range(11):
        rows = {batch % 4: batch, 9: -batch} if batch % 2 else {batch: batch}
        want |= rows
        log.write_batch(spark.createDataFrame(list(rows.items()), "k long, v long"), batch)
        log.fold(spark)
        assert {r.k: r.v for r in log.read(spark).collect()} == want
    assert sorted(os.listdir(tmp_path / "_folded")) == ["upto=2", "upto=5", "upto=8"]
    assert {f.split("batch=")[1].split("/")[0] for f in log.read(spark).inputFiles() if "batch=" in f} == {"9", "10"}


def test_reports_keep_texts_as_they_are(spark, tmp_path):
    rows = [("Finance ", 1), (" a \"b\", c", 2), ("two\nlines", 3), (None, 4), ("", 5)]
    df = spark.createDataFrame(rows, "t string, n int")
    assert csv_export.write_csv(df, str(tmp_path / "t.csv")) == 5
    back = csv_export.read_csv(spark, str(tmp_path / "t.csv"), df.schema)
    assert_same_rows(back.collect(), rows)
    assert back.count() == 5
    assert csv_export.write_csv(df.where("n > 5"), str(tmp_path / "none.csv")) == 0
