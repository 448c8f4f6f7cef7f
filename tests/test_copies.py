"""Intermediate copies go with the end of the work that needs them; CSV files are split where they can be."""

from __future__ import annotations

import os

from hrlake.model import RAW_COLUMNS
from hrlake.operators.numbering import dense_number
from hrlake.plans.database import build_hr_database
from hrlake.session import checkpoint_dir, intermediate_copies
from hrlake.sources.csv_export import write_csv
from hrlake.sources.extract import files_with_broken_lines, read_extract_csv
from hrlake.sources.tables import read_extract

from conftest import assert_same_rows


def _copies(spark) -> set[str]:
    return set(os.listdir(checkpoint_dir(spark).removeprefix("file:")))


def test_a_finished_database_build_leaves_no_copies(spark, sf0001, tmp_path):
    before = _copies(spark)
    build_hr_database(spark, read_extract(spark, sf0001), str(tmp_path / "hr"), "2026-12-31", 42)
    assert _copies(spark) == before


def test_copies_stay_until_their_block_ends(spark):
    before = _copies(spark)
    with intermediate_copies(spark):
        numbered = dense_number(spark.range(9), ["id"], "n")
        with intermediate_copies(spark):
            pass
        assert numbered.count() == 9 and _copies(spark) > before
    assert _copies(spark) == before


def test_only_files_with_line_breaks_in_quotes_are_read_whole(spark, sf0001, tmp_path):
    extract = read_extract(spark, sf0001).limit(1000).checkpoint()
    write_csv(extract, str(tmp_path / "plain"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        plain = read_extract_csv(spark, str(tmp_path / "plain"))
        assert plain.rdd.getNumPartitions() > len(plain.inputFiles())
        assert_same_rows(plain.collect(), extract.collect())
        # Made-up texts: a department over two lines, in a folder with odd characters.
        folder = tmp_path / "new [x] 100% +"
        write_csv(extract, str(folder / "a b{1}"))
        broken = extract.limit(3).replace({d: 'Ops,\n"East"' for (d,) in extract.select("Department").distinct().collect() if d}, subset=["Department"])
        write_csv(broken, str(folder / "broken"), single_file=True)
        path = str(tmp_path / "new*" / "*")
        assert len(files_with_broken_lines(spark, path)) == 1
        both = read_extract_csv(spark, path)
        assert both.columns == list(RAW_COLUMNS)
        assert_same_rows(both.collect(), extract.union(broken).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
