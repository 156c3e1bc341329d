"""Tests for reading CSV files from disk. All malformed lines are synthetic test data."""

import csv
import gzip
import itertools

import pytest
from pyspark.sql import functions as F
from namesake.functions.csv import clean_name, clean_names, split_fields
from namesake.jobs import ingest
from tests.support import rows, write_tables

CLEANED_COLUMN_NAMES = {
    " Company Name ": "Company_Name",
    "Rev ($)": "Rev_",
    "Straße Nr.": "Straße_Nr_",
    "a _b": "a__b",
    "\u00a02nd line\t": "2nd_line",
    " ": "_c5",
}


def test_column_name_cleaning_matches_in_python_and_spark(spark):
    expected = list(CLEANED_COLUMN_NAMES.values())
    assert [
        clean_name(name, i) for i, name in enumerate(CLEANED_COLUMN_NAMES)
    ] == expected
    cleaned = clean_names(F.lit(list(CLEANED_COLUMN_NAMES)))
    assert tuple(spark.range(1).select(cleaned, clean_names(cleaned)).first()) == (
        expected,
        expected,
    )


def test_splits_very_long_line_without_truncation(spark):
    value = 'say "hi", ' * 20_000
    line = '"' + value.replace('"', '""') + '"' + ",x" * 5000
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_fields(F.col("line"))).first()[0] == [value] + ["x"] * 5000


def test_reads_records_with_explicit_schema(spark, tmp_path):
    lines = [(1, 0, "Zip,Firm Name,Fax"), (1, 1, "02134,Acme,1"), (1, 2, "none,Bolt,2")]
    data_dir = write_tables(tmp_path, {"incoming_csv": lines})
    records = ingest.read_records(spark, data_dir, schema="firm_name string, zip int")
    assert rows(records) == rows([(1, 1, 2, "Acme | 2134"), (1, 2, 1, "Bolt")])
