"""Test reading CSV deliveries. The edge-case data is synthetic."""

import csv
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.awkward import TITLES
from tests.support import sort_rows, collect_sorted_tuples
from tidystay.plans import cleaning, export, load
from tidystay.profiles import REVIEWS
from tidystay.sources.csv_files import read_csv, read_records
from tidystay.sources.warehouse import Warehouse

COLUMNS = ["id", "name", "price"]


def read(spark, tmp_path, content: str):
    path = tmp_path / "table.csv"
    path.write_bytes(content.encode())
    return collect_sorted_tuples(read_csv(spark, str(path), COLUMNS))


@pytest.mark.parametrize("start", ["", "﻿"], ids=["plain", "marked"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
@pytest.mark.parametrize(
    "title",
    ["one line", "two\r\n\nlines", "bare\rreturn"],
    ids=["flat", "multiline", "return"],
)
def test_preserves_field_values(spark, tmp_path, start, line_end, title):
    records = {
        "1,a,": ("1", "a", ""),
        ',"",2': ("", "", "2"),
        ",,": ("", "", ""),
        '#3,"say ""hi"", twice", x ': ("#3", 'say "hi", twice', " x "),
        '4,"back\\",\\N': ("4", "back\\", "\\N"),
        '5,12" screen,null': ("5", '12" screen', "null"),
        "6,short": ("6", "short", ""),
        "id,name,price": ("id", "name", "price"),
        '"id,name",price': ("id,name", "price", ""),
        f'8,"{title}",1': ("8", title, "1"),
    }
    content = start + line_end.join(["id,name,price", *records, "", ""])
    assert read(spark, tmp_path, content) == sort_rows(records.values())


@pytest.mark.parametrize("record", ["1,a,2", '1,"a\nb",2'], ids=["flat", "multiline"])
def test_rejects_mismatched_header(spark, tmp_path, record):
    with pytest.raises(ValueError, match="header"):
        read(spark, tmp_path, f"id,price,name\n{record}\n")


def test_reads_multiline_records_across_input_splits(spark, tmp_path):
    rng = Random(3)
    values = [title or "" for title in TITLES if len(title or "") < 99] + [
        '"\n"',
        '\n",\n',
        '",""\n,"',
        "a\rb",
    ]
    records = [[str(i), *rng.choices(values, k=2)] for i in range(1500)]
    records[700][1] = "a line without quotes\n" * 400 + "id,name,price\n"
    with open(tmp_path / "table.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([COLUMNS, *records])

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    assert collect_sorted_tuples(
        read_csv(session, str(tmp_path / "table.csv"), COLUMNS)
    ) == sort_rows(records)


def test_trailing_newline_in_quoted_field_does_not_merge_subsequent_records(
    spark, tmp_path
):
    path = tmp_path / "table.csv"
    path.write_text(
        'id,name,price\n0,"ends here\n",1\n'
        + "".join(f"{i},plain,1\n" for i in range(200_000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    records_df = read_records(session, str(path), COLUMNS)
    assert collect_sorted_tuples(
        records_df.agg(F.count("*"), F.max(F.length("text")))
    ) == [(200_001, len('0,"ends here\n",1'))]


def test_rejects_unclosed_quote(spark, tmp_path):
    with pytest.raises(ValueError, match="never closed"):
        read(spark, tmp_path, 'id,name,price\n1,"open,2\n3,next,4\n')


@pytest.mark.parametrize("comment", ["fine", "two\nlines"], ids=["flat", "multiline"])
def test_load_quarantines_and_logs_records_with_too_many_fields(
    spark, tmp_path, out, caplog, comment
):
    malformed_record = "2,8,2025-01-01,5,Kim,Sunny, quiet"
    (tmp_path / "reviews").mkdir()
    content = f'{",".join(REVIEWS.columns)}\n1,7,2025-01-01,5,"Lee, Kim","{comment}"\n{malformed_record}\n'
    (tmp_path / "reviews" / "reviews.csv").write_text(content)
    assert collect_sorted_tuples(load.load_reviews(spark, str(tmp_path), out)) == [
        ("1", "7", "2025-01-01", "5", "Lee, Kim", comment)
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, out).table("reviews_delivery_quarantine").read()
    ) == [("too_many_fields", malformed_record)]
    assert "1 records" in caplog.text


def test_job_results_match_for_exported_csv_and_parquet(spark, awkward_data, out):
    export.export_deliveries(spark, awkward_data, out)
    for job in (cleaning.clean_listings, cleaning.clean_calendar, load.load_reviews):
        assert collect_sorted_tuples(job(spark, out)) == collect_sorted_tuples(
            job(spark, awkward_data)
        )


def test_export_fails_if_output_exists(spark, small_data, out):
    export.export_deliveries(spark, small_data, out, ["reviews"])
    with pytest.raises(Exception, match="already exists"):
        export.export_deliveries(spark, small_data, out, ["reviews"])
