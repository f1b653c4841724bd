"""The exported report files hold every row as it was, in files of bounded size."""

import datetime as dt
from collections import Counter

from tripmart.plans.report_files import manifest, months_of, read_report_files, write_report_files

#: Made-up zone names that plain CSV files easily spoil.
NAMES = [None, "", " outer spaces ", "a,b", 'say "so"', '"', "two\nlines", "cr\r\nlf", "lone\rreturn", "Água", "\\", 'back\\"slash', "\t", "NULL", "#", "'"]


def test_files_give_back_every_row(spark, tmp_path):
    amounts = [0.1 + 0.2, float("nan"), None, -1.005, 1e-17, 12345678.91]
    rows = [(f"t{i % 90}", dt.datetime(2019, 1 + i % 90 % 3, 5, 23, 59, 59), NAMES[i % 90 % len(NAMES)], amounts[i % 90 % len(amounts)]) for i in range(100)]
    report = spark.createDataFrame(rows, "trip_id string, pickup_at timestamp, pickup_zone string, total_amount double")
    path = str(tmp_path / "files")
    for _ in range(2):  # the second run takes the place of the first
        write_report_files(report, path, most_rows=7, mode="overwrite")
    back = read_report_files(spark, path, report.schema).cache()
    assert Counter(map(repr, back.select(report.columns).collect())) == Counter(map(repr, report.collect()))
    files = manifest(back).collect()
    on_disk = {f"file:{f}": f.stat().st_size for f in (tmp_path / "files").rglob("*.csv")}
    assert {f.path.replace("file:///", "file:/"): f.size_bytes for f in files} == on_disk
    assert max(f.rows for f in files) <= 7
    months = {r.month: r for r in months_of(manifest(back)).collect()}
    for month in (1, 2, 3):
        own = [r for r in rows if r[1].month == month]
        revenue = sum(round(r[3] * 100) for r in own if r[3] is not None and r[3] == r[3])
        assert (months[dt.date(2019, month, 1)].rows, round(months[dt.date(2019, month, 1)].revenue * 100)) == (len(own), revenue)
    write_report_files(report.limit(0), str(tmp_path / "none"))
    assert read_report_files(spark, str(tmp_path / "none"), report.schema).count() == 0
