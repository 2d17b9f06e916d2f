"""Streams, snapshot backfills and file readers/writers, on small made-up inputs."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from qualiscope.operators import snapshots
from qualiscope.plans.site_jobs import export_offenders
from qualiscope.sources import files
from qualiscope.sources.tables import SCHEMAS


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def counters(spark, rows):
    """Counter rows from (day, node, cell, dl_kbytes, dl_bearer_kbits, dl_bearer_secs, dl_nsa_kbits)."""
    out = []
    for day, node, cell, kbytes, kbits, secs, nsa in rows:
        r = {c.name: None for c in SCHEMAS["cell_counters"]}
        r.update(ts=dt.datetime.combine(day, dt.time()), node=node, cell=cell, dl_kbytes=kbytes,
                 dl_bearer_kbits=kbits, dl_bearer_secs=secs, dl_nsa_kbits=nsa, dl_nsa_secs=secs)
        out.append(tuple(r[c.name] for c in SCHEMAS["cell_counters"]))
    return spark.createDataFrame(out, SCHEMAS["cell_counters"])


def test_snapshot_backfill_resumes_and_reruns(spark, sf001):
    source = spark.read.schema(SCHEMAS["contribution"]).parquet(os.path.join(sf001, "contribution.parquet"))
    path = os.path.join(scratch(), "snapshots")
    written = snapshots.backfill_snapshots(source, path, chunk_days=40)
    assert written, "the history has days"
    assert snapshots.backfill_snapshots(source, path) == []  # resumed with nothing missing
    before = snapshots.read_snapshots(spark, path).filter(F.col("as_of") == written[5]).count()
    assert snapshots.backfill_snapshots(source, path, rerun=[written[5]]) == [written[5]]
    after = snapshots.read_snapshots(spark, path)
    assert after.filter(F.col("as_of") == written[5]).count() == before
    assert after.groupBy("as_of", "site_id").count().filter("count > 1").count() == 0


def test_district_files_reader(spark):
    folder = scratch()
    # Made-up district files: a one-field line, an empty district, a quoted note, a quote
    # after a blank (plain text, so its comma splits the field) and a repeated site.
    with open(os.path.join(folder, "North Bay.csv"), "w", encoding="utf-8") as fh:
        fh.write('00000001,Harbor\r\n00000002\r\n00000003,\r\n\r\n00000001,"Old Town, east"\r\n'
                 '00000005, "Quoted, late"\n')
    with open(os.path.join(folder, "A+B.csv"), "w", encoding="utf-8") as fh:
        fh.write(" 00000009 ,Uptown")
    rows = {(r.submarket, r.line, r.site_id, r.district) for r in files.read_district_files(spark, folder).collect()}
    assert rows == {
        ("North Bay", 1, "00000001", "Harbor"),
        ("North Bay", 2, "00000002", None),
        ("North Bay", 3, "00000003", ""),
        ("North Bay", 5, "00000001", "Old Town, east"),
        ("North Bay", 6, "00000005", ' "Quoted'),
        ("A+B", 1, " 00000009 ", "Uptown"),
    }
    assert files.read_district_files(spark, os.path.join(folder, "missing")).count() == 0


def test_missing_inputs_read_empty(spark):
    folder = scratch()
    assert files.read_cluster_map(spark, os.path.join(folder, "none.csv")).count() == 0
    assert files.read_scorecard_records(spark, os.path.join(folder, "none.json")).count() == 0


def test_scorecard_records_reader(spark):
    folder = scratch()
    with open(os.path.join(folder, "records.json"), "w") as fh:
        fh.write('[\n {"periodend": "2025-01-02T00:00:00", "edmarket": "M1", "metricname": "VOICE_CDR_RET_25",\n'
                 '  "metricnum": 1, "metricden": 2, "metric_value": 0.5, "impact": 1.5},\n'
                 ' {"periodend": "2025-01-03", "edmarket": "M2", "metricname": "X"}\n]\n')
    rows = sorted(files.read_scorecard_records(spark, folder).collect(), key=lambda r: r.day)
    assert rows[0].day == dt.date(2025, 1, 2) and rows[0].value == 0.5
    assert rows[1].market == "M2" and rows[1].value is None


def test_offender_csv_quotes_and_zeros(spark):
    df = spark.createDataFrame(
        [(1, "00000001", "All", 'Old "Town", east', -0.5, 0.0, -0.00004, 0.0, 1, None, "S1", 88.0, 90.0,
          dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 23, 59, 59), 0)],
        "rank int, site_id string, metric string, district string, avg_failures double, total_failures double, "
        "avg_contribution double, total_contribution double, record_count bigint, cluster string, submarket string, "
        "avg_actual double, avg_target double, earliest_period timestamp_ntz, latest_period timestamp_ntz, focus_level int",
    )
    path = export_offenders(df, os.path.join(scratch(), "export"), districts=["North", "South"])
    part = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(part) == 1
    lines = open(os.path.join(path, part[0]), encoding="utf-8").read().splitlines()
    assert lines[0].startswith("rank,site_id,district,metric,contribution")
    assert lines[1] == (
        # -0.00004 rounds half up to 0, written without a sign.
        '1,00000001,"Old ""Town"", east",All,0.0000,0.0000,0,1,,S1,0,National,'
        "2025-01-01T00:00:00,2025-01-01T23:59:59,Contribution (Worst First),North;South"
    )


def test_json_records_round_trip(spark, sf001):
    from qualiscope.operators import offenders
    from qualiscope.sources.sinks import write_json_records

    source = spark.read.schema(SCHEMAS["contribution"]).parquet(os.path.join(sf001, "contribution.parquet"))
    ranked = offenders.site_offenders(source)
    path = write_json_records(ranked, os.path.join(scratch(), "records"))
    lines = spark.read.text(path)
    assert lines.count() == ranked.count()
    assert lines.filter(F.col("value").contains('"district":null')).count() == ranked.count()
    back = spark.read.schema(ranked.schema).json(path)
    assert back.exceptAll(ranked).count() == 0 and ranked.exceptAll(back).count() == 0


def test_json_records_keep_fractions_and_nulls(spark):
    # Made-up rows: a timestamp with microseconds, one on the second, and a null.
    df = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1, 23, 59, 59, 123456), None), (2, dt.datetime(2025, 1, 2), 1.5)],
        "rank int, ts timestamp_ntz, x double",
    )
    path = write_json_records_to(df)
    text = sorted(r.value for r in spark.read.text(path).collect())
    assert text == ['{"rank":1,"ts":"2025-01-01T23:59:59.123456","x":null}', '{"rank":2,"ts":"2025-01-02T00:00:00.000000","x":1.5}']


def write_json_records_to(df):
    from qualiscope.sources.sinks import write_json_records

    return write_json_records(df, os.path.join(scratch(), "records"))
