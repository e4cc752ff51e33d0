"""Reports that follow the stream, the compacted landing folder and the replay of older years. All rows are made up."""

from contrail.schemas import FLIGHT_FIELDS, FLIGHT_SCHEMA, YEARLY_FIELDS
from contrail.sources.compaction import compact_landing, read_compacted
from contrail.sources.files import files_version
from contrail.streaming.audit import field_audit
from contrail.streaming.daily import daily_figures, read_daily_figures, refresh_daily_figures
from contrail.streaming.ingest import run_to_end
from contrail.streaming.replay import replay_history


def flight(**fields) -> tuple:
    return tuple(fields.get(f) for f in FLIGHT_FIELDS)


def rows(df):
    """Rows in a fixed order, as text, so that NaN equals NaN."""
    return sorted(repr(tuple(r)) for r in df.collect())


def test_field_audit_counts_lost_values(spark):
    values = [
        '[{"ORIGIN": "AAA", "DISTANCE": "5", "x": null}, {"ORIGIN": 7, "DISTANCE": NaN, "ORIGIN": "B\\" : \\"="}, 5]',
        '{"ORIGIN": null, "DISTANCE": -1.5e3, "x": {"y": "z"}}', "[{]", None, "[]", '{"DISTANCE": true, "origin": "a"}',
    ]
    found = field_audit(spark.createDataFrame([(v.encode() if v else None,) for v in values], "value binary"))
    got = {r["field"]: tuple(r)[1:] for r in found.collect()}
    assert len(got) == 34
    assert got["ORIGIN"] == (True, 3, 1, 1, 0)
    assert got["DISTANCE"] == (True, 4, 0, 1, 2)
    assert got["x"] == (False, 2, 2, 1, 0)
    assert got["origin"] == (False, 1, 3, 0, 0)
    assert got["AIRLINE"] == (True, 0, 4, 0, 0)


def test_daily_figures_equal_a_full_rebuild(spark, tmp_path):
    landed = [flight(FL_DATE=d, AIRLINE_CODE=a, ARR_DELAY=x) for d, a, x in
              [("2022-01-01", "A", 1.0), ("2022-01-02", "A", 20.0), ("2022-13-01", "B", 5.0), (None, None, float("nan"))]]
    new = [[landed[0], flight(FL_DATE="2022-01-01", AIRLINE_CODE="A", ARR_DELAY=30.0)],
           [flight(FL_DATE="nonsense", AIRLINE_CODE="B", ARR_DELAY=50.0)],
           [flight(FL_DATE="2022-01-01", AIRLINE_CODE="A", ARR_DELAY=30.0), flight(FL_DATE="2023-05-05")]]
    history = spark.createDataFrame(landed, FLIGHT_SCHEMA)
    source, folder, seen = str(tmp_path / "new"), str(tmp_path / "figures"), list(landed)
    for batch in new:
        spark.createDataFrame(batch, FLIGHT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(FLIGHT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        run_to_end(refresh_daily_figures(history, stream, folder))
        seen += batch
        assert rows(read_daily_figures(spark, folder)) == rows(daily_figures(spark.createDataFrame(seen, FLIGHT_SCHEMA)))
    untouched = spark.read.parquet(f"{folder}/days").where("FL_DATE = '2022-01-02'")
    assert [r["version"] for r in untouched.collect()] == [0]


def test_compaction_keeps_every_row_and_splits_large_months(spark, tmp_path):
    landed = [flight(FL_DATE=d, DISTANCE=x) for d, x in
              [("2022-01-01", 1.0)] * 25 + [("2022-02-30", float("nan"))] * 3 + [(None, None), ("2022-02-01", 2.0)]]
    source, folder = str(tmp_path / "landing"), str(tmp_path / "compacted")
    spark.createDataFrame(landed, FLIGHT_SCHEMA).repartition(7).write.parquet(source)
    report = {r["month"]: (r["rows"], r["files"]) for r in compact_landing(spark, source, folder, rows_per_file=10).collect()}
    assert {m: n for m, (n, _) in report.items()} == {"2022-01": 25, "2022-02": 1, None: 4}
    assert report["2022-02"][1] == report[None][1] == 1 <= report["2022-01"][1] <= 3
    assert rows(read_compacted(spark, folder).drop("month")) == rows(spark.read.parquet(source))

    files = set(read_compacted(spark, folder).inputFiles())
    compact_landing(spark, source, folder, rows_per_file=10)
    assert set(read_compacted(spark, folder).inputFiles()) == files
    before = files_version(spark, source)
    spark.createDataFrame(landed[:1], FLIGHT_SCHEMA).write.mode("append").parquet(source)
    assert files_version(spark, source) != before
    compact_landing(spark, source, folder)
    assert read_compacted(spark, folder).count() == 31


def test_replay_lands_each_line_once(spark, tmp_path):
    landed = spark.createDataFrame([
        flight(AIRLINE_CODE="A", AIRLINE="Zeta", DOT_CODE=float("nan"), ORIGIN="AAA", ORIGIN_CITY=" town, x ", DEST="BBB"),
        flight(AIRLINE_CODE="A", AIRLINE="Alpha", DOT_CODE=7.0, ORIGIN="AAA", ORIGIN_CITY="Village"),
    ], FLIGHT_SCHEMA)
    known = {"FL_DATE": "2018-01-01", "OP_CARRIER": "A", "OP_CARRIER_FL_NUM": "12", "ORIGIN": "AAA", "DEST": "BBB",
             "DISTANCE": "x1", "CARRIER_DELAY": "3.5"}
    other = {"OP_CARRIER": "a", "ORIGIN": "CCC", "DEST": "AAA", "DISTANCE": "100"}
    csv = tmp_path / "year.csv"
    csv.write_text("\n".join([",".join(YEARLY_FIELDS), *[",".join(r.get(f, "") for f in YEARLY_FIELDS) for r in (known, known, other)]]))
    flights, counts = replay_history(spark, str(csv), landed, str(tmp_path / "replay"))
    assert tuple(counts.first()) == (3, 3, 3)
    got = flights.select("AIRLINE_CODE", "AIRLINE", "DOT_CODE", "FL_NUMBER", "ORIGIN_CITY", "DEST_CITY", "DISTANCE", "DELAY_DUE_CARRIER")
    first, last = ("A", "Alpha", 7.0, 12.0, "TOWN, X", None, None, 3.5), ("a", None, None, None, None, "TOWN, X", 100.0, None)
    assert rows(got) == [repr(first), repr(first), repr(last)]
    assert flights.columns == list(FLIGHT_FIELDS)
