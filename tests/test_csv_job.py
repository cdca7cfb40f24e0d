"""End-to-end tests for the CSV feeds, from object store files to the published profile."""

from dataclasses import replace

import pytest

from rimeway.cli import main
from rimeway.operators.validation import CONDITION_FEED, add_reject_reason
from rimeway.plans.ingest.load import load_conditions
from rimeway.plans.ingest.profile_job import ProfileJob, run_profile_job
from rimeway.plans.ingest.store import restore_feeds_to_store
from rimeway.plans.profile.strict import BrokenRulesError
from rimeway.schemas import ACCIDENTS, CSV_LINES
from rimeway.sources.csv_feeds import (
    export_objects,
    scan_accidents_csv,
    scan_conditions_csv,
)
from rimeway.sources.object_store import Credentials, ObjectStore
from rimeway.sources.tables import literal_table
from tests.comparison import assert_same_rows, run_sql

CONDITIONS_CSV = """\
StationName,StationLocation,DateTime,RecordId,RoadSurfaceTemperature,AirTemperature
North,"(47.6, -122.3)",2016-12-31 23:59:59,1,99.0,99.0
North,"(47.6, -122.3)",2017-01-01 00:00:00,2,30.0,28.0
North,"(47.6, -122.3)",2017-01-02 07:00:00,3,40.0,35.0
North,"(47.6, -122.3)",2017-01-02 07:59:59,4,42.0,37.0
South,"(47.5, -122.4)",2017-01-09 07:30:00,5,50.0,45.0
South,"(47.5, -122.4)",2017-01-03 17:15:00,6,55.5,50.25
South,"(47.5, -122.4)",2017-03-12 02:30:00,7,33.0,31.0
South,"(47.5, -122.4)",2017-12-31 23:59:59,8,20.0,18.0
South,"(47.5, -122.4)",2017-12-31 23:59:59.5,9,99.0,99.0
South,"(47.5, -122.4)",2018-01-01 00:00:00,10,99.0,99.0
"""

ACCIDENTS_CSV = """\
EventId,Date,Longitude,Latitude
E1,1/2/2017 7:05,-122.3,47.6
E2,1/9/2017 7:45,-122.3,47.6
E2,1/9/2017 7:45,-122.3,47.6
E3,1/4/2016 7:10,-122.4,47.5
E4,1/3/2017 9:00,,
E5,3/12/2017 2:30,-122.4,47.5
E6,12/31/2017 23:59,-122.4,47.5
"""

PROFILE_CSV = """\
day_of_week,day_name,hour_of_day,avg_road_temp,avg_air_temp,accident_count
1,MONDAY,7,44.0,39.0,4
2,TUESDAY,9,,,1
2,TUESDAY,17,55.5,50.25,
7,SUNDAY,0,30.0,28.0,
7,SUNDAY,2,33.0,31.0,1
7,SUNDAY,23,20.0,18.0,1
"""

# Synthetic test data: lines C to G are deliberately corrupted.
DIRTY_CSV = """\
these,header,names,are,all,ignored
A,x,2017-01-02 07:00:00,1,30.0,28.0
B,x,2017-01-02T07:10:00,2,30.0,28.0
C,x,2017-01-02 07:20:00,oops,30.0,28.0
D," x, y",2017-01-02 07:30:00,4,warm,28.0
E,x,01/02/2017 07:40:00 AM,5,30.0,28.0

F,x,2017-01-02 07:50:00,6,,28.0
G,x,2017-01-02 07:55:00,7,30.0
H,x,2017-01-02 07:56:00,8,30.0,28.0,extra
"""


@pytest.fixture
def bucket(tmp_path):
    bucket_dir = tmp_path / "a store" / "roads"
    bucket_dir.mkdir(parents=True)
    (bucket_dir / "conditions.csv").write_text(CONDITIONS_CSV)
    (bucket_dir / "accidents.csv").write_text(ACCIDENTS_CSV)
    return bucket_dir


@pytest.fixture
def job(bucket, tmp_path):
    store = ObjectStore(str(bucket.parent), bucket.name)
    return ProfileJob(store, "conditions.csv", "accidents.csv", str(tmp_path / "out"))


def test_cli_publishes_expected_profile_in_order(spark, job, tmp_path):
    args = ["profile", "--store", job.store.address, "--bucket", "roads", "--strict"]
    args += ["--conditions", "conditions.csv", "--accidents", "accidents.csv"]
    assert main([*args, "--output", job.output_dir, "--format", "csv"]) == 0

    (profile_file,) = (tmp_path / "out" / "profile").glob("*.csv")
    assert profile_file.read_text() == PROFILE_CSV
    series = spark.read.json(f"{job.output_dir}/chart_series").collect()
    assert [(row.panel, row.day_of_week) for row in series] == [
        (panel, day) for panel in (1, 2, 3) for day in (1, 2, 7)
    ]
    assert sum(len(row.points) for row in series) == 14


def test_unmatched_and_malformed_rows_are_quarantined_and_fail_strict_mode(
    spark, job, bucket
):
    (bucket / "accidents.csv").write_text(
        ACCIDENTS_CSV + "E7,1/4/2017 12:00,,\n" * 2 + "E8,soon\n"
    )
    profile_rows = run_profile_job(spark, job).collect()
    assert [row.accident_count for row in profile_rows] == [4, 1, None, None, 1, 1]
    assert_same_rows(
        spark.read.parquet(f"{job.output_dir}/quarantine"),
        [
            (
                "accidents",
                "accidents.csv",
                "E7,1/4/2017 12:00,,",
                "weekday_without_readings",
                2,
            ),
            ("accidents", "accidents.csv", "E8,soon", "bad_time", 1),
        ],
    )

    (bucket / "conditions.csv").write_text(CONDITIONS_CSV.replace("40.0", "70.0"))
    with pytest.raises(BrokenRulesError) as exc_info:
        run_profile_job(spark, replace(job, strict=True))
    assert exc_info.value.violations == {"weekday_without_readings": 2, "bad_time": 1}
    assert spark.read.parquet(f"{job.output_dir}/profile").collect() == profile_rows

    rerun_rows = run_profile_job(spark, job).collect()
    assert rerun_rows[0].avg_road_temp == 54.0 and rerun_rows[1:] == profile_rows[1:]


def test_validates_all_fields_despite_column_pruning(spark, bucket):
    (bucket / "dirty.csv").write_text(DIRTY_CSV)
    records_df = scan_conditions_csv(spark, str(bucket / "dirty.csv"))
    reasons_df = add_reject_reason(records_df, CONDITION_FEED).select(
        "station_name", "reject_reason"
    )
    assert dict(reasons_df.collect()) == {
        **dict.fromkeys("ABH"),
        **dict.fromkeys("CDE", "malformed_field"),
        **dict.fromkeys("FG", "null_measure"),
    }
    with pytest.raises(Exception, match="bad row in conditions: malformed_field"):
        add_reject_reason(records_df, CONDITION_FEED, strict=True).count()


def test_handles_crlf_line_endings_and_extra_fields(spark, bucket):
    commas = "," * 200_000
    lines = [
        "\ufeffheader" + commas,
        "E1,1/2/2017 7:05,1,2",
        "E2,,3,4" + ",x" * 200_000,
    ]
    lines += [f'"E""3","{commas}",5,"6"{commas}', f'"E4"x,",",{commas}']
    (bucket / "wide.csv").write_bytes("\r\n".join(lines).encode())
    records = scan_accidents_csv(spark, str(bucket / "wide.csv")).collect()
    assert [row.line_text for row in records] == lines[1:]
    assert [
        (row.event_id, row.date_text, row.latitude, row.malformed)
        for row in records[:3]
    ] == [
        ("E1", "1/2/2017 7:05", 2.0, False),
        ("E2", None, 4.0, False),
        ('E"3', commas, 6.0, False),
    ]


def test_long_and_unicode_object_keys_round_trip(spark, tmp_path):
    keys = ["路" * 300 + ".csv", "路" * 300 + ",other.csv", "x" * 10_000, "~~short"]
    line_texts = ["header", '"E,1",soon', " ", "", "\0#E2"]
    lines = [
        (key, line_no, text)
        for key in keys
        for line_no, text in enumerate(line_texts, 1)
    ]
    export_objects(
        literal_table(spark, lines, CSV_LINES), str(tmp_path / "objects"), ACCIDENTS
    )
    records_df = scan_accidents_csv(spark, str(tmp_path / "objects"))
    expected = [(key, text) for key in keys for text in (line_texts[1], line_texts[4])]
    assert_same_rows(records_df.select("object_key", "line_text"), expected)


def test_quarantine_preserves_raw_lines(spark, sample_dir, tmp_path):
    store = restore_feeds_to_store(spark, sample_dir, CONDITION_FEED)
    quarantine_df = load_conditions(
        spark, store, CONDITION_FEED.name, str(tmp_path)
    ).quarantine
    expected_sql = "SELECT object_key, line_text, reject_reason AS why FROM csv_conditions WHERE why > ''"
    assert_same_rows(quarantine_df, run_sql(expected_sql, sample_dir))


def test_load_is_idempotent(spark, job, bucket):
    (bucket / "feed" / "area 1").mkdir(parents=True)
    (bucket / "feed" / "area 1" / "a+b.csv").write_text(DIRTY_CSV)
    load_conditions(spark, job.store, "feed", job.output_dir)
    load_result = load_conditions(spark, job.store, "feed", job.output_dir)

    accepted_df = load_result.accepted.select("object_key", "station_name")
    assert_same_rows(accepted_df, [("feed/area 1/a+b.csv", name) for name in "ABH"])
    lines = [row.line_text for row in load_result.quarantine.collect()]
    assert len(lines) == 5 and 'D," x, y",2017-01-02 07:30:00,4,warm,28.0' in lines


def test_large_object_round_trips_through_ordered_part_files(spark, tmp_path):
    lines = [("a/b.csv", 1, "own,header")] + [
        ("a/b.csv", n, f"E{n}") for n in range(12, 1, -1)
    ]
    export_dir = tmp_path / "objects"
    export_objects(
        literal_table(spark, lines, CSV_LINES),
        str(export_dir),
        ACCIDENTS,
        lines_per_part=5,
    )

    parts = [part.read_text().split() for part in sorted(export_dir.glob("*/*.txt"))]
    assert parts[0] == ["own,header", "E2", "E3", "E4", "E5"]
    assert parts[2] == ["event_id,date_text,longitude,latitude", "E11", "E12"]
    records_df = scan_accidents_csv(spark, str(export_dir)).select(
        "object_key", "event_id"
    )
    assert_same_rows(records_df, [("a/b.csv", f"E{n}") for n in range(2, 13)])


def test_remote_store_maps_to_s3a_without_leaking_credentials(job):
    # The endpoint and credentials are dummy values.
    store = ObjectStore(
        "https://s3.example.com", "roads", Credentials("made-up-id", "made-up-key")
    )
    assert store.uri("2017/a.csv") == "s3a://roads/2017/a.csv"
    options = store.reader_options()
    assert options["fs.s3a.endpoint"] == "https://s3.example.com"
    assert options["fs.s3a.connection.ssl.enabled"] == "true"
    assert options["fs.s3a.secret.key"] == "made-up-key"
    assert "made-up" not in repr(replace(job, store=store))

    http_options = ObjectStore("http://s3.example.com", "roads").reader_options()
    assert (
        http_options["fs.s3a.connection.ssl.enabled"] == "false"
        and "fs.s3a.access.key" not in http_options
    )
    with pytest.raises(ValueError) as exc_info:
        ObjectStore("https://made-up-id:made-up-key@s3.example.com", "roads")
    assert "made-up" not in str(exc_info.value)
