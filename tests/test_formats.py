"""Tests for reading and writing text files. The malformed lines are synthetic."""

from dataclasses import replace

from tastemap.sources import formats, sinks, tables
from tastemap.sources.lines import read_lines
from tests.support import assert_rows_equal, read_csv_parts, write_lines


def parse(spark, file_format, lines):
    parsed = file_format.parse(
        tables.from_rows(spark, list(enumerate(lines)), tables.LINES_SCHEMA)
    )
    return parsed.orderBy("line_no").collect()


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no} é" for line_no in range(1, 601)
    ]
    write_lines(tmp_path / "b.csv", lines[40:])
    write_lines(tmp_path / "a.csv", lines[:40])
    assert_rows_equal(read_lines(spark, str(tmp_path)), list(enumerate(lines, start=1)))


def test_rating_rejection_reasons(spark):
    cases = [
        ("who,where,stars", "header"),
        ("u,b, -4.5 ,more", "accepted"),
        ("who,where,stars", "header"),
        ("  ", "blank"),
        ("u;b;4", "too_few_fields"),
        (",b,4", "bad_user_id"),
        ("u,,4", "bad_business_id"),
        ("u,b,4.", "bad_stars"),
        ("u,b,4 ", "bad_stars"),
    ]
    rows = parse(spark, formats.RATINGS, [line for line, _ in cases])
    assert [row.reason or row.outcome for row in rows] == [
        expected for _, expected in cases
    ]
    assert rows[1].stars == -4.5 and rows[4].raw_line == "u;b;4"


def test_headerless_file_keeps_first_line(spark):
    rows = parse(spark, replace(formats.REQUESTS, header=False), ["u,b", "u,b"])
    assert [row.outcome for row in rows] == ["accepted", "accepted"]


def test_line_must_be_exactly_one_json_object(spark):
    valid = '{"user_id": "u"}'
    malformed = [
        f"{valid}]",
        f"{valid}{valid}",
        f"{valid},{valid}] x",
        "{'user_id': 'u'}",
        '{"user_id": "u",}',
    ]
    malformed += [
        f'{valid},{{"_end_of_line":{fake_sentinel}}}] junk'
        for fake_sentinel in ("1", "true", '""')
    ]
    rows = parse(
        spark,
        formats.USER_PROFILES,
        [*malformed, '{"USER_ID": "u"}', '{"user_id": 1, "user_id": "u"}'],
    )
    assert [row.reason for row in rows] == ["not_a_json_object"] * len(malformed) + [
        "bad_user_id",
        None,
    ]


def test_json_key_can_be_renamed(spark):
    file_format = replace(formats.USER_PROFILES, renamed={"member_since": "joined"})
    (row,) = parse(
        spark,
        file_format,
        ['{"user_id": "u", "joined": "2012-03-04", "member_since": "other"}'],
    )
    assert row.member_since == "2012-03-04"


def test_predictions_preserve_order_and_ids_across_part_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    users = [
        " padded ",
        '"quoted"',
        "a,b",
        "two\nlines",
        "é",
        "",
        None,
        *[f"u{n}" for n in range(60, 0, -1)],
    ]
    rows = [(line_no, user, "b", line_no / 7e5) for line_no, user in enumerate(users)]
    schema = "line_no bigint, user_id string, business_id string, prediction double"
    output_dir = tmp_path / "csv"
    sinks.write_predictions(
        tables.from_rows(spark, rows[::-1], schema), str(output_dir)
    )

    headers, written_rows = read_csv_parts(output_dir)
    assert len(list(output_dir.glob("part-*"))) > 1
    assert headers == {"user_id, business_id, prediction"}
    assert [row[0] for row in written_rows] == [user or "" for user in users]
    assert_rows_equal(
        sinks.read_predictions(spark, str(output_dir)), [row[1:] for row in rows]
    )
