"""Tests for the CLI, including single requests passed as options."""

import datetime

import pytest

from lodgelens import cli
from lodgelens.catalog import jobs
from lodgelens.sources.tables import table_path
from lodgelens.sources.tsv import rejected_path
from tests.comparing import (
    DEFINITIONS,
    assert_matches_sql,
    assert_rows_equal,
    run_query,
)


@pytest.fixture
def run(spark, small_dir, tmp_path, monkeypatch):
    """Return a function that runs a job through the CLI and reads one of its output tables."""
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)

    def run_job(job, *options, table):
        cli.main([job, small_dir, "--output-dir", str(tmp_path), *options])
        return spark.read.parquet(table_path(str(tmp_path), table))

    return run_job


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for name in jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    day = datetime.date(2017, 1, 2)
    assert parse(["available_listings", ".", "--date", "2017-01-02"]).date == day
    assert parse(["tfidf_document", ".", "--ids", "1", "2"]).ids == [1, 2]
    assert parse(["assign_neighbourhoods", ".", "--rings", "all"]).rings == "all"


def test_job_result_is_written_and_printed(run, small_dir, capsys):
    output_df = run("listings_per_city", table="listings_per_city")
    assert_matches_sql(output_df, small_dir, DEFINITIONS["listings_per_city"])
    assert "n_listings" in capsys.readouterr().out


def test_single_alternatives_request(run, small_dir):
    expected = run_query(small_dir, DEFINITIONS["alternative_listings"])
    request_id = max(expected, key=lambda row: row[1::-1])[0]
    (request,) = run_query(
        small_dir, f"FROM stay_requests WHERE request_id = {request_id}"
    )
    option_names = ("listing-id", "date", "price-pct", "radius-km", "n")
    options = [f"--{name}={value}" for name, value in zip(option_names, request[1:])]
    output_df = run("alternative_listings", *options, table="alternatives")
    assert_rows_equal(
        output_df.drop("request_id"),
        [row[1:] for row in expected if row[0] == request_id],
    )


@pytest.mark.parametrize(
    ("flag", "column"), [("-l", "listing_id"), ("-n", "neighbourhood")]
)
def test_single_keywords_request(run, small_dir, flag, column):
    expected = run_query(
        small_dir,
        f"""SELECT {column}, rank, term, tf_idf
            FROM ({DEFINITIONS["requested_keywords"]}) JOIN keyword_requests USING (request_id)
            WHERE flag = '{flag}' QUALIFY request_id = min(request_id) OVER ()""",
    )
    options = f"--flag={flag}", f"--target={expected[0][0]}"
    output_df = run("requested_keywords", *options, table="keywords")
    assert_rows_equal(output_df.drop("request_id"), [row[1:] for row in expected])


def test_invalid_flag_is_rejected(spark, run, tmp_path):
    assert run(
        "requested_keywords", "--flag=-x", "--target=1", table="keywords"
    ).isEmpty()
    rejected_df = spark.read.parquet(rejected_path(str(tmp_path), "keyword_requests"))
    assert_rows_equal(rejected_df.select("flag", "reason"), [("-x", "wrong_flag")])
