"""Check the files that report jobs write to their output directory."""

from lodgelens.plans.reports.jobs import market_report, report_from_files
from lodgelens.sources.tsv import read_tsv, rejected_path
from tests import awkward
from tests.comparing import assert_rows_equal

EXPORTS = {
    "assignments": "assign_neighbourhoods",
    "amenities": "neighbourhood_amenities",
    "price_map": "price_map_points",
}
ASSIGNMENTS_SCHEMA = {"id": "bigint", "neighbourhood": "string", "city": "string"}


def test_report_from_files_counts_duplicate_rows(spark, awkward_dir, tmp_path):
    for name, lines in awkward.delivery().items():
        (tmp_path / name).write_text("\n".join(lines))
    output_dir = str(tmp_path / "report")
    summary = report_from_files(
        spark, str(tmp_path), output_dir, boundaries_dir=awkward_dir
    )
    expected = [
        ("Seattle", 2, 1250.0, None, 7, 5000.0, 5, 4, 2, 2),
        ("Tacoma", 1, 10.0, 360.0, None, 20.0, 5, 2, 0, 1),
        ("", 1, None, None, None, None, None, None, 0, 0),
    ]
    assert_rows_equal(summary, expected)
    assignments = [(1, "Centre", "Seattle")] * 2 + [(1, "", "Tacoma"), (2, "", "")]
    assert_rows_equal(
        read_tsv(spark, f"{output_dir}/assignments", ASSIGNMENTS_SCHEMA), assignments
    )
    assert spark.read.parquet(rejected_path(output_dir, "reviews")).count() == 1
