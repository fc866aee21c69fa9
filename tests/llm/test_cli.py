"""Tests for running corpus jobs through the CLI."""

import pytest

from lodgelens import cli
from lodgelens.llm.tables import TABLES
from lodgelens.schemas import to_ddl
from tests.comparing import assert_rows_equal

# Synthetic test data.
INPUT_ROWS = {
    "pages": [
        (1, "https://www.example.org/a/", None),
        (2, "https://example.org/b", None),
    ],
    "blocklist": [("http://example.org/a",)],
    "conversations": [(1, 0, "user", "Tea?"), (1, 1, "assistant", "> Tea?\nYes.")],
    "documents": [(1, "text", None, None, None)],
}


@pytest.mark.parametrize(
    ("job", "shown", "expected"),
    [
        ("filter_urls", "concat(page_id, verdict)", ["1block", "2allow"]),
        ("thread_conversations", "transcript", ["user: Tea?\n\nassistant: Yes."]),
        ("document_fingerprints", "length(fingerprint)", [384]),
    ],
)
def test_job_writes_output(spark, tmp_path, monkeypatch, job, shown, expected):
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)
    for name, rows in INPUT_ROWS.items():
        spark.createDataFrame(rows, to_ddl(TABLES[name])).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    args = [job, str(tmp_path), "--output-dir", str(tmp_path)]
    cli.main(args, "lodgelens.llm", ["lodgelens.llm.jobs"])
    output_df = spark.read.parquet(f"{tmp_path}/{job}.parquet")
    assert_rows_equal(output_df.selectExpr(shown), [(value,) for value in expected])
