"""End-to-end CLI tests for the corpus jobs."""

import pytest

from tallyhouse import cli, llm
from tallyhouse.llm.licenses import read_templates
from tallyhouse.sources.tables import load_table
from tests.llm.corpus import TEXT_SCHEMA
from tests.support import assert_rows

# A fictional license used only for testing.
CUSTOM_LICENSE_TEXT = "You may copy this recipe on any weekday if you also name the cook who wrote it down"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job with the given CLI options and reads its output."""

    def run_job(job: str, **options: object):
        output_path = f"{tmp_path}/{job}"
        cli_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([job, *cli_args, f"--output={output_path}"], subject=llm)
        return spark.read.parquet(output_path)

    return run_job


def test_pages_round_trip_through_archives(spark, run, tables, tmp_path):
    pages = (
        load_table(spark, tables, "pages")
        .selectExpr("page_id", "coalesce(html, '')")
        .collect()
    )
    assert run(
        "archived-pages", data_dir=tables, folder=tmp_path / "crawl"
    ).count() == len(pages)
    records_df = run("archive-records", archives=tmp_path / "crawl")
    assert_rows(records_df.selectExpr("page_id", "string(payload)"), pages)


def test_detects_custom_and_builtin_licenses(run, frame, write_tables, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(CUSTOM_LICENSE_TEXT)
    edited_license = CUSTOM_LICENSE_TEXT.replace("weekday", "holiday")
    texts = [edited_license, "All rights reserved", CUSTOM_LICENSE_TEXT[:40], None]
    input_dir = write_tables(documents=frame(enumerate(texts), TEXT_SCHEMA))
    matches_df = run(
        "license-matches",
        documents=f"{input_dir}/documents.parquet",
        templates=tmp_path,
    )
    assert_rows(
        matches_df.select("doc_id", "license", "coverage"),
        [(0, "House-1.0", 17 / 18), (1, "LicenseRef-All-Rights-Reserved", 1.0)],
    )


def test_rejects_directory_without_templates(spark, tmp_path):
    with pytest.raises(ValueError, match="txt files"):
        read_templates(spark, str(tmp_path))


def test_search_job_reads_index_built_by_index_job(run, tables, tmp_path):
    embeddings_path = f"{tables}/embeddings.parquet"
    index_path = tmp_path / "index"
    index_stats = run(
        "index-embeddings", embeddings=embeddings_path, index=index_path, k=3
    ).first()
    assert index_stats.recall >= 0.97
    assert (
        run("search-index", index=index_path, queries=embeddings_path).count()
        == 3 * index_stats.n_rows
    )
