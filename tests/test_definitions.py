"""Check that every job with a SQL definition produces the same output as that SQL."""

import pytest

from perkmart.definitions import find_definition_files, build_job_sql
from perkmart.jobs import all_jobs
from tests.support import assert_matches_sql, submit_parametrized_checks

JOBS = all_jobs()
DEFINITION_FILES = find_definition_files()
CORE_JOBS = [
    "voucher_sales_fact",
    "fact_quality_gate",
    "report_export",
    "staging_models",
    "csv_ingest",
]


@pytest.fixture(scope="module")
def outcomes(request, spark, messy, empty, test_data):
    data_dirs = {"messy": messy, "empty": empty, "sample": str(test_data / "sf0.01")}

    def check_job(job: str, dataset: str) -> None:
        result_df = JOBS[job](spark.newSession(), data_dirs[dataset])
        if job in DEFINITION_FILES:
            row_count = assert_matches_sql(
                result_df, build_job_sql(job), data_dirs[dataset]
            )
            assert (
                row_count or dataset == "empty"
            ), "two empty results agreeing proves nothing"
        else:
            assert result_df.count() == 0

    yield from submit_parametrized_checks(request, check_job)


@pytest.mark.parametrize(
    "job, tables",
    [(job, "messy") for job in DEFINITION_FILES]
    + [(job, "sample") for job in CORE_JOBS]
    + [
        (job, "empty")
        for job, job_func in JOBS.items()
        if not job_func.__module__.endswith("steps")
    ],
)
def test_job_matches_sql_definition(outcomes, job, tables):
    outcomes[job, tables].result()


def test_each_definition_is_in_the_same_package_as_its_job():
    for name, path in DEFINITION_FILES.items():
        assert JOBS[name].__module__.split(".")[1] == path.parent.parent.name
