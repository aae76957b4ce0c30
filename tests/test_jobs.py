"""Compare each job with its SQL spec on sample, dirty and empty tables."""

import pytest

from tallyhouse import specs
from tallyhouse.jobs import JOBS
from tallyhouse.session import run_concurrently
from tests.support.compare import assert_matches_sql

JOBS_WITH_SQL_SPEC = [name for name in JOBS if specs.exists(name)]
APPROXIMATE_JOBS = [
    name for name in JOBS if name not in JOBS_WITH_SQL_SPEC and "warehouse" not in name
]


def get_spec_comparable_result(spark, name, source_dir):
    """Run a job, dropping surrogate keys from the results of load jobs.

    Surrogate key values are not fixed by the spec and are tested separately.
    """
    result_df = JOBS[name](spark, source_dir)
    if name.startswith("load_"):
        return result_df.drop(
            *(column for column in result_df.columns if column.endswith("_id"))
        )
    return result_df


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_spec(spark, sample_dir, dirty_dir, empty_dir, name):
    def check_job(source_dir):
        row_count = assert_matches_sql(
            get_spec_comparable_result(spark, name, source_dir), name, source_dir
        )
        assert row_count > 0 or source_dir == empty_dir

    run_concurrently(spark, check_job, [sample_dir, dirty_dir, empty_dir])


@pytest.mark.parametrize("name", APPROXIMATE_JOBS)
def test_approximate_job_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
