"""Compare each job's output with its SQL definition on the sample, edge-case and empty datasets."""

from concurrent.futures import Future

import pytest

from tests.compare import assert_matches_sql
from tillstream.catalog import JOBS
from tillstream.definitions import load_sql_definitions

DEFINITIONS = load_sql_definitions()

SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "awkward_dir": "strained_spark",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def comparisons(request, workers) -> dict[tuple[str, str], Future]:
    def compare_with_sql(spark, data_dir, job_name):
        assert_matches_sql(
            JOBS[job_name](spark, data_dir), data_dir, DEFINITIONS[job_name]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    get_fixture = request.getfixturevalue
    return {
        (case["feeds"], case["name"]): workers.submit(
            compare_with_sql,
            get_fixture(SESSION_FIXTURE_BY_DATASET[case["feeds"]]),
            get_fixture(case["feeds"]),
            case["name"],
        )
        for case in selected_cases
    }


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("feeds", SESSION_FIXTURE_BY_DATASET)
def test_job_matches_sql_definition(comparisons, feeds, name):
    comparisons[feeds, name].result()


def test_every_definition_has_a_registered_job():
    assert DEFINITIONS.keys() <= JOBS.keys()
