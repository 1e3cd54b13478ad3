"""End-to-end tests of every job against sample data, edge-case data and empty tables."""

import pytest

from equilake.session import materialize
from tests.expectations import JOBS, assert_job_result
from tests.odd_data import generate_edge_case_tables
from tests.support import LARGE_INPUT_CONF, connect_duckdb, write_data_folder

MODEL_JOBS = ["cluster_companies", "forecast_quarter_revenue", "predict_sector"]
CASES = [(data, name) for data in ("sf0.01", "odd", "empty") for name in JOBS]
CASES += [("sf0.1", name) for name in MODEL_JOBS]


@pytest.fixture(scope="module")
def outcomes(run_cases, sample_data, tmp_path_factory):
    synthetic_datasets = {
        "odd": write_data_folder(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }

    def run(spark, data, name):
        if data == "odd":
            for conf_key, value in LARGE_INPUT_CONF.items():
                spark.conf.set(conf_key, value)
        folder = synthetic_datasets.get(data, str(sample_data / data))
        result_df = materialize(JOBS[name](spark, folder))
        assert_job_result(name, result_df, connect_duckdb(folder))
        # fetch_requests returns rows for empty input because the reference lists must be fetched.
        assert result_df.isEmpty() == (data == "empty" and name != "fetch_requests")

    return run_cases(test_job, run)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_job(outcomes, data, name):
    outcomes[data, name].result()
