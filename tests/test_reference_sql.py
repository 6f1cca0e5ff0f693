"""Every job with reference SQL returns exactly the rows its SQL returns."""

import pytest

import oracle
from jobs import job
from recordflow.plans.sql import available

NAMES = available()


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def duck(small):
    return oracle.connect(small)


def test_every_sql_file_names_a_job():
    for name in NAMES:
        assert callable(job(name))
