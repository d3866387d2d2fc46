"""Every query with reference SQL agrees with it on the stored tables."""

import pytest

import oracle
from fiscalspark.plans import jobs


@pytest.mark.parametrize("name", oracle.sql_names())
def test_query_matches_reference_sql(spark, sf001, name):
    ok, message = oracle.compare(getattr(jobs, name)(spark, sf001), name, sf001)
    assert ok, message
