"""Every report with reference SQL, compared with DuckDB over the smallest and the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from velolake import jobs
from velolake.plans.reference_sql import BY_QUERY

NAMES = sorted(BY_QUERY)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, source), source, BY_QUERY[name])
