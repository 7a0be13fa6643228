"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from peerval.plans import queries
from peerval.plans.oracles import oracle_queries
from tests.compare import assert_same_rows, duck_tables
from tests.conftest import data_dir

ORACLES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, name, folder):
    root = data_dir(folder)
    expected = duck_tables(root).sql(ORACLES[name]).df()
    assert_same_rows(getattr(queries, name)(spark, root), expected)
