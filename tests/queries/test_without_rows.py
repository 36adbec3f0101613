"""Every query must handle empty datasets, since a new deployment has no data yet."""

import pytest

from tickwright.plans.catalog import all_queries


@pytest.mark.parametrize("market", ["empty"], indirect=True)
@pytest.mark.parametrize("query", all_queries().values())
def test_empty_input_returns_empty_result(result):
    assert result.num_rows == 0
    assert result.num_columns > 0
