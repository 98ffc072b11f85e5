import os
import re

import pytest

from shelfmark.llm import workspace


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def assert_no_python(monkeypatch):
    """Assert that the plans of a result and its intermediate tables contain no Python operators or cross joins."""
    written_dfs = []
    original_write = workspace.write_table
    monkeypatch.setattr(
        workspace,
        "write_table",
        lambda df, path: written_dfs.append(df) or original_write(df, path),
    )

    def check_plans(result_df):
        for df in [*written_dfs, result_df]:
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)

    return check_plans
