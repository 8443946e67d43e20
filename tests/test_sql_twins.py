"""Every report with a SQL twin gives the same rows as the twin, on regular and on odd data."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, run_twin
from fleetkpi import jobs
from fleetkpi.oracle import sql_twins

TWINS = sql_twins()
# Reports whose twin fixes the row order as well as the rows.
ORDERED = {"preorder_share"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TWINS))
def test_report_matches_twin(spark, data_dir, folder, name):
    root = data_dir / folder
    df = getattr(jobs, name)(spark, str(root))
    assert_same_rows([tuple(r) for r in df.collect()], run_twin(root, TWINS[name]), ordered=name in ORDERED)
