"""Every query with a reference statement returns exactly its rows.

The statements are written in DuckDB SQL, independently of the Spark plans,
and run over the same stored tables: the regular sf0.01 tables and the small
"odd" copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from vaultlens import catalog
from vaultlens.reference_sql import has_reference_sql, reference_sql

CHECKED = [name for name in catalog.QUERIES if has_reference_sql(name)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = catalog.QUERIES[name](spark, data_dir)
    assert_same_rows(df, reference_sql(name), data_dir)
