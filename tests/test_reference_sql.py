"""Every standard query against its reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from ledgerflow.plans import standard, standard_sql
from tests.oracle import compare_with_sql

CASES = sorted(standard_sql.all_sql())


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(standard, name)(spark, sf001)
    compare_with_sql(df, standard_sql.all_sql()[name], sf001)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql_on_odd_tables(spark, name):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    df = getattr(standard, name)(spark, odd)
    compare_with_sql(df, standard_sql.all_sql()[name], odd)
