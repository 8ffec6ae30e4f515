"""Shared fixtures for comparing the operators against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tallyloom.sources.literals import create_literal_df
from tests.support import pandas_to_tuples


@pytest.fixture(scope="session")
def sales() -> pd.DataFrame:
    """Return shuffled sales where one shop and one amount each cover over a third of rows; both columns have nulls."""
    rng, n_rows = np.random.default_rng(7), 240
    amounts = np.where(
        rng.random(n_rows) < 0.4, 5.0, rng.normal(5, 20, n_rows).round(1)
    )
    return pd.DataFrame(
        {
            "id": rng.permutation(n_rows),
            "shop": rng.choice(
                ["hot"] * 6 + ["a", "B", "é", "", None, *"vwxyz"], n_rows
            ),
            "day": rng.integers(0, 4, n_rows),
            "amount": np.where(rng.random(n_rows) < 0.1, np.nan, amounts),
        }
    )


@pytest.fixture(scope="session")
def table(spark, sales):
    """Return the sales data as a Spark DataFrame with multiple partitions."""
    return create_literal_df(
        spark,
        pandas_to_tuples(sales),
        "id bigint, shop string, day bigint, amount double",
    ).repartition(3)
