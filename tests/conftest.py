"""Shared pytest fixtures."""

from __future__ import annotations

import pytest

from tallyloom.plans import Query, get_equivalent_sql
from tallyloom.session import build_session
from tallyloom.sources.datasets import SCHEMAS
from tallyloom.workspace import map_concurrently
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    STRESS_SETTINGS,
    assert_matches_sql,
    has_edge_case_tables,
    settings,
    get_tables_dir,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session("tallyloom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return get_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["sf0.01", "odd", "sf0.001", "sf0.1"])
def any_tables(request):
    if request.param == "odd" and not has_edge_case_tables():
        pytest.skip("there is no copy of the tables with odd rows")
    return get_tables_dir(request.param)


@pytest.fixture(params=["small", "large"])
def either_scale(request, spark):
    """Run a test with both small-table and large-table query plans."""
    with settings(spark, STRESS_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def compare_with_sql(spark, data_dir, awkward_dir, tmp_path_factory):
    """Compare a query with its equivalent SQL on typical, edge-case and empty tables.

    If the ``odd`` dataset is available, it is also checked, using large-table query plans.
    """
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )
    sessions = {path: spark.newSession() for path in (data_dir, awkward_dir, empty_dir)}
    if has_edge_case_tables():
        stress_session = sessions[get_tables_dir("odd")] = spark.newSession()
        for key, value in STRESS_SETTINGS.items():
            stress_session.conf.set(key, value)

    def compare(query: Query) -> None:
        sql = get_equivalent_sql(query)
        map_concurrently(
            spark,
            lambda path: assert_matches_sql(query(sessions[path], path), sql, path),
            sessions,
        )

    return compare
