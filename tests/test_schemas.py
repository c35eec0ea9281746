"""The declared schemas are the extracts' schemas, and the rules name real columns."""

import pytest

from retailflow.schemas import (
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    SCHEMAS,
    ruled_columns,
)
from retailflow.sources.tables import read_table


@pytest.mark.parametrize("table", sorted(SCHEMAS))
def test_declared_schema_matches_the_extract(spark, sf001, table):
    stored = read_table(spark, sf001, table).schema
    assert [(f.name, f.dataType) for f in stored] == \
        [(f.name, f.dataType) for f in SCHEMAS[table]]


def test_rules_name_declared_columns():
    for table, cols in REQUIRED_COLUMNS.items():
        assert set(cols) <= set(SCHEMAS[table].fieldNames())
    for table, limits in LENGTH_LIMITS.items():
        assert set(limits) <= set(SCHEMAS[table].fieldNames())
    for table, key in PRIMARY_KEYS.items():
        assert key in SCHEMAS[table].fieldNames()
    for child, col, parent, pcol in FOREIGN_KEYS:
        assert col in SCHEMAS[child].fieldNames() and pcol in SCHEMAS[parent].fieldNames()
    assert sum(len(ruled_columns(t)) for t in REQUIRED_COLUMNS) == 21
