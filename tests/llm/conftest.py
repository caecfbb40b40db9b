import pytest


@pytest.fixture()
def rows(spark):
    """Make a DataFrame from rows and a schema text."""
    return lambda data, schema: spark.createDataFrame(data, schema)
