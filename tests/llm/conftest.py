import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a small table: table('doc_id long, text string', [...rows])."""
    return lambda schema, rows: spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def folder_of(spark, tmp_path_factory):
    """Write named tables as <name>.parquet into a new folder and return its path."""

    def write(**tables):
        path = tmp_path_factory.mktemp("tables")
        for name, df in tables.items():
            df.write.parquet(f"{path}/{name}.parquet")
        return str(path)

    return write
