import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Documents from (doc_id, text) pairs, with an extra column whose name the operators use themselves."""
    return lambda rows: spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, anchor int")
