import pytest

from tests.llm.support import SCHEMAS, write_corpus


@pytest.fixture
def make_table(spark, tmp_path_factory):
    """Build a multi-partition input table from tuples. Omitted trailing values are null."""

    def make(name, rows, session=spark):
        data_dir = write_corpus(tmp_path_factory.mktemp(name), **{name: rows})
        return session.read.parquet(f"{data_dir}/{name}.parquet")

    return make


@pytest.fixture(params=["spark", "shuffling_spark"], ids=["broadcasting", "shuffling"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("empty-corpus"), **dict.fromkeys(SCHEMAS, ())
    )
