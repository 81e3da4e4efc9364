
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, row int, component_id int, n int"


@pytest.fixture
def documents(spark):
    """Makes a documents table of (id, text, source), with columns whose names operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", s, 0, "x", 1, 2, 3) for i, t, s in rows], SCHEMA)

    return make
