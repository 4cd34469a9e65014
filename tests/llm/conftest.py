import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Make a documents table from texts (ids from 0) or from whole rows."""

    def make(rows, schema=DOCUMENT):
        full = [r if isinstance(r, tuple) else (i, r, "en", "web", len(r or "")) for i, r in enumerate(rows)]
        return spark.createDataFrame(full, schema).repartition(3)

    return make
