import pytest


@pytest.fixture()
def texts(spark):
    """A small table of documents from a list of texts, with extra columns."""
    def build(values):
        rows = [(i, t, "en", "site", None if t is None else len(t)) for i, t in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return build
