import pytest


@pytest.fixture
def docs(spark):
    """Builds documents from ``(doc_id, text)`` rows, with columns whose names operators use themselves."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "a", 7, "x", 1) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, ledger string, row int")
    return build
