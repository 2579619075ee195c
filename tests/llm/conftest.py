"""Documents and labels for the corpus operators' tests."""

import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts; ids are their positions unless given as (id, text)."""

    def build(*texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")

    return build
