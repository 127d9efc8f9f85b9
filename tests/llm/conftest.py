import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

TEXT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents; each row is (doc_id, text[, lang, source]), with two columns that operators use inside."""

    def build(rows):
        full = [(r[0], r[1], *(r[2:] or ("en", "a")), len(r[1] or ""), "x", 7) for r in rows]
        return spark.createDataFrame(full, TEXT + ", kept string, size int")

    return build
