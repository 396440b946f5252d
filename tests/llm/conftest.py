"""Fixture shared by the corpus tests: made-up documents, written as a Parquet table."""

from __future__ import annotations

import pytest


@pytest.fixture
def corpus(spark, tmp_path):
    """Writes rows of ``(doc_id, text, lang, source)`` and reads them back as a table."""

    def make(rows, name="documents"):
        schema = "doc_id long, text string, lang string, source string"
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return spark.read.parquet(str(tmp_path / f"{name}.parquet"))

    return make
