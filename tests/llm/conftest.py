import pytest


@pytest.fixture
def docs(spark):
    """Builds documents from (doc_id, text, lang, source) rows; the texts are made up."""
    def build(rows):
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    return build


@pytest.fixture
def folder(tmp_path):
    """Writes tables as a folder that jobs read."""
    def write(**tables):
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write
