import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCS = StructType([StructField("doc_id", LongType()), StructField("text", StringType())])


@pytest.fixture
def docs_of(spark):
    """Documents from (id, text) pairs, spread over a few partitions."""

    def make(rows):
        return spark.createDataFrame(rows, DOCS).repartition(3)

    return make
