import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_documents(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    ).repartition(3, "doc_id").write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(odd_documents: DataFrame) -> DataFrame:
    return odd_documents.filter("doc_id = 12345")
