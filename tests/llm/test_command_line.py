from stockyard.llm.__main__ import main
from tests.support import rows


def test_writes_query_result_to_parquet(spark, corpus, output):
    main(
        [
            "licence_findings",
            corpus([(1, "Released under the MIT License.")]).folder,
            output,
        ]
    )
    assert rows(spark.read.parquet(output)) == [
        (1, 1, "MIT", "permissive", "under_MIT")
    ]
