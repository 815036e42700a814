"""Run a corpus query on a directory of Parquet tables and write the result."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stockyard.llm import queries
from stockyard.session import build_session


def chat_digests(spark: SparkSession, folder: str) -> DataFrame:
    return queries.chat_digests(queries.read_table(spark, folder, "conversations"))


QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.source_mix,
        queries.language_predictions,
        queries.text_duplicates,
        queries.packed_pieces,
        queries.language_model_scores,
        queries.embedding_duplicates,
        chat_digests,
        queries.secret_findings,
        queries.licence_findings,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m stockyard.llm", description=__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("folder", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"stockyard {args.query}")
    QUERIES[args.query](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
