"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

import argparse

from tierlake.llm import queries
from tierlake.session import create_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.predicted_languages,
        queries.toxicity_scores,
        queries.near_duplicate_classes,
        queries.deduplicated_passages,
        queries.benchmark_contamination,
        queries.token_counts,
        queries.packed_pieces,
        queries.stored_token_ids,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="tierlake.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    arguments = parser.parse_args()
    with create_session(f"tierlake {arguments.name}") as spark:
        QUERIES[arguments.name](spark, arguments.input).write.parquet(arguments.output)
