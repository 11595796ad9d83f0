"""Run one corpus operator over a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from holdall.llm import queries
from holdall.session import build_session

COMMANDS = {
    "quality": queries.document_quality,
    "language": queries.document_languages,
    "toxicity": queries.document_toxicity,
    "licenses": queries.file_licenses,
    "line_dedup": queries.deduplicated_lines,
    "decontamination": queries.benchmark_contamination,
    "near_duplicates": queries.near_duplicates,
    "packing": queries.packed_sequences,
    "token_store": queries.stored_tokens,
    "sharding": queries.shuffled_shards,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m holdall.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument(
            "--data-dir", required=True, help="folder with <table>.parquet"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="new folder: rows go to result/, shards to files/",
        )
    args = parser.parse_args(argv)
    query = COMMANDS[args.command]
    writes_files = "output" in inspect.signature(query).parameters
    query_kwargs = {"output": f"{args.output}/files"} if writes_files else {}
    query(build_session(), args.data_dir, **query_kwargs).write.parquet(
        f"{args.output}/result"
    )


if __name__ == "__main__":
    main()
