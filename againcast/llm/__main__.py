"""Runs a corpus query on a data folder: ``python -m againcast.llm QUERY --data-dir ... --output ...``."""

from againcast.cli import main, get_public_functions, build_query_parser
from againcast.llm import queries

if __name__ == "__main__":
    main(parser=build_query_parser("againcast.llm", get_public_functions(queries)))
