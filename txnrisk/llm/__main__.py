"""CLI entry point for the corpus commands: `python -m txnrisk.llm --help`."""

import sys

from txnrisk.cli import build_parser, main
from txnrisk.llm import queries
from txnrisk.llm.warc import load_warc

PARSER = build_parser("txnrisk.llm", [load_warc], [queries])

if __name__ == "__main__":
    sys.exit(main(parser=PARSER))
