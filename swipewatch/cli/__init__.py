"""Command-line interface: ``python -m swipewatch COMMAND --option VALUE ...``."""

import logging
from collections.abc import Sequence

from swipewatch.cli.arguments import build_parser
from swipewatch.session import build_session
from swipewatch.sources.scratch import clear_scratch


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swipewatch").setLevel(logging.INFO)
    spark = build_session(f"swipewatch {command.__name__}")
    try:
        command(spark, **options)
    finally:
        clear_scratch(spark)
