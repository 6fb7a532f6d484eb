"""Command-line interface. For usage, run `python -m ticketmill <command> --help`."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from ticketmill.cli.options import build_parser
from ticketmill.errors import Refused
from ticketmill.session import session_builder

log = logging.getLogger(__name__)

EXIT_REFUSED = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticketmill").setLevel(logging.INFO)
    try:
        return args.run(session_builder(args.command).getOrCreate(), args) or 0
    except Refused as error:
        log.error("%s", error)
    except AnalysisException as analysis_error:
        if analysis_error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.error("%s does not exist.", analysis_error.getMessageParameters()["path"])
    return EXIT_REFUSED
