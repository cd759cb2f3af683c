"""Command-line interface: ``python -m groundswell <command>``."""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Sequence

from groundswell.cli import options
from groundswell.cli.commands import COMMANDS
from groundswell.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        options.resolve_settings(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("groundswell").setLevel(args.log_level)
    args.run(build_session(f"groundswell {args.command}", dict(args.conf)), args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "groundswell", description="Find what is trending in social posts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_options in (*option_groups, options.session):
            add_options(subparser)
    return parser
