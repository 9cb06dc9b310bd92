"""Run one operator on a corpus directory: ``python -m ledgerloom.llm NAME CORPUS OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from ledgerloom.llm import queries
from ledgerloom.queries.catalog import discover_queries
from ledgerloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "ledgerloom.llm", description="Prepare a text corpus for training."
    )
    commands = parser.add_subparsers(required=True, metavar="name")
    for name, query in discover_queries([queries]).items():
        command = commands.add_parser(name, help=query.__doc__.replace("%", "%%"))
        command.set_defaults(query=query)
        command.add_argument("corpus", help="folder of Parquet tables; it is only read")
        command.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    args.query(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
