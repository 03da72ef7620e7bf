"""Build, maintain and query a lake of daily quotes from the command line."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from quotelake.errors import InvalidQueryError, MissingTableError, NoInputError
from quotelake.jobs import load, maintain, publish
from quotelake.lake import Lake
from quotelake.market import Market
from quotelake.operators.master import SHARE_MARKER
from quotelake.operators.quote_query import QuoteQuery
from quotelake.schema import UPDATE_SCHEMA
from quotelake.session import get_session
from quotelake.sources.inbox import Folder
from quotelake.sources.table import Table

_QUERY_ARGUMENTS = [field.name for field in fields(QuoteQuery)]
_LIST_ARGUMENTS = ("tickers", "isins", "bdi", "market", "specification", "columns")


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    try:
        result = options.command(Lake(get_session(), options.root), options)
    except (InvalidQueryError, MissingTableError, NoInputError) as error:
        print(f"quotelake: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(options.rows, truncate=60)
    return 0


def _run_rebuild(lake: Lake, options: argparse.Namespace) -> None:
    load.rebuild(lake, *_get_input_folders(lake, options))


def _run_append(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return load.append_new(lake, *_get_input_folders(lake, options))


def _run_update(lake: Lake, options: argparse.Namespace) -> None:
    should_load_files = options.archives or options.texts or not options.updates
    updates = (
        options.updates and Table(lake.spark, options.updates, UPDATE_SCHEMA).read()
    )
    load.update(
        lake,
        *(_get_input_folders(lake, options) if should_load_files else ()),
        updates=updates,
    )


def _run_dimensions(lake: Lake, _: argparse.Namespace) -> None:
    publish.write_dimensions(lake)


def _run_extract(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return load.extract(lake, Folder(lake.spark, options.archives), options.texts)


def _run_upsert(lake: Lake, options: argparse.Namespace) -> DataFrame:
    updates = Table(lake.spark, options.updates, UPDATE_SCHEMA).read()
    changes = publish.upsert_master(lake, updates)
    maintain.upsert(lake, updates)
    return changes


def _run_check(lake: Lake, _: argparse.Namespace) -> DataFrame:
    return maintain.check_quality(lake, lake.quotes.read()).orderBy(
        "trade_year", "rule_name"
    )


def _run_quotes(lake: Lake, options: argparse.Namespace) -> DataFrame:
    market = Market.open(lake.spark, lake.root)
    arguments = {name: getattr(options, name) for name in _QUERY_ARGUMENTS}
    if options.export:
        return market.export_quotes(options.export, **arguments).orderBy("sort_rank")
    return market.get_quotes(**arguments)


def _run_find(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return Market.open(lake.spark, lake.root).find_assets(*options.terms)


def _run_info(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return Market.open(lake.spark, lake.root).asset_info(*options.terms)


def _run_tickers(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return Market.open(lake.spark, lake.root).list_tickers(
        None if options.all else options.marker
    )


def _get_input_folders(lake: Lake, options: argparse.Namespace) -> list[Folder | None]:
    if not (options.archives or options.texts):
        raise NoInputError("give --archives, --texts or both")
    return [
        path and Folder(lake.spark, path) for path in (options.archives, options.texts)
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("root", help="the folder or URI of the lake")
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many rows to print"
        )
        subparser.set_defaults(command=handler)
        return subparser

    update_parser = add_command(
        "update", _run_update, "add new records, apply updates, and rebuild the master"
    )
    update_parser.add_argument("--updates", help="a Parquet table of updates")
    for subparser in (
        update_parser,
        add_command(
            "rebuild",
            _run_rebuild,
            "replace all tables by what the delivered files hold",
        ),
        add_command(
            "append",
            _run_append,
            "add new delivered records to the quotes and the security master",
        ),
    ):
        subparser.add_argument("--archives", help="a folder of ZIP archives")
        subparser.add_argument("--texts", help="a folder of loose text files")

    subparser = add_command(
        "extract", _run_extract, "unpack archives into a flat folder of text files"
    )
    subparser.add_argument("--archives", required=True, help="a folder of ZIP archives")
    subparser.add_argument("--texts", required=True, help="the folder to write to")

    subparser = add_command(
        "upsert", _run_upsert, "apply updates to the quotes and the security master"
    )
    subparser.add_argument("updates", help="a Parquet table of updates")

    add_command(
        "dimensions",
        _run_dimensions,
        "rebuild the code tables and the master from the stored quotes",
    )
    add_command(
        "check", _run_check, "count and quarantine the quotes that break a quality rule"
    )

    subparser = add_command("quotes", _run_quotes, "query quotes")
    subparser.add_argument(
        "--export", metavar="FOLDER", help="write the answer to this new folder"
    )
    for name in _QUERY_ARGUMENTS:
        flag = "--" + name.replace("_", "-")
        subparser.add_argument(flag, nargs="*" if name in _LIST_ARGUMENTS else None)

    add_command("find", _run_find, "find assets by name, ticker or ISIN").add_argument(
        "terms", nargs="+"
    )
    add_command(
        "info", _run_info, "show the first asset that a term finds"
    ).add_argument("terms", nargs="+")

    subparser = add_command("tickers", _run_tickers, "list current tickers")
    subparser.add_argument(
        "--marker", default=SHARE_MARKER, help="what the specification must hold"
    )
    subparser.add_argument("--all", action="store_true", help="list every instrument")
    return parser
