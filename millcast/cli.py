"""Command-line interface: ``millcast <command> --sources DIR --output DIR``."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from millcast.plans import runs
from millcast.session import build_session
from millcast.settings import DEFAULTS, Settings
from millcast.streaming.followers import AccuracyMonitor, WeeklyDemand
from millcast.streaming.orders import start_order_stream
from millcast.workspace import Workspace

log = logging.getLogger(__name__)

STAGED_COMMANDS = {
    "train": runs.train,
    "forecast": runs.forecast,
    "score": runs.score,
    "score-and-refresh": runs.score_and_refresh,
    "finish-plan": runs.finish_plan,
    "refresh-actuals": runs.refresh_actuals,
    "refresh-report": runs.refresh_report,
}


def _run_in_stages(ws: Workspace, args: argparse.Namespace) -> None:
    STAGED_COMMANDS[args.command](ws, args.until)


def _analyse(ws: Workspace, _: argparse.Namespace) -> None:
    runs.analyse(ws)


def _follow(ws: Workspace, args: argparse.Namespace) -> None:
    consumers = [WeeklyDemand(ws.lake), AccuracyMonitor(ws.lake, ws.versions())]
    stream = start_order_stream(
        ws.lake, args.inbox, consumers, interval=args.interval, buckets=args.buckets
    )
    stream.awaitTermination()


def _export(ws: Workspace, args: argparse.Namespace) -> None:
    options = {
        "output_root": ws.lake.root,
        "settings": ws.settings,
        "run_id": ws.run_id,
        "clock": ws.clock,
    }
    table = ws.lake.table("exports", args.query.__name__)
    table.overwrite(args.query(ws.spark, ws.sources.path, **options))
    print(table.path)


def _list_retired(ws: Workspace, _: argparse.Namespace) -> None:
    for folder in ws.version_store.retired_folders():
        print(folder)


def _named_query(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return pkgutil.resolve_name(f"millcast.queries.{module_name}.{function_name}")
    except (AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name!r}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millcast", description="Demand planning on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--sources", required=True, help="folder of the source tables"
        )
        subparser.add_argument(
            "--output", required=True, help="root folder of the lakehouse"
        )
        subparser.add_argument("--settings", help="a TOML file")
        subparser.add_argument("--run-id", help="continue the run that has this id")
        return subparser

    for name, run in STAGED_COMMANDS.items():
        staged_parser = add_command(name, _run_in_stages, run.__doc__.splitlines()[0])
        staged_parser.add_argument(
            "--until", metavar="STAGE", help="pause after this stage"
        )
    add_command("analyse", _analyse, "Run the analyses that are switched on.")
    follow_parser = add_command(
        "follow", _follow, "Keep demand and accuracy current as order files arrive."
    )
    follow_parser.add_argument(
        "--inbox", required=True, help="folder in which order files arrive"
    )
    follow_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop when caught up"
    )
    follow_parser.add_argument(
        "--buckets",
        type=int,
        help="parts into which each week is cut; fixed by the first batch",
    )
    export_parser = add_command(
        "export", _export, "Write the result of one query to the lakehouse."
    )
    export_parser.add_argument(
        "query",
        type=_named_query,
        help="module and name, such as plan.plant_utilization",
    )
    add_command(
        "list-retired",
        _list_retired,
        "List the folders of the versions that retention has removed.",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millcast").setLevel(logging.INFO)
    settings = Settings.from_toml(args.settings) if args.settings else DEFAULTS
    ws = Workspace(
        build_session(),
        args.sources,
        output_root=args.output,
        settings=settings,
        run_id=args.run_id,
    )
    log.info("%s runs as %s", args.command, ws.run_id)
    args.action(ws, args)
