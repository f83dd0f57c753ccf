"""Command-line interface for running jobs on input folders and named queries on stored tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from tallymill.jobs import archive as archive_jobs
from tallymill.jobs import articles as article_jobs
from tallymill.jobs import duplicates as duplicate_jobs
from tallymill.jobs import meters as meter_jobs
from tallymill.jobs import news as news_jobs
from tallymill.jobs.history import run_news_history
from tallymill.jobs.refresh import run_archive_refresh
from tallymill.jobs.repack import run_delivery_repack
from tallymill.queries import (
    archive,
    articles,
    duplicates,
    meters,
    news,
    popularity,
    streams,
)
from tallymill.session import build_session
from tallymill.streaming import ingest
from tallymill.streaming.runner import Schedule

JOBS = {
    "meter-report": meter_jobs.run_meter_report,
    "article-report": article_jobs.run_article_report,
    "news-report": news_jobs.run_news_report,
    "news-history": run_news_history,
    "archive-extract": archive_jobs.run_archive_extract,
    "archive-upsert": archive_jobs.run_archive_upsert,
    "archive-refresh": run_archive_refresh,
    "delivery-repack": run_delivery_repack,
    "document-clean": archive_jobs.run_document_clean,
    "containment-candidates": duplicate_jobs.run_containment_candidates,
    "word-candidates": duplicate_jobs.run_word_candidates,
    "archive-candidates": duplicate_jobs.run_archive_candidates,
}

LOADS = {
    "load-meter-files": ingest.load_meter_files,
    "load-news-files": ingest.load_news_files,
    "load-archive-files": ingest.load_archive_files,
}


def discover_queries() -> dict[str, Callable]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: func
        for module in (meters, articles, news, popularity, archive, duplicates, streams)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _run_job(settings: dict[str, str], job: Callable, **arguments) -> None:
    job(build_session(settings), **arguments).show()


def _run_load(
    settings: dict[str, str],
    load: Callable,
    source: str,
    output: str,
    every: str | None,
    batch: int | None,
) -> None:
    load(
        build_session(settings), source, output, Schedule(interval=every), batch
    ).awaitTermination()


def _run_query(
    settings: dict[str, str], name: str, tables: str, output: str | None
) -> None:
    result = discover_queries()[name](build_session(settings), tables)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _list_queries(_settings: dict[str, str]) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {_get_docstring_summary(query)}")


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_io_command(name: str, func: Callable) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(func),
            description=_get_docstring_summary(func),
        )
        command.add_argument("source", help="the folder to read")
        command.add_argument("output", help="the folder to write under")
        return command

    for name, job in JOBS.items():
        command = add_io_command(name, job)
        command.set_defaults(run=_run_job, job=job)
        for param in list(inspect.signature(job).parameters.values())[3:]:
            flag = "--" + param.name.replace("_", "-")
            param_type = param.annotation
            if param.default is param.empty:
                command.add_argument(flag, type=param_type, required=True)
            elif param_type in (int, float, str):
                command.add_argument(
                    flag,
                    type=param_type,
                    default=param.default,
                    help="default: %(default)r",
                )

    for name, load in LOADS.items():
        command = add_io_command(name, load)
        command.set_defaults(run=_run_load, load=load)
        command.add_argument(
            "--every", help='keep polling, at an interval like "1 minute"'
        )
        command.add_argument("--batch", type=int, help="the most files to load at once")

    command = subparsers.add_parser(
        "query", help="Run a named query over a folder of stored tables."
    )
    command.set_defaults(run=_run_query)
    command.add_argument("name", choices=discover_queries(), metavar="NAME")
    command.add_argument("tables", help="the folder that holds <table>.parquet")
    command.add_argument("--output", help="a new folder for the result as Parquet")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        run=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the process's command-line arguments."""
    arguments = vars(_build_parser().parse_args(argv))
    handler = arguments.pop("run")
    settings = dict(arguments.pop("conf"))
    handler(settings, **arguments)
