"""Command-line interface: run the pipeline, search its index, or run a built-in job."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from namesake.jobs import (
    indexing,
    ingest,
    judging,
    learning,
    reports,
    resolution,
    search,
    streams,
    upkeep,
)
from namesake.models.embedders import DEFAULT_EMBEDDER
from namesake.operators.neighbours import DEFAULT_K
from namesake.plans.index import VectorIndex
from namesake.plans.pipeline import Pipeline
from namesake.plans.settings import Settings, SettingsError, require
from namesake.runtime import scratch_scope
from namesake.session import build_session
from namesake.sources.csv_files import export_matches

_JOB_MODULES = (
    ingest,
    upkeep,
    indexing,
    search,
    judging,
    resolution,
    reports,
    learning,
    streams,
)
_MODELS = ("embedder", "chat", "judge")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("namesake").setLevel(logging.INFO)
    try:
        options.action(options)
    except (SettingsError, FileNotFoundError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="namesake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("settings", help="a TOML file")
    run_parser.add_argument(
        "--export", metavar="FOLDER", help="also write the matches as CSV"
    )

    search_parser = add_command("search", _search)
    search_parser.add_argument("settings", help="a TOML file")
    search_parser.add_argument("text")
    search_parser.add_argument(
        "-k", type=int, default=DEFAULT_K, help="how many hits to show"
    )

    job_parser = add_command("job", _job)
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--work-dir", help="where the job keeps its tables, index and checkpoints"
    )
    job_parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result, as Parquet"
    )

    for model in _MODELS:
        job_parser.add_argument(
            f"--{model}", metavar="MODULE:NAME", type=pkgutil.resolve_name
        )

    index_parser = add_command("index", _index)
    for name in ("table", "key", "text"):
        index_parser.add_argument(name)
    index_parser.add_argument("index", help="the index's folder")
    index_parser.add_argument(
        "--embedder",
        metavar="MODULE:NAME",
        type=pkgutil.resolve_name,
        default=DEFAULT_EMBEDDER,
    )

    add_command("jobs", _list_jobs)
    return parser


def _run(options: argparse.Namespace) -> None:
    """Ingest, index and resolve, skipping the stages that are up to date."""
    settings = Settings.from_toml(options.settings)
    results = Pipeline(build_session(), settings).run()
    if options.export:
        export_df = results.drop(
            "content", "metadata", "match_result", *settings.attributes or ()
        )
        print(export_matches(results, options.export, tuple(export_df.columns)).path)


def _search(options: argparse.Namespace) -> None:
    """Show the master rows most similar to a text."""
    settings = Settings.from_toml(options.settings)
    spark = build_session()
    with scratch_scope(spark):
        index = Pipeline(spark, settings).index.open()
        hits = index.search(
            options.text, [index.key, index.text], options.k, settings.n_probe
        )
        hits.show(options.k, truncate=False)


def _job(options: argparse.Namespace) -> None:
    """Run a built-in job on a data directory."""
    job = discover_jobs()[options.name]
    parameters = inspect.signature(job).parameters
    kwargs = {name: vars(options)[name] for name in _MODELS if vars(options)[name]}
    if unsupported := kwargs.keys() - parameters.keys():
        raise SettingsError(
            f"{options.name} takes no {' or '.join(sorted(unsupported))}."
        )
    require(
        **{
            p.name: kwargs.get(p.name)
            for p in parameters.values()
            if p.kind == p.KEYWORD_ONLY
        }
    )
    if "work_dir" in parameters:
        kwargs["work_dir"] = options.work_dir
    spark = build_session()
    with scratch_scope(spark):
        result = job(spark, options.data_dir, **kwargs)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show()


def _index(options: argparse.Namespace) -> None:
    """Build or sync an index over a catalog table that another tool maintains."""
    spark = build_session()
    with scratch_scope(spark):
        index = VectorIndex(spark, options.index, options.embedder)
        entries = index.follow_table(options.table, options.key, options.text)
        entries.groupBy("outcome").count().show()


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    print("\n".join(f"{name:28}{summary}" for name, summary in summaries.items()))
