"""CLI entry point: run ``python -m meterwatch <command> ...``, or ``spark-submit`` with ``meterwatch/__main__.py``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from meterwatch.parameters import (
    EventParams,
    FeatureParams,
    OnlineParams,
    TrainingParams,
    ZScoreParams,
)
from meterwatch.plans.detectors import (
    COMBINE_MODES,
    AutoencoderDetector,
    Detector,
    HybridDetector,
    ZScoreDetector,
)
from meterwatch.plans.stamped_runs import DEFAULT_PARTS, run_on_exports, run_on_table
from meterwatch.queries import (
    exports,
    features,
    readings,
    reports,
    stored_model,
    streams,
    training,
    upkeep,
    zscore,
)
from meterwatch.session import start_session, unless_set
from meterwatch.sources.exports import ExportLayout, is_archive
from meterwatch.sources.feed import FEED_SCHEMA
from meterwatch.sources.tables import TableColumns
from meterwatch.storage.folders import Folder
from meterwatch.storage.workspace import OUTPUT_FOLDER_SETTING
from meterwatch.streaming.inputs import export_stream, parquet_stream
from meterwatch.streaming.landing import Ingest, QuarterHourPeaks
from meterwatch.streaming.online import OnlineHybrid
from meterwatch.streaming.silence import SilentMeters
from meterwatch.streaming.uploads import UploadWatcher
from meterwatch.streaming.zscore import LiveZScore, ZScoreAlerts, ZScoreEvents

Params = TypeVar("Params")
log = logging.getLogger("meterwatch")

DETECTOR_OPTIONS = {
    ZScoreDetector: (ZScoreParams,),
    AutoencoderDetector: (TrainingParams, FeatureParams),
    HybridDetector: (ZScoreParams, TrainingParams, FeatureParams),
}
STREAMING_JOBS = {
    "ingest": Ingest,
    "peaks": QuarterHourPeaks,
    "silences": SilentMeters,
    "alerts": ZScoreAlerts,
    "events": ZScoreEvents,
    "online": OnlineHybrid,
}
# Parquet readers ignore files and directories whose names start with an underscore.
SIDE_OUTPUTS_DIR = "_outputs"
OPTION_TYPES = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "tuple[int, ...]": {"type": int, "nargs": "+"},
    "tuple[str, ...]": {"type": str, "nargs": "*"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its output path. Return the exit code, which is nonzero on failure."""
    args = _build_parser().parse_args(argv)
    try:
        print(args.run(Folder(start_session(), args.output), args).path)
    except Exception:
        log.exception("the %s command failed", args.command)
        return 1
    return 0


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            exports,
            readings,
            zscore,
            reports,
            upkeep,
            features,
            stored_model,
            training,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "meterwatch", description="Find anomalies in the demand of a fleet of meters."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        summary: str,
        input_help: str,
        *option_groups: type,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument(
            "--output", required=True, help="the folder to write under"
        )
        for params_cls in option_groups:
            group = subparser.add_argument_group(description=params_cls.__doc__)
            for field in fields(params_cls):
                type_kwargs = OPTION_TYPES[field.type.removesuffix(" | None")]
                option = "--" + field.name.replace("_", "-")
                group.add_argument(
                    option,
                    default=field.default,
                    help="default: %(default)s",
                    **type_kwargs,
                )
        return subparser

    files_help = "an export file, a folder of them, or an archive that ends in .parquet"
    feed_help = "Parquet files with the feed's columns"
    for detector, groups in DETECTOR_OPTIONS.items():
        detector_parser = add_command(
            detector.name,
            _score_exports,
            detector.__doc__,
            files_help,
            ExportLayout,
            *groups,
            EventParams,
        )
        detector_parser.add_argument(
            "--stamp",
            help="finish the stopped run with this stamp instead of starting a new one",
        )
        detector_parser.add_argument(
            "--draw",
            action="store_true",
            help="also write a picture of each file's curve and anomalies",
        )
    groups = (TableColumns, *DETECTOR_OPTIONS[HybridDetector], EventParams)
    table_help = (
        "a Parquet table; its reading_id, if it has one, is the default --id-col"
    )
    fleet_parser = add_command(
        "fleet",
        _score_fleet,
        "Scores a stored table in parts that survive a stop.",
        table_help,
        *groups,
    )
    fleet_parser.add_argument(
        "--stamp",
        help="YYYYMMDD_HHMMSS, by default now; give that of a stopped run to finish it",
    )
    fleet_parser.add_argument("--parts", type=int, default=DEFAULT_PARTS)
    fleet_parser.add_argument(
        "--detector",
        choices=[detector.name for detector in DETECTOR_OPTIONS],
        default="zscore",
    )
    for subparser in (fleet_parser, subparsers.choices[HybridDetector.name]):
        subparser.add_argument(
            "--combine-mode", type=str.lower, choices=COMBINE_MODES, default="or"
        )

    watch_parser = add_command(
        "watch",
        _watch_uploads,
        "Scores each export as it is uploaded.",
        files_help,
        ExportLayout,
        ZScoreParams,
    )
    stream_parser = add_command(
        "stream",
        _follow_feed,
        "Runs a streaming job on the live feed.",
        feed_help,
        ZScoreParams,
        OnlineParams,
    )
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    for subparser in (watch_parser, stream_parser):
        subparser.add_argument(
            "--every",
            help='such as "1 minute"; without it the job catches up and stops',
        )
        subparser.add_argument(
            "--batch-bytes", type=int, help="the most input to take into one batch"
        )

    query_parser = add_command(
        "query",
        _write_query,
        "Writes a ready-made query as Parquet.",
        "the folder of the standard tables",
    )
    query_parser.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    return parser


def _params(params_cls: type[Params], args: argparse.Namespace) -> Params:
    values = {field.name: getattr(args, field.name) for field in fields(params_cls)}
    return params_cls(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
    )


def _build_detector(name: str, args: argparse.Namespace) -> Detector:
    detector_cls = next(
        detector for detector in DETECTOR_OPTIONS if detector.name == name
    )
    mode_kwargs = (
        {"combine_mode": args.combine_mode} if detector_cls is HybridDetector else {}
    )
    return detector_cls(
        *(_params(group, args) for group in DETECTOR_OPTIONS[detector_cls]),
        **mode_kwargs,
    )


def _score_exports(root: Folder, args: argparse.Namespace) -> Folder:
    event_params = _params(EventParams, args)
    layout = _params(ExportLayout, args)
    run = run_on_exports(
        args.input,
        root,
        _build_detector(args.command, args),
        event_params,
        layout,
        args.stamp,
        args.draw,
    )
    n_files = run.read_csv("files").count()
    n_rejected = run.read_csv("rejected").count()
    if n_rejected == n_files:
        raise ValueError(
            f"none of the {n_files} files could be loaded; see {(run.folder / 'rejected').path}"
        )
    if n_rejected:
        log.warning(
            "%d of %d files were rejected; see %s",
            n_rejected,
            n_files,
            (run.folder / "rejected").path,
        )
    return run.folder


def _score_fleet(root: Folder, args: argparse.Namespace) -> Folder:
    readings_df = root.spark.read.parquet(args.input)
    columns = _params(TableColumns, args)
    if columns.id_col is None and "reading_id" in readings_df.columns:
        columns = replace(columns, id_col="reading_id")
    detector = _build_detector(args.detector, args)
    event_params = _params(EventParams, args)
    run = run_on_table(
        readings_df, columns, root, detector, event_params, args.stamp, args.parts
    )
    for output, path in run.paths().items():
        print(f"{output}: {path}")
    return run.folder


def _watch_uploads(folder: Folder, args: argparse.Namespace) -> Folder:
    uploads_path = None if is_archive(args.input) else args.input
    job = UploadWatcher(
        folder,
        _build_detector(ZScoreDetector.name, args),
        _params(ExportLayout, args),
        uploads_path,
    )
    job.start(
        export_stream(folder.spark, args.input, args.batch_bytes), args.every
    ).awaitTermination()
    return folder


def _follow_feed(folder: Folder, args: argparse.Namespace) -> Folder:
    job_cls = STREAMING_JOBS[args.job]
    online_kwargs = (
        {"online": _params(OnlineParams, args)} if job_cls is OnlineHybrid else {}
    )
    job = (
        job_cls(folder, _params(ZScoreParams, args), **online_kwargs)
        if issubclass(job_cls, LiveZScore)
        else job_cls(folder)
    )
    job.start(
        parquet_stream(folder.spark, args.input, FEED_SCHEMA, args.batch_bytes),
        args.every,
    ).awaitTermination()
    return folder


def _write_query(folder: Folder, args: argparse.Namespace) -> Folder:
    if folder.exists():
        raise FileExistsError(folder.path)

    def write(staging_dir: Folder) -> None:
        with unless_set(
            folder.spark, OUTPUT_FOLDER_SETTING, (staging_dir / SIDE_OUTPUTS_DIR).path
        ):
            named_queries()[args.name](folder.spark, args.input).write.mode(
                "append"
            ).parquet(staging_dir.path)

    folder.publish(write)
    return folder
