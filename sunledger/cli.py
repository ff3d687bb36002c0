"""Command-line interface: ``python -m sunledger JOB --input DIR [--output DIR] [options]``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from sunledger.catalogue import JOBS, Job
from sunledger.functions.times import TimestampLike, as_utc
from sunledger.operators.blend import Weights
from sunledger.session import build_session
from sunledger.sources.csv_files import write_csv
from sunledger.workspace import temporary_workspace


def weights(text: str) -> Weights:
    """Parse ``420=0.75,450=0.5``. An empty string disables blending."""
    pairs = (pair.split("=") for pair in text.split(",") if pair)
    return {int(minutes): float(weight) for minutes, weight in pairs}


def setting(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE``."""
    key, value = text.split("=", 1)
    return key, value


def short_names(text: str) -> dict[str, str]:
    """Parse ``NAME=FILE,NAME=FILE``."""
    return dict(map(setting, text.split(",")))


# Options that the job could infer, but that should be set explicitly when publishing.
_REQUIRED_OPTIONS = {("release_backtest", "model")}

# ``add_argument`` kwargs, keyed by the job parameter's type annotation.
_FLAG_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int, "metavar": "N"},
    int | None: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    str: {"metavar": "NAME"},
    str | None: {"metavar": "NAME"},
    TimestampLike: {"type": as_utc, "metavar": "TIME"},
    TimestampLike | None: {"type": as_utc, "metavar": "TIME"},
    Sequence[int]: {"type": int, "nargs": "+", "metavar": "N"},
    Sequence[TimestampLike]: {"type": as_utc, "nargs": "+", "metavar": "TIME"},
    Mapping[str, str] | None: {"type": short_names, "metavar": "NAME=FILE,..."},
    Weights: {"type": weights, "metavar": "MINUTES=WEIGHT,..."},
}


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    dir_kwargs = {"required": True, "metavar": "DIR"}
    parser.add_argument(
        "--input", dest="input_dir", help="comma-separated folders", **dir_kwargs
    )
    if "output_dir" in parameters:
        parser.add_argument(
            "--output", dest="output_dir", help="folder to write to", **dir_kwargs
        )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="store the result instead of showing it: as Parquet, or CSV if PATH ends in .csv",
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting, which wins over the library's own; may be repeated",
    )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            required = (job.__name__, name) in _REQUIRED_OPTIONS
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                required=required,
                help="required" if required else "default: %(default)s",
                **_FLAG_KWARGS_BY_TYPE[parameter.annotation],
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one flag per job option."""
    parser = argparse.ArgumentParser(
        "sunledger", description="Solar forecast backtests on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, in local mode unless ``spark-submit`` specifies a cluster."""
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    save_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sunledger").setLevel(logging.INFO)

    spark = build_session(settings=dict(args.pop("conf")))
    with temporary_workspace(spark):
        result = job(spark, **args)
        if save_path is None:
            result.show(truncate=False)
        elif save_path.endswith(".csv"):
            write_csv(result, save_path)
        else:
            result.write.parquet(save_path)
