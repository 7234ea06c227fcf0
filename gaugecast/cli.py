"""Command-line interface that runs a plan by name and exposes its keyword options as flags."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from gaugecast.columns import BASIN
from gaugecast.operators.reports import OVERALL, SCOPE
from gaugecast.operators.splits import check_test_fraction
from gaugecast.plans import (
    baselines,
    experiments,
    features,
    forecasts,
    ingest,
    quality,
    reports,
    requests,
    scores,
    splits,
    stages,
    streams,
    training,
)
from gaugecast.session import build_session
from gaugecast.sinks.outputs import Outputs

Plan = Callable[..., DataFrame]

DEFAULT_OUTPUT_DIR = "outputs"

_PLAN_MODULES = (
    training,
    ingest,
    requests,
    quality,
    features,
    stages,
    splits,
    baselines,
    experiments,
    forecasts,
    scores,
    reports,
    streams,
)

# Overrides for options that need help text or whose type cannot be inferred from the default.
_OPTION_ARGPARSE_KWARGS = {
    "sites": {"nargs": "+", "help": "basin ids (default: all)"},
    "output_dir": {"help": "folder for the outputs (default: %(default)s)"},
    "landing_dir": {"help": "folder with the subfolders discharge and weather"},
    "model_dir": {
        "help": "a saved model, or a folder with one in service (default: fit one)"
    },
    "interval": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "fold_count": {
        "type": lambda text: None if text == "each" else int(text),
        "help": "a number, or 'each' for one fold per basin (default: %(default)s)",
    },
}


def get_available_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def parse_command(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments into a `plan`, its keyword `options` and the common flags."""
    parser = argparse.ArgumentParser(
        prog="gaugecast", description="Run a forecasting job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, plan in get_available_plans().items():
        description = inspect.getdoc(plan)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(plan=plan)
        command.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for option, default in {
            "output_dir": None,
            **dict(_flatten_default_options(plan)),
        }.items():
            argparse_kwargs = {
                **_infer_argparse_kwargs(default),
                **_OPTION_ARGPARSE_KWARGS.get(option, {}),
            }
            command.add_argument("--" + option.replace("_", "-"), **argparse_kwargs)

    command = parser.parse_args(argv)
    try:
        command.options = _build_plan_kwargs(command.plan, vars(command))
    except ValueError as error:
        parser.error(str(error))
    return command


def main(argv: Sequence[str] | None = None) -> None:
    """Run a plan and print a preview of its result.

    If the plan writes no output itself, its result is saved to `--output-dir` under the plan name.
    """
    command = parse_command(argv)
    spark = build_session(command.master)
    result = command.plan(spark, command.data_dir, **command.options)
    if command.output_dir and "output_dir" not in command.options:
        result = Outputs(spark, command.output_dir).table(command.plan.__name__, result)
    if {SCOPE, BASIN, "nse"} <= set(result.columns):
        _print_scores(result)
    else:
        result.show(command.show, truncate=False)


def _print_scores(scores: DataFrame) -> None:
    """Print the overall metrics, then each basin's NSE, collecting one partition at a time."""
    is_overall = col(SCOPE).startswith(OVERALL)
    label_cols = scores.columns[: scores.columns.index(BASIN) + 1]
    scores.filter(is_overall).orderBy(*label_cols).show(truncate=False)
    basin_scores = (
        scores.filter(~is_overall)
        .orderBy(desc(SCOPE), *label_cols)
        .select(*label_cols, "nse")
    )
    for *labels, nse in basin_scores.toLocalIterator():
        print(*labels, "NSE", "undefined" if nse is None else f"{nse:.3f}")


def _get_default_options(plan: Plan) -> dict[str, object]:
    """Return the plan's option defaults. Unlike Python calls, CLI runs save outputs by default."""
    parameters = inspect.signature(plan).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}
    if defaults.get("output_dir", "") is None:
        subfolder = "" if plan.__module__ == training.__name__ else f"/{plan.__name__}"
        defaults["output_dir"] = DEFAULT_OUTPUT_DIR + subfolder
    return defaults


def _flatten_default_options(plan: Plan) -> Iterator[tuple[str, object]]:
    """Yield the plan's (option, default) pairs, flattening dataclass options into their fields."""
    for option, default in _get_default_options(plan).items():
        yield from (
            asdict(default).items() if is_dataclass(default) else [(option, default)]
        )


def _build_plan_kwargs(plan: Plan, flags: dict[str, object]) -> dict[str, object]:
    """Build the plan's keyword arguments from parsed flags, reconstructing dataclass options."""
    flag_values = {
        name: tuple(flag) if isinstance(flag, list) else flag
        for name, flag in flags.items()
    }
    options = {}
    for option, default in _get_default_options(plan).items():
        if is_dataclass(default):
            options[option] = replace(
                default, **{field: flag_values[field] for field in asdict(default)}
            )
        else:
            options[option] = flag_values[option]
    if "test_fraction" in options:
        check_test_fraction(options["test_fraction"])
    return options


def _infer_argparse_kwargs(default: object) -> dict[str, object]:
    if default is inspect.Parameter.empty:
        return {"required": True}
    if default is None:
        return {}
    kwargs = {"default": default, "help": "(default: %(default)s)"}
    if isinstance(default, tuple):
        return {**kwargs, "nargs": "+", "type": type(default[0])}
    return {
        **kwargs,
        "type": date.fromisoformat if isinstance(default, date) else type(default),
    }
