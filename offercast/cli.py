"""Command-line interface for running the monthly pipeline from a JSON config file."""

import argparse
import json
import logging
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

from offercast.ml.families import FAMILIES
from offercast.plans.gates import GateThresholds, run_with_gates
from offercast.plans.monthly_run import RunConfig, RunStopped, run
from offercast.plans.training import TrainingConfig
from offercast.session import build_session

log = logging.getLogger(__name__)


def build_run_config(settings: Mapping[str, Any]) -> RunConfig:
    """Build a `RunConfig` from a mapping of field names to plain values.

    `training` holds the `TrainingConfig` fields, or null to skip training. Its `families` entry maps each model
    family name to overrides for that family's hyperparameter grid.
    """
    training = settings.get("training", {})
    if training is not None:
        if "families" in training:
            if unknown := sorted(set(training["families"]) - set(FAMILIES)):
                raise ValueError(
                    f"unknown model families {', '.join(unknown)}; choose from {', '.join(FAMILIES)}"
                )
            families = [
                FAMILIES[name].with_grid(**grid)
                for name, grid in training["families"].items()
            ]
            training = {**training, "families": tuple(families)}
        training = TrainingConfig(**training)
    return RunConfig(**{**settings, "training": training})


def main(argv: Sequence[str] | None = None) -> int:
    """Run the pipeline and return the exit code, which is 0 only if both exports were published."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    settings = json.loads(options.config.read_text(encoding="utf-8"))
    settings |= _get_provided_options(options, "percent", "run_id")
    if training_overrides := _get_provided_options(options, "max_features", "folds"):
        if (training := settings.get("training", {})) is None:
            raise ValueError("--max-features and --folds need a run that trains")
        settings["training"] = training | training_overrides
    gates = settings.pop("gates", None)
    config = build_run_config(settings)
    if gates is not None:
        if options.stop_after:
            raise ValueError("--stop-after cannot be combined with gates")
        return int(
            run_with_gates(build_session(), config, GateThresholds(**gates)).failed_gate
            is not None
        )
    try:
        run(build_session(), config, options.stop_after)
    except RunStopped as exc:
        log.error("%s", exc)
        return 1
    return 0


def _get_provided_options(options: argparse.Namespace, *names: str) -> dict[str, Any]:
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="offercast", description="Go from delivered files to published offers."
    )
    parser.add_argument(
        "config",
        type=Path,
        help="JSON file with the sources, folders and training settings",
    )
    parser.add_argument(
        "--percent",
        type=int,
        help="keep only this percentage of the customers, for a trial",
    )
    parser.add_argument(
        "--max-features", type=int, help="the most encoded columns that a model may use"
    )
    parser.add_argument(
        "--folds", type=int, help="the number of cross-validation folds"
    )
    parser.add_argument(
        "--run-id", help="name of the run; starting it again skips the finished steps"
    )
    parser.add_argument(
        "--stop-after",
        metavar="STEP",
        help="stop after this step, such as scoring_table",
    )
    return parser
