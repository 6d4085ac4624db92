"""Build a CLI from functions. Every parameter except the Spark session becomes a command option."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from martwright.session import build_session

Job = Callable[..., DataFrame | None]


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        hint = hints[name]
        flag = "--" + name.replace("_", "-")
        kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        if get_origin(hint) is Literal:
            parser.add_argument(flag, choices=get_args(hint), **kwargs)
        elif hint is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        elif hint is not SparkSession:
            arg_type = (get_args(hint) or [hint])[0]
            parser.add_argument(
                flag, type=getattr(arg_type, "fromisoformat", arg_type), **kwargs
            )


class CommandLine:
    def __init__(self, program: str, description: str):
        self._parser = argparse.ArgumentParser(prog=program, description=description)
        self._commands = self._parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )
        self._jobs: dict[str, Job] = {}

    def command(self, job: Job, name: str | None = None) -> Job:
        """Register a function as a subcommand. If it returns a DataFrame, the first rows are shown."""
        name = name or job.__name__.replace("_", "-")
        _add_options(
            self._commands.add_parser(name, help=job.__doc__, description=job.__doc__),
            job,
        )
        self._jobs[name] = job
        return job

    def __call__(
        self, argv: Sequence[str] | None = None, spark: SparkSession | None = None
    ) -> None:
        options = vars(self._parser.parse_args(argv))
        name = options.pop("command")
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("martwright").setLevel(logging.INFO)
        if "spark" in inspect.signature(self._jobs[name]).parameters:
            options["spark"] = spark or build_session(f"{self._parser.prog} {name}")
        result = self._jobs[name](**options)
        if result is not None:
            result.show(truncate=False)
