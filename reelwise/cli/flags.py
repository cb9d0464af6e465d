"""Derive a command's flags from its job's signature, so that the two stay in sync.

A parameter of a type that argparse can parse becomes a flag with the same default. A settings dataclass becomes
one flag per field. Any other required parameter is supplied by the factory registered under its name in
``inputs``, whose own parameters are resolved recursively.
"""

import argparse
import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import UTC, datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import SparkSession

from reelwise.cli.inputs import FLAG_HELP, INPUT_FACTORIES


class _AddPair(argparse.Action):
    """Collects repeated ``--flag KEY=VALUE`` into a dictionary."""

    def __call__(self, parser, namespace, text, option_string=None):
        key, separator, value = text.partition("=")
        if not separator:
            parser.error(f"{option_string} takes KEY=VALUE")
        setattr(
            namespace, self.dest, {**(getattr(namespace, self.dest) or {}), key: value}
        )


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or datetime, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_argparse_options(annotation: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` options for a type annotation, or None if the type is unsupported."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argparse_options(type_args[0])
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "*"}
    if origin is Mapping:
        return {"action": _AddPair, "metavar": "KEY=VALUE"}
    if annotation is bool:
        return {"action": "store_true"}
    converter = {int: int, float: float, str: str, datetime: instant}.get(annotation)
    return converter and {"type": converter}


def _parameters(func: Callable, defaults: object) -> Iterator[inspect.Parameter]:
    """Yield the function's parameters, taking default values from ``defaults`` if it is a settings dataclass."""
    for parameter in inspect.signature(func).parameters.values():
        yield (
            parameter.replace(default=getattr(defaults, parameter.name))
            if is_dataclass(defaults)
            else parameter
        )


def _is_input(parameter: inspect.Parameter) -> bool:
    return parameter.name in INPUT_FACTORIES and parameter.default is not None


def job_flags(func: Callable, defaults: object = None) -> Iterator[inspect.Parameter]:
    """Yield the parameters of a job that become flags, recursing into its input factories."""
    for parameter in _parameters(func, defaults):
        if _is_input(parameter):
            yield from job_flags(INPUT_FACTORIES[parameter.name], parameter.default)
        elif _get_argparse_options(parameter.annotation):
            yield parameter
        elif parameter.name != "spark" and parameter.default is parameter.empty:
            raise TypeError(
                f"no flag or input can supply {parameter.name} to {func.__name__}"
            )


def add_flags(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add flags for the job and its input factories. A flag is required if any of them has no default for it."""
    required_names = {
        flag.name for flag in job_flags(job) if flag.default is flag.empty
    }
    for name, flag in {flag.name: flag for flag in job_flags(job)}.items():
        is_required = name in required_names
        default = None if is_required else flag.default
        help_text = FLAG_HELP.get(name, "") + (
            " (default: %(default)s)" if default else ""
        )
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option,
            required=is_required,
            default=default,
            help=help_text,
            **_get_argparse_options(flag.annotation),
        )


def invoke_job(
    func: Callable,
    spark: SparkSession,
    args: argparse.Namespace,
    defaults: object = None,
) -> Any:
    """Call a job with the parsed flags and the inputs built from them."""
    kwargs = {}
    for parameter in _parameters(func, defaults):
        if parameter.name == "spark":
            kwargs["spark"] = spark
        elif _is_input(parameter):
            kwargs[parameter.name] = invoke_job(
                INPUT_FACTORIES[parameter.name], spark, args, parameter.default
            )
        elif _get_argparse_options(parameter.annotation):
            kwargs[parameter.name] = getattr(args, parameter.name)
    return func(**kwargs)
