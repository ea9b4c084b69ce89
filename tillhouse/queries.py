"""Discover the built-in queries of all packages. Each takes a Spark session and a Parquet export folder."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "ingest",
    "store",
    "warehouse",
    "plans",
    "reports",
    "analytics",
    "streaming",
    "learning",
)


def discover_queries(
    packages: Iterable[str] = PACKAGES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public ``(spark, folder) -> DataFrame`` function in the packages' ``queries`` modules, by name."""
    modules = (import_module(f"tillhouse.{package}.queries") for package in packages)
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, _is_query)
    }


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "folder"]
        and signature.return_annotation is DataFrame
    )
