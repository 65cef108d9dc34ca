"""Validate input file columns against the expected schema before reading or overwriting data."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame

_MAX_CONCURRENT_FILES = 32

Renames = Mapping[str, str]
"""A mapping from source column names to their names in the expected schema."""


class WrongShape(ValueError):
    """An input file is missing a required column or has duplicates of an expected column."""


def group_files_by_columns(
    df: DataFrame, read_columns: Callable[[str], Sequence[str]]
) -> dict[tuple[str, ...], list[str]]:
    """Group a DataFrame's input files by the column names in their headers or footers."""
    files = sorted(map(unquote, df.inputFiles()))
    groups = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        for file, columns in zip(files, pool.map(read_columns, files)):
            groups[tuple(columns)].append(file)
    return dict(groups)


def resolve_column_names(
    file: str,
    columns: Iterable[str],
    expected: Sequence[str],
    renames: Renames | None = None,
    optional: Collection[str] = (),
) -> list[str | None]:
    """Map a file's columns to expected names case-insensitively, with None for extra columns."""
    name_map = {**dict(zip(expected, expected)), **(renames or {})}
    name_map = {
        name.lower(): target for name, target in name_map.items() if target in expected
    }
    names = [name_map.get(column.strip().lower()) for column in columns]
    for name in expected:
        if names.count(name) > 1 or (name not in names and name not in optional):
            raise WrongShape(
                f"{file} has {names.count(name)} columns for '{name}' instead of one"
            )
    return names
