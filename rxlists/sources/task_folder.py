"""Folders that Spark tasks list, read and write directly through PyArrow file systems.

Spark's built-in readers skip some file names and list on a single node, and its writers can't
overwrite individual files. PyArrow takes credentials from the environment or options, not Hadoop.
"""

import re
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import urlencode

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from rxlists.sources.files import Location

# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# URI query parameters for a PyArrow file system, such as "region" or "endpoint_override".
StorageOptions = Mapping[str, str]


@dataclass(frozen=True)
class TaskFolder:
    """A PyArrow file system and a root path with a trailing slash."""

    files: FileSystem
    root: str


def open_folder(
    spark: SparkSession,
    path: str,
    options: StorageOptions | None = None,
    create: bool = False,
) -> TaskFolder:
    """Eagerly resolve a folder, and optionally ``create`` it, so that the job fails fast."""
    qualified_path = Location(spark, path).qualified()
    base_uri, folder_path = re.fullmatch(
        r"(?s)(\w+:(?://[^/]*)?)(/.*)", qualified_path
    ).groups()
    uri = (
        re.sub(r"\As3[an]:", "s3:", base_uri)
        + "/"
        + (f"?{urlencode(options)}" if options else "")
    )
    try:
        fs, bucket = FileSystem.from_uri(uri)
        root = bucket.rstrip("/") + folder_path.rstrip("/") + "/"
        if create:
            fs.create_dir(root)
    except (OSError, pa.ArrowException) as error:
        raise OSError(f"tasks can't reach {qualified_path}: {error}") from error
    return TaskFolder(fs, root)
