"""Tables that are replaced by publishing a new version beside the old one.

Each version is a folder ``version=...`` in the table's folder, complete as soon as it can
be listed, and readers take the newest. So a table can be rewritten by any process at any
time, readers never see half of it, and nothing that lies in the folder is ever removed.
"""

from __future__ import annotations

import posixpath
import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """A path as readers take it, with the characters of file patterns standing for themselves."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def newest_folder(spark: SparkSession, parent: str, before: str | None = None) -> str | None:
    """The last folder by name in ``parent`` that holds files (below ``before``); None if there is none."""
    try:
        files = spark.read.format("binaryFile").load(posixpath.join(literal_path(parent), "*")).inputFiles()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    names = {f.rsplit("/", 2)[1] for f in files}
    return max((n for n in names if before is None or n < before), default=None)


def new_version(path: str) -> str:
    """The folder for a new version of the table at ``path``."""
    return posixpath.join(path, f"version={time.time_ns():020d}-{uuid.uuid4().hex}")


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest version of the table at ``path``."""
    name = newest_folder(spark, path)
    if name is None or not name.startswith("version="):
        raise FileNotFoundError(f"{path} holds no version of a table")
    return posixpath.join(path, name)
