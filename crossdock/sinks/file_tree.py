"""Write lines to a directory tree of plain files, for systems that can't read Spark part files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock import storage
from crossdock.errors import InvalidInputError
from crossdock.sinks.plain_files import write_plain_files
from crossdock.sources.manifest import HOST_FILE_KEY
from crossdock.sources.text_files import EMPTY_ESCAPE

# Percent-encode the parts of a name that Spark would misinterpret: reserved separators,
# hidden-file prefixes and compression extensions.
_ESCAPES = {
    "%": "%25",
    ":": "%3A",
    "=": "%3D",
    r"\x00": "%00",
    r"(?<![^/])_": "%5F",
    r"(?<![^/])\.|\.(?=(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd|_COPYING_)\z)": "%2E",
}


def _escape_name(column_name: str) -> Column:
    escaped = F.col(column_name)
    for pattern, replacement in _ESCAPES.items():
        escaped = F.regexp_replace(escaped, pattern, replacement)
    return escaped


def _relative_path() -> Column:
    """Build a file's escaped relative path, leaving ordinary names unchanged.

    After escaping, only file names contain a dot, so they cannot collide with folder names.
    """
    folder = F.replace(_escape_name("folder"), F.lit("."), F.lit("%2E"))
    folder = F.regexp_replace(folder, r"(?<![^/])(?![^/])", EMPTY_ESCAPE)
    file_name = F.replace(_escape_name("file_name"), F.lit("/"), F.lit("%2F"))
    file_name = F.regexp_replace(
        file_name, r"\A([^.]*)\z", f"$1{EMPTY_ESCAPE}.{EMPTY_ESCAPE}"
    )
    return F.concat_ws("/", F.when(F.col("folder") != "", folder), file_name)


def write_file_tree(lines_df: DataFrame, root: str, line_end: str) -> None:
    """Write each file's ``line_bytes``, ordered by ``line_no``, to ``root/folder/file_name``.

    ``root`` must not exist. It appears only once the whole tree is written, so an interrupted write
    is safe to retry.
    """
    spark = lines_df.sparkSession
    path = _relative_path()
    if storage.exists(spark, root):
        raise InvalidInputError(f"{root} exists already")
    # A JVM started without a UTF-8 locale can only open local paths that are ASCII.
    if spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8":
        path = F.url_encode(path)
        for encoded, replacement in (("+", "%20"), ("%2F", "/"), ("%25", "%")):
            path = F.replace(path, F.lit(encoded), F.lit(replacement))
    with storage.staged_folder(spark, root) as staging_folder:
        write_plain_files(
            lines_df, path, staging_folder, line_end, ["line_no"], HOST_FILE_KEY
        )
