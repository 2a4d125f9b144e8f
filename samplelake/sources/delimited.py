"""Read and write standard CSV and TSV files that round-trip without data loss.

Quotes inside a value are doubled, null is an empty field and the empty string is ``""``.
"""

import csv
import io
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from samplelake.sources.filesystem import Folder, join_path, qualify_path
from samplelake.workspace import scratch_location

CSV_OPTIONS = {
    "escape": '"',
    # With the default setting, the reader drops NUL characters from values that also contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Cap the size of part files, because neither gzip nor multiline CSV is splittable on read.
ROWS_PER_FILE = 1_000_000

# Pointer file naming the latest version of an export. Data readers ignore underscore-prefixed files.
LATEST_POINTER_FILE = "_LATEST"


@contextmanager
def new_edition(location: str) -> Iterator[str]:
    """Yield a new versioned export path under ``location`` and point ``_LATEST`` at it on success.

    The previous export is superseded but not deleted, and remains current if the write is interrupted.
    """
    root = Folder(location)
    version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    yield join_path(root.location, version_id)
    root.write(LATEST_POINTER_FILE, version_id.encode())


def write_export(
    frame: DataFrame,
    location: str,
    *,
    sep: str = ",",
    gzip: bool = False,
    folder_by: str | None = None,
) -> str:
    """Write a table of any size as a new export version and return its path. Each part file has a header."""
    writer = frame.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    if folder_by:
        writer = writer.partitionBy(folder_by)
    with new_edition(location) as export_path:
        writer.csv(
            export_path, sep=sep, header=True, compression="gzip" if gzip else "none"
        )
    return export_path


def resolve_latest_export(location: str) -> str:
    """Return the path of the latest version of an export."""
    root = Folder(location)
    return join_path(root.location, root.read(LATEST_POINTER_FILE).decode())


def write_report(frame: DataFrame, location: str, *, sep: str = ",") -> str:
    """Write a report as a single file, preserving row order and overwriting any existing file.

    The header is always written. Spark sorts and formats the rows in parallel; the driver only concatenates
    the resulting part files.
    """
    staging_folder = Folder(scratch_location(frame.sparkSession, "report"))
    frame.write.options(**CSV_OPTIONS).csv(staging_folder.location, sep=sep)

    header = io.StringIO()
    csv.writer(header, delimiter=sep, lineterminator="\n").writerow(frame.columns)
    parent_path, _, file_name = qualify_path(location).rpartition("/")
    with Folder(parent_path).create().writer(file_name) as report:
        report.write(header.getvalue().encode())
        for part_name in sorted(
            name for name in staging_folder.names() if name.startswith("part-")
        ):
            with staging_folder.open(part_name) as part_stream:
                shutil.copyfileobj(part_stream, report)
    return qualify_path(location)


def read_delimited(
    spark: SparkSession, location: str, schema: StructType | str, sep: str = ","
) -> DataFrame:
    """Read a report file or an export folder using ``schema``."""
    # Spark reads even a quoted field as null if it equals nullValue, so use a sentinel that matches no field.
    reader = spark.read.options(
        **CSV_OPTIONS, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    return reader.csv(
        qualify_path(location), schema, sep=sep, header=True, multiLine=True
    )
