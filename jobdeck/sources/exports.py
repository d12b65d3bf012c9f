"""Export results to files from the executors, using options that round-trip every value losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobdeck.sources import files

# Name prefixes of the files that Spark and its committers write to an output directory.
_EXPORT_FILE_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    "_started_",
    "_committed_",
    "__magic",
)

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Quotes are doubled as in RFC 4180. Null is an empty field and the empty string is "". An explicit line separator
# prevents the reader from normalizing carriage returns inside values.
_DELIMITED_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Export format -> Spark data source and its options. Existing jobs depend on csv2, tsv2 and dsv.
FORMATS = {
    "csv": ("csv", _DELIMITED_OPTIONS),
    "csv2": ("csv", _DELIMITED_OPTIONS),
    "tsv": ("csv", {**_DELIMITED_OPTIONS, "sep": "\t"}),
    "tsv2": ("csv", {**_DELIMITED_OPTIONS, "sep": "\t"}),
    "dsv": ("csv", {**_DELIMITED_OPTIONS, "sep": "|"}),
    "json": ("json", {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}),
    "parquet": ("parquet", {}),
    "orc": ("orc", {}),
}


def write_export(df: DataFrame, path: str, file_format: str, **options: str) -> None:
    """Write ``df`` to ``path``. ``options`` are Spark writer options, such as ``compression``.

    A previous export is overwritten. Any other content raises ``FileExistsError`` to prevent accidental data loss.
    """
    source, defaults = _lookup(file_format)
    if unexpected := [
        name
        for name in files.list_names(df.sparkSession, path)
        if not name.startswith(_EXPORT_FILE_PREFIXES)
    ]:
        raise FileExistsError(f"{path} is no export, because it holds {unexpected[0]}")
    df.write.format(source).options(**{**defaults, **options}).mode("overwrite").save(
        path
    )


def is_delimited(file_format: str) -> bool:
    return FORMATS.get(file_format, FORMATS["parquet"])[0] == "csv"


def read_export(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read an export written by ``write_export`` with the same format and options."""
    source, defaults = _lookup(file_format)
    if source == "csv":
        # The reader parses "" as null unless nullValue is a sentinel that matches no value. By default it also treats
        # a NUL character next to a quote as an escape.
        defaults = {
            **defaults,
            "nullValue": uuid.uuid4().hex,
            "charToEscapeQuoteEscaping": '"',
        }
    return spark.read.load(path, source, schema, **{**defaults, **options})


def read_file(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a file or directory based on its extension: CSV or TSV with a header, JSON Lines, ORC, otherwise Parquet."""
    extension = path.rstrip("/").rpartition(".")[2].lower()
    source, defaults = FORMATS.get(extension, FORMATS["parquet"])
    options = {
        name: defaults[name]
        for name in ("header", "escape", "multiLine", "sep")
        if name in defaults
    }
    return spark.read.load(path, source, schema, **options)


def _lookup(file_format: str) -> tuple[str, dict[str, str]]:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    return FORMATS[file_format]
