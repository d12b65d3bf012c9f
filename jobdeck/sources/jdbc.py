"""Parallel reads from a JDBC database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from jobdeck.functions.properties import PASSWORD_KEYS

# The user and JDBC driver class used when neither the job nor the system properties specify one.
DEFAULT_USER = "etl"
DEFAULT_DRIVER_CLASS = "org.apache.hive.jdbc.HiveDriver"

_FETCH_SIZE = 10_000

# Servers with these URL prefixes parse double-quoted identifiers as string literals.
_BACKTICK_ONLY_URLS = ("jdbc:hive:", "jdbc:hive2:")


@dataclass(frozen=True)
class Connection:
    """JDBC connection settings. The repr omits the password and the URL, which may also contain secrets."""

    url: str = field(repr=False)
    user: str = DEFAULT_USER
    password: str | None = field(default=None, repr=False)
    driver_class: str = DEFAULT_DRIVER_CLASS

    @classmethod
    def resolve(
        cls, job_props: Mapping[str, str], system_props: Mapping[str, str]
    ) -> "Connection":
        """Resolve settings from job properties, then system properties, then defaults. Empty values count as unset."""

        def get_setting(*keys: str) -> str | None:
            return next(
                (
                    props[key]
                    for props in (job_props, system_props)
                    for key in keys
                    if props.get(key)
                ),
                None,
            )

        url = get_setting("db.url")
        if url is None:
            raise ValueError("neither the job nor the system sets db.url")
        user = get_setting("user.name") or DEFAULT_USER
        driver_class = get_setting("driver.class") or DEFAULT_DRIVER_CLASS
        return cls(url, user, get_setting(*PASSWORD_KEYS), driver_class)

    def options(self) -> dict[str, str]:
        settings = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "driver": self.driver_class,
        }
        return {name: value for name, value in settings.items() if value is not None}


@dataclass(frozen=True)
class Ranges:
    """Partition a read into ``count`` ranges of ``column``.

    The bounds only determine the partition stride: out-of-range and null values are still read.
    """

    column: str
    lower: int | str
    upper: int | str
    count: int

    @classmethod
    def parse(cls, text: str) -> "Ranges":
        """Parse a string of the form ``column, lower, upper, count``."""
        column, lower, upper, count = (part.strip() for part in text.split(","))
        return cls(column, lower, upper, int(count))


def jdbc_scan(
    spark: SparkSession,
    connection: Connection,
    table: str | None = None,
    query: str | None = None,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Read a table or query result. Filters and projections are pushed down to the database."""
    if bool(table) == bool(query):
        raise ValueError("give exactly one of table and query")
    _validate_identifier_quoting(spark, connection.url)
    # Spark's query option does not support partitioned reads, so pass a subquery as dbtable instead.
    reader = spark.read.format("jdbc").options(
        **connection.options(),
        dbtable=table or f"({query}) job_source",
        fetchsize=_FETCH_SIZE,
    )
    if ranges:
        reader = reader.options(
            partitionColumn=ranges.column,
            lowerBound=ranges.lower,
            upperBound=ranges.upper,
            numPartitions=ranges.count,
        )
    return reader.load()


def _validate_identifier_quoting(spark: SparkSession, url: str) -> None:
    """Raise if the dialect's identifier quoting would make the server return column names instead of values."""
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    if (
        url.lower().startswith(_BACKTICK_ONLY_URLS)
        and dialect.quoteIdentifier("name") != "`name`"
    ):
        raise ValueError(
            "Spark would put column names in double quotes, which this server reads as strings; "
            "register a JdbcDialect that quotes with backticks, or read its tables through Spark's catalog"
        )
