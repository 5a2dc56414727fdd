"""JDBC connection settings. The driver JAR must be on Spark's classpath."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import quote

# Without a fetch size, the PostgreSQL driver buffers the entire result set in the reading task.
FETCH_SIZE = 10_000

POSTGRES_CONNECT_TIMEOUT_SECONDS = 10


@dataclass(frozen=True)
class Connection:
    """A JDBC connection defined by its URL and driver class. Secrets are excluded from `repr`.

    Attributes:
        options: Additional options for Spark's JDBC source or the JDBC driver.
        name_quote: The database's identifier quote character.
    """

    url: str = field(repr=False)
    jdbc_class: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    name_quote: str = '"'

    def properties(self) -> dict[str, str]:
        """Return the JDBC connection properties for Spark, excluding the URL."""
        settings = {
            "driver": self.jdbc_class,
            "user": self.user,
            "password": self.password,
            "fetchsize": str(FETCH_SIZE),
            **self.options,
        }
        return {name: value for name, value in settings.items() if value is not None}

    def quoted(self, column: str) -> str:
        """Quote and escape a column name for this database's SQL dialect."""
        quote_char = self.name_quote
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char


def postgres(
    host: str,
    database: str,
    user: str,
    password: str,
    port: int = 5432,
    *,
    connect_timeout: int = POSTGRES_CONNECT_TIMEOUT_SECONDS,
    options: Mapping[str, str] | None = None,
) -> Connection:
    """Create a PostgreSQL `Connection`. Connecting times out after `connect_timeout` seconds."""
    url = f"jdbc:postgresql://{host}:{port}/{quote(database, safe='')}"
    timeouts = dict.fromkeys(("connectTimeout", "loginTimeout"), str(connect_timeout))
    return Connection(
        url, "org.postgresql.Driver", user, password, {**timeouts, **(options or {})}
    )


def sql_server(
    host: str,
    database: str,
    user: str,
    password: str,
    port: int = 1433,
    encrypt: bool = True,
    *,
    trust_certificate: bool = False,
    connect_timeout: int | None = None,
    options: Mapping[str, str] | None = None,
) -> Connection:
    """Create a SQL Server `Connection`.

    `trust_certificate` accepts a self-signed certificate and keeps the connection encrypted,
    whereas `encrypt=False` encrypts only the login. `connect_timeout` is in seconds.
    """
    if not re.fullmatch(r"\w+", database):
        database = "{" + database.replace("}", "}}") + "}"
    url = f"jdbc:sqlserver://{host}:{port};databaseName={database};encrypt={str(encrypt).lower()}"
    if trust_certificate or not encrypt:
        url += ";trustServerCertificate=true"
    timeouts = {} if connect_timeout is None else {"loginTimeout": str(connect_timeout)}
    jdbc_class = "com.microsoft.sqlserver.jdbc.SQLServerDriver"
    return Connection(url, jdbc_class, user, password, {**timeouts, **(options or {})})


CONNECTION_FACTORIES = {"postgres": postgres, "sqlserver": sql_server}


def create_connection(kind: str, **settings: Any) -> Connection:
    """Create a `Connection` for a database type given in configuration or on the command line."""
    if kind not in CONNECTION_FACTORIES:
        raise ValueError(
            f"Unknown database {kind!r}; choose one of {', '.join(CONNECTION_FACTORIES)}"
        )
    return CONNECTION_FACTORIES[kind](**settings)
