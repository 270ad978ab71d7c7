"""Entry points for running the library's jobs and reports on a folder of tables.

Each query takes a SparkSession and either a lake root or a folder containing ``tracked_assets``,
``snapshot_payloads``, ``range_payloads``, ``bronze_live`` and ``bronze_history`` as Parquet. Queries
that write data use a scratch lake and never modify the input folder. Where the result can be
expressed in plain SQL, the ``<NAME>_SQL`` constant next to the query holds a DuckDB reference
implementation, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricelake.queries import (
    analytics,
    learning,
    monitoring,
    serving,
    steps,
    streaming,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = (serving, streaming, monitoring, analytics, learning, steps)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
