"""Named queries: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` is a warehouse or a directory of `<table>.parquet` datasets, alongside any landed files.
It is read-only: a query that shows the effect of a job runs that job against a scratch warehouse.

Where a query can be expressed in SQL, the matching `*_sql` module provides a DuckDB reference
implementation using the default settings. The tests compare each query with its reference SQL.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spreadscout.queries import (
    books,
    extensions,
    history,
    lists,
    loads,
    streams,
    wallet,
)

# Registry of the public functions defined in these modules, keyed by name.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (books, history, wallet, lists, loads, streams, extensions)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
