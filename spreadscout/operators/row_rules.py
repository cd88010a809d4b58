"""User-defined row-level rules with a declared output schema."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RowRule = Callable[..., Mapping[str, Column] | Column]


def apply_row_rule(
    df: DataFrame, rule: RowRule, inputs: Sequence[str], outputs: StructType | str
) -> DataFrame:
    """Apply `rule` to the `inputs` columns and add the columns declared in `outputs`.

    The rule is called once, with one column per input, and returns a dict of columns or a struct
    column. Rules built from Spark expressions run natively. Rules that need Python can be
    implemented as a `pandas_udf` that returns a struct.
    """
    schema = StructType.fromDDL(outputs) if isinstance(outputs, str) else outputs
    result = rule(*map(F.col, inputs))
    return df.withColumns(
        {field.name: result[field.name].cast(field.dataType) for field in schema}
    )
