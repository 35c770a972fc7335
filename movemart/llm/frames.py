"""Helpers that prevent name collisions between input columns and an operator's working columns."""

from pyspark.sql import DataFrame

from movemart.functions.columns import named_columns
from movemart.llm.expressions import quoted


def set_aside(docs: DataFrame, /, **working_exprs: str) -> DataFrame:
    """Alias all input columns to collision-free names and add ``working_exprs`` as columns."""
    return docs.select(*named_columns(**get_passthrough_aliases(docs), **working_exprs))


def get_passthrough_aliases(docs: DataFrame) -> dict[str, str]:
    """Map each alias used by ``set_aside`` to the quoted name of its input column."""
    return {f"_aside_{index}": quoted(name) for index, name in enumerate(docs.columns)}


def restore_columns(
    df: DataFrame, docs: DataFrame, /, **result_exprs: str
) -> DataFrame:
    """Restore the columns of ``docs`` and add ``result_exprs``, replacing same-named columns."""
    passthrough = {
        name.lower() if name.lower() in result_exprs else name: alias
        for name, alias in zip(docs.columns, get_passthrough_aliases(docs), strict=True)
    }
    columns = passthrough | result_exprs
    return df.selectExpr(*columns.values()).toDF(*columns)


def expand_struct(df: DataFrame, struct_expr: str) -> DataFrame:
    """Expand an expensive struct into columns so that downstream filters do not recompute it."""
    return df.selectExpr("*", f"inline(array({struct_expr}))")
