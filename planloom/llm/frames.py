"""Helpers for adding result columns to a corpus while preserving its other columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, expr, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from planloom.operators.joins import skew_join
from planloom.session import configure_session

# Text sanitized for Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD.
TEXT = "make_valid_utf8(coalesce(text, ''))"

# Hash of id and text. Distinguishes rows with null or duplicate ids, and rows with duplicate text.
ROW_KEY = (
    "unhex(md5(concat(coalesce(CAST(doc_id AS STRING), ''), ' ', coalesce(text, ''))))"
)

# Keep batches small, because a task's intermediate arrays are many times the batch size.
BATCH_BYTES = 2 * 2**20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Configure the session of ``df`` to flush an Arrow batch once it reaches ``BATCH_BYTES``."""
    session = configure_session(df.sparkSession)
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name."""
    field_names = df.schema[column].dataType.names
    return df.withColumns({name: col(column)[name] for name in field_names}).drop(
        column
    )


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, Sequence]],
    schema: str,
    inputs: Sequence[str] = (TEXT,),
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` returns by name for each batch of ``inputs``.

    Only the inputs are serialized to Python, as Arrow arrays. Each task has its own copy of
    ``compute``, so it can keep state across batches.
    """
    result_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @arrow_udf(result_type)
    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = compute(*batch.flatten())
            arrays = [pa.array(columns[field.name], field.type) for field in fields]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in explode() so that pushing down a later filter does not evaluate it twice.
    result_expr = explode(array(evaluate(struct(*map(expr, inputs)))))
    result_col = temp_column_name()
    return flatten_struct(
        limit_arrow_batch_size(df).select("*", result_expr.alias(result_col)),
        result_col,
    )


def with_lookup_columns(
    df: DataFrame, key: str, results: DataFrame, **defaults: str
) -> DataFrame:
    """Left join ``results`` to ``df``, matching its unique first column to the ``key`` expression.

    The join is null-safe. Unmatched rows get the ``defaults``, or null where none is given.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    lookup_key, *value_cols = results.columns
    lookup = results.select(
        col(lookup_key).alias(key_col), struct(*value_cols).alias(result_col)
    )
    joined = skew_join(
        df.withColumn(key_col, expr(key)), lookup, [key_col], "left", nulls_match=True
    )
    fill_exprs = {
        column: coalesce(column, expr(sql)) for column, sql in defaults.items()
    }
    return flatten_struct(joined.drop(key_col), result_col).withColumns(fill_exprs)


def apply_with_passthrough(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ``input_cols`` and return the original columns of ``df``.

    The transform may filter, duplicate or modify rows. All other columns pass through under
    temporary names, so columns added by ``transform`` cannot overwrite them.
    """
    aliases = [
        name if name in input_cols else temp_column_name() for name in df.columns
    ]
    return transform(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)
