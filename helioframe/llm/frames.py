"""Column expressions and DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.llm.words import CHUNK_BYTES

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    With the 64 MB default, every running task buffers several times that amount off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(CHUNK_BYTES))


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def text_key(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join key independent of row ids."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def deduplicate_texts(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per ``text_key`` with its ``text`` and number of ``copies``, using map-side aggregation."""
    text = text_or_empty(text_col)
    keyed = df.select(text_key(text).alias("text_key"), text.alias("text"))
    return keyed.groupBy("text_key").agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside an array function."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any existing columns with the same names.

    The struct goes through ``explode`` so that a downstream filter on one of its fields does not re-evaluate it.
    """
    temp_col = unique_column_name(df, "record")
    exploded = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def add_group_row_numbers(
    df: DataFrame, group_col: str, key_cols: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, ordered by a hash of ``key_cols``.

    The leading hash bits split each group into roughly as many buckets as there are shuffle partitions. Buckets are
    numbered in parallel and then offset by the sizes of the preceding buckets, so no task holds a whole group and
    the result does not depend on the bucketing. ``group_col`` must not contain nulls.
    """
    bucket = unique_column_name(df, "slice")
    offset = unique_column_name(df, "before")
    row_hash = F.xxhash64(*key_cols)
    bucket_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    bucketed = df.withColumn(bucket, F.shiftright(row_hash, 64 - bucket_bits))
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(group_col).orderBy(bucket)
    )
    offsets = bucketed.groupBy(group_col, bucket).agg(
        (running_count - F.count("*")).alias(offset)
    )
    rank = F.row_number().over(
        Window.partitionBy(group_col, bucket).orderBy(row_hash, *key_cols)
    )
    return (
        bucketed.join(offsets, [group_col, bucket])
        .withColumn(name, F.col(offset) + rank - 1)
        .drop(bucket, offset)
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object along with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. Broadcasts use plain pickle, which only serializes classes by reference."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
