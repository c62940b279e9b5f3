"""Reading the input tables of a data folder with their declared types, and keeping intermediate ones."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import schemas
from quarry.session import checkpoint_dir


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order, cast to its types.

    Absent columns become typed NULLs; columns not in the schema are dropped.
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, *by: str) -> DataFrame:
    """``df`` written to the session's shared folder, in a folder for each value of the columns ``by``, and read back.

    This cuts the lineage, survives lost executors, takes less room than a checkpoint, and tells Spark
    the table's size, by which it decides whether a join may send it to every task.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """The posts, tags and arrival-line tables of one data folder, and those of a second site whose data is clean."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return conform(read_table(self.spark, self.data_dir, name), schema)

    @cached_property
    def posts(self) -> DataFrame:
        return self._read("posts", schemas.POSTS_SCHEMA)

    @cached_property
    def tags(self) -> DataFrame:
        return self._read("tags", schemas.TAGS_SCHEMA)

    @cached_property
    def post_xml(self) -> DataFrame:
        return self._read("post_xml", schemas.POST_XML_SCHEMA)

    @cached_property
    def clean_posts(self) -> DataFrame:
        return self._read("clean_posts", schemas.POSTS_SCHEMA)

    @cached_property
    def clean_tags(self) -> DataFrame:
        return self._read("clean_tags", schemas.TAGS_SCHEMA)
