"""Readers and writers on files written by the tests themselves."""

import csv
import os
from pyspark.sql import types as T
from tidemark.operators.clean import map_columns


def test_map_columns_projects_onto_a_typed_schema(spark):
    df = spark.createDataFrame([("7", "x")], "id string, name string")
    schema = T.StructType(
        [T.StructField("CustomerId", T.LongType()), T.StructField("Name", T.StringType()), T.StructField("DeletedAt", T.StringType())]
    )
    out = map_columns(df, {"id": "CustomerId", "name": "Name"}, schema)
    assert out.schema == schema and tuple(out.first()) == (7, "x", None)
