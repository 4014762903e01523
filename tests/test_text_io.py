import os

import pytest
from pyspark.sql import functions as F


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_white_space_of_any_kind_is_trimmed(spark):
    from marquee.operators.cleaning import clean_zip, trimmed
    df = spark.createDataFrame([("\t A  b\n\u3000", "\t01234\r")], "title string, zip string")
    assert tuple(df.select(trimmed(F.col("title")), clean_zip("zip")).first()) == ("A  b", "01234")
