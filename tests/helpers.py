"""Builders of small message and line tables for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans.inputs import with_json

ENVELOPE = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def messages(spark: SparkSession, topic: str, values: list, partition: int = 0) -> DataFrame:
    base = dt.datetime(2026, 6, 1)
    rows = [
        (topic, partition, i, base + dt.timedelta(seconds=i), None, None if v is None else v.encode("utf-8"))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def parsed(spark: SparkSession, topic: str, values: list) -> DataFrame:
    return with_json(messages(spark, topic, values))


def lines(spark: SparkSession, values: list, file_name: str = "f.1") -> DataFrame:
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)], "file_name string, line_no long, line string")
