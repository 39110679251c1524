"""Build small collections from JSON documents written in the tests (made-up data)."""

from __future__ import annotations

import json

from tankobon.sources.schemas import COLLECTIONS


def docs(spark, name: str, rows: list[dict]):
    lines = [json.dumps(r) for r in rows]
    return spark.read.schema(COLLECTIONS[name]).json(spark.sparkContext.parallelize(lines, 2))
