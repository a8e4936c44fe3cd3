"""The CSV round trip, on small made-up rows."""

from __future__ import annotations

import uuid

from homesift.session import shared_folder
from homesift.sources import files


def test_csv_returns_every_text_unchanged(spark):
    texts = [None, "", '""', 'say "hi", twice', "a,b", "naïve café", "two\nlines", "  outer spaces  ", "null", "\\N", "\\"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, body string")
    back = files.csv_roundtrip(df, f"{shared_folder(spark)}/csv-{uuid.uuid4().hex}")
    assert dict(map(tuple, back.collect())) == dict(enumerate(texts))
