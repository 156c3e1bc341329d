"""Test hosted model calls using fake models and replies."""

import json
import re
import threading
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from namesake import (
    HostedEmbedder,
    to_documents,
)
from namesake.operators.verdicts import parse_replies
from tests.awkward_data import verdict
from tests.support import rows


def test_replies_are_parsed_strictly(spark):
    def make_reply(raw_id: str) -> str:
        return verdict(document_id="?").replace('"?"', raw_id)

    expected = [
        (make_reply("7"), 7, None),
        (make_reply("7.000"), 7, None),
        (make_reply('"7"'), 7, None),
        (make_reply("1.2e8"), 120_000_000, None),
        (make_reply(f"{2**63 - 1}.0"), 2**63 - 1, None),
        (make_reply(str(2**63)), None, "bad_field"),
        (make_reply("7.0000000000000000001"), None, "bad_field"),
        (make_reply("1e999"), None, "bad_field"),
        (make_reply("[7]"), None, "bad_field"),
        (make_reply("NaN"), None, "not_json"),
        (verdict(similarity_score="0.8"), None, "bad_field"),
        (verdict(confidence_score=-0.1), None, "out_of_range"),
        (verdict().replace('"', "'"), None, "not_json"),
        (verdict() + "]", None, "not_json"),
        (verdict() + ', "x"', None, "not_json"),
        ('{"a":' * 5000 + "1" + "}" * 4999, None, "not_json"),
        (
            make_reply('7, "extra": {"a": 1, "a": 2}, "extra": 3, "marker": [4]'),
            7,
            None,
        ),
        (make_reply('7, "extra": "a\nb"'), None, "not_json"),
        (make_reply('7, "extra": [1,]'), None, "not_json"),
        (make_reply("07"), None, "not_json"),
        (make_reply("null"), None, "bad_field"),
        ("{}", None, "bad_field"),
        (None, None, "no_reply"),
    ]
    replies_df = spark.createDataFrame([case[:1] for case in expected], "reply string")
    assert rows(
        parse_replies(replies_df).select("reply", "document_id", "error")
    ) == rows(expected)


def test_wrong_embedding_dimension_fails_job(spark):
    embedder = HostedEmbedder(
        "short", 8, lambda: lambda texts: np.ones((len(texts), 4))
    )
    with pytest.raises(Exception, match="8 finite numbers"):
        embedder.embed(spark.range(1).withColumn("content", F.lit("acme")))
