import re

import pytest
from pyspark.sql.functions import format_string

from swathbook.llm.url_filter import UrlRule, build_bloom_filter, probe_bloom_filter
from tests.builders import make_df

RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
]


def make_urls_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(64_000).withColumn(
        "canonical", format_string("a.example/%d", "id")
    )
    matched_df = probe_bloom_filter(
        df, build_bloom_filter(df.where("id < 3200"), blocks=100), blocks=100
    ).where("possible")
    assert (
        matched_df.where("id < 3200").count() == 3_200
        and matched_df.count() < 3_200 + 200
    )
