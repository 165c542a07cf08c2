"""URL filtering with allow/block rules and a blocklist prefiltered by a blocked Bloom filter, in pure Spark SQL."""

import string
from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from swathbook.llm.frames import (
    join_salted,
    pack_rows,
    collect_salts,
    stage_and_free_shuffles,
    unpack_rows,
    with_salt,
)

# A block is one cache line of eight words, and a URL sets one bit in each word of its block (Putze et al., 2007).
BLOCK_WORDS = 8
BITS_PER_URL = 16
# 32 MB of bits, enough for 16 million URLs.
BROADCAST_BLOCKS = 2**19

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = r"\A(?:utm_[a-z]+|fbclid|gclid|msclkid|ref)(?:=|\z)"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class UrlRule(NamedTuple):
    """An allow or block rule for paths that start with ``path`` on a host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = BITS_PER_URL,
    broadcast_blocks: int = BROADCAST_BLOCKS,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching ``rule``, whether it is ``listed``, and the ``verdict``.

    The longest matching rule applies, with ties going to the first. If none matches, a page is blocked when its URL is
    in ``blocklist``, compared after :func:`canonicalize_url`, and allowed otherwise. The host is what follows the
    first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. A null URL, or one without ``://``, has an empty
    host and path and is allowed; as a blocklist entry it is ignored. Duplicate rows are preserved.

    Only the pages that hit the Bloom filter are shuffled, for the exact join, which is salted. The filter is
    broadcast and has at most ``broadcast_blocks`` blocks. A larger blocklist gets fewer than ``bits_per_url``,
    which only sends more false positives to the exact join; neither setting changes a verdict.
    """
    blocked_urls = stage_and_free_shuffles(
        blocklist.select(canonicalize_url("url").alias("canonical")).dropna().distinct()
    )
    blocks = max(
        1,
        min(
            broadcast_blocks,
            ceil(blocked_urls.count() * bits_per_url / (64 * BLOCK_WORDS)),
        ),
    )
    bloom = broadcast(stage_and_free_shuffles(build_bloom_filter(blocked_urls, blocks)))

    probed = probe_bloom_filter(
        pack_rows(pages, canonical=canonicalize_url("url")), bloom, blocks
    )
    negatives = probed.where(~col("possible")).select("row", lit(False).alias("listed"))
    candidates = with_salt(probed.where("possible"), spark_partition_id())
    checked = negatives.union(
        _verify_candidates(stage_and_free_shuffles(candidates), blocked_urls)
    )

    host = _ascii_lower(_extract_url_part("row.url", 1))
    path = _extract_url_part("row.url", 2)
    rule = _match_longest_rule(col("host"), col("path"), rules)
    return unpack_rows(
        checked.withColumns({"host": host, "path": path}),
        host=col("host"),
        path=col("path"),
        rule=rule["name"],
        listed=col("listed"),
        verdict=coalesce(
            rule["verdict"], when(col("listed"), "block").otherwise("allow")
        ),
    )


def canonicalize_url(url: str | Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, user, default port, ``www.``, trailing slashes, index page, tracking parameters and fragment,
    lowercases the host and sorts the remaining parameters.
    """
    host = regexp_replace(
        _ascii_lower(_extract_url_part(url, 1)),
        r"\A(?:[^@]*@)?(?:www\.)?|\.?(?::80|:443)?\z",
        "",
    )
    path = regexp_replace(
        _extract_url_part(url, 2), r"(?<!/)/++(?:index\.html?)?\z", ""
    )
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def build_bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """Build a Bloom filter of the ``canonical`` URLs, with one row of 64-bit words per non-empty ``block``."""
    words = (
        bit_or(_bloom_bit_mask(word)).alias(f"word_{word}")
        for word in range(BLOCK_WORDS)
    )
    return urls.groupBy(_bloom_block_index(blocks).alias("block")).agg(*words)


def probe_bloom_filter(df: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """Add ``possible``, which is true for every ``canonical`` URL in the filter and for a few false positives."""
    all_bits_set = reduce(
        and_,
        (
            col(f"word_{word}").bitwiseAND(_bloom_bit_mask(word)) != 0
            for word in range(BLOCK_WORDS)
        ),
    )
    might_contain = coalesce(isnotnull("canonical") & all_bits_set, lit(False))
    with_block = df.withColumn("block", _bloom_block_index(blocks)).join(
        bloom, "block", "left"
    )
    return with_block.select(*df.columns, might_contain.alias("possible"))


def _bloom_block_index(blocks: int) -> Column:
    return pmod(xxhash64("canonical"), blocks)


def _bloom_bit_mask(word: int) -> Column:
    """Return a URL's single-bit mask for one word of its block, derived from six bits of a second hash."""
    bit_position = shiftrightunsigned(
        xxhash64(lit(1), "canonical"), 6 * word
    ).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), bit_position.cast("int"))


def _verify_candidates(candidates: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Return each candidate's ``row`` and whether it is ``listed``. Each distinct URL is looked up only once."""
    distinct_urls = candidates.groupBy("canonical").agg(collect_salts())
    hits = blocked_urls.join(
        distinct_urls.hint("shuffle_hash"), "canonical"
    ).withColumn("hit", lit(True))
    return join_salted(candidates, hits, ["canonical"], "left").select(
        "row", isnotnull("hit").alias("listed")
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    matches = []
    for verdict, rule_host, rule_path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(rule_path)
        rule = struct(
            lit(rule_host + rule_path).alias("name"), lit(verdict).alias("verdict")
        )
        matches.append(when(is_match, rule))
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _extract_url_part(url: str | Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
