"""Regex-based generators of candidate PII spans, and the features used to score the candidates."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    flatten,
    floor,
    get,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from swathbook.llm.frames import let

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 32

# Context keywords for each PII kind, followed by keywords that indicate non-PII numbers.
CONTEXT_CUE_PATTERNS = (
    "e-?mail|mail|write|contact|reach|from",
    "ip|ipv6|host|client|server|address|login|connect\\w*",
    "card|visa|mastercard|amex|credit|debit|paid|expir\\w+|cvv",
    "phone|tel|telephone|call|mobile|cell|fax|ring|dial|text",
    "version|order|invoice|isbn|serial|tracking|ticket|id|part|section|build|total|price|date|score\\w*|hash",
)
# In order: date, card issuer prefix, North American phone number, dialling prefix, thousands separators,
# bracketed "at", spelled-out "dot", common top-level domain, and IPv6 address.
FORMAT_PATTERNS = (
    r"\A(?:(?:19|20)\d\d[-./][01]\d[-./][0-3]\d|[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d)",
    r"\A(?:4|5[1-5]|2[2-7]|3[047]|6011|65)",
    r"\A\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}\z",
    r"\A\(?[+0]",
    r"\A[1-9]\d{0,2}(?:[ .]\d{3}){1,6}\z",
    r"(?i)[\[({]at[\])}]",
    r"(?i)\bdot\b",
    r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)\z",
    r"\A[23fF]\p{XDigit}{3}:",
)
# Character classes whose counts within a span are used as features.
CHARACTER_CLASSES = ("0-9", "A-Za-z", " ", ".", "\\-", "()", ":", "/", "@")

_OCTET = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_AT = r"(?: ?[\[({](?:at|AT)[\])}] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT|\.) |\.)"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        regexp_extract_all(reverse(digits), lit("[0-9]"), 0),
        lambda digit, i: when(i % 2 == 1, get(doubled, digit.cast("int"))).otherwise(
            digit.cast("int")
        ),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def _is_card_number(span: Column) -> Column:
    return length(_extract_digits(span)).between(16, 19) & (
        luhn_sum(_extract_digits(span)) % 10 == 0
    )


class CandidateGenerator(NamedTuple):
    """A rule that extracts the leftmost, non-overlapping matches of ``pattern`` as candidate spans.

    It only runs on texts that match the prefilter regex ``needs``. ``is_certain`` checks whether a match is
    confirmed as PII by its format alone.
    """

    kind: str
    needs: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda span: lit(False)


# Lookbehinds and possessive quantifiers keep matching linear-time and avoid stack overflows on very long runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"\.\d",
        r"(?<!\d)\d++(?:\.\d++){3}",
        lambda span: span.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"),
    ),
    CandidateGenerator("card", r"\d", r"\d(?:[ -]?\d){12,}+", _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+\d",
        r"\+\d[ ().\d-]+\d",
        lambda span: length(_extract_digits(span)).between(8, 15),
    ),
    CandidateGenerator(
        "email",
        r"[\[({ ](?:at|AT|@)(?:[\])}]| [\w-]++(?:\.\w| dot | DOT | \. ))",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT}(?:[A-Za-z0-9-]++{_DOT}){{1,5}}[A-Za-z]{{2,}}+",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"\d{4}",
        r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    ),
    CandidateGenerator(
        "phone", r"\d\d", r"(?<!\w)\(?\d(?:[ ()./-]{0,2}\d){6,14}(?!\w)"
    ),
)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with doubling strides; appending one element at a time would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    return let(
        values,
        lambda array: aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        ),
    )


def find_candidate_spans(text: Column) -> Column:
    """Return the candidate spans from all generators. Spans may overlap.

    Each has a ``kind``, ``start`` and ``end`` offsets, a ``certain`` flag, the matched text as ``span``, and the
    context ``before`` and ``after`` it.
    """
    candidates = (
        when(text.rlike(generator.needs), _find_matches(text, generator))
        for generator in CANDIDATE_GENERATORS
    )
    return flatten(array_compact(F.array(*candidates)))


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find a generator's matches. Spark exposes no match offsets, so they are prefix sums of match and gap lengths."""

    def build_candidates(spans: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            span = get(spans, i)
            return struct(
                lit(generator.kind).alias("kind"),
                (end - length(span)).alias("start"),
                end.alias("end"),
                generator.is_certain(span).alias("certain"),
                span.alias("span"),
                right(get(gaps, i), lit(CONTEXT_CHARACTERS)).alias("before"),
                left(get(gaps, i + 1), lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        segment_lengths = transform(
            spans, lambda span, i: length(get(gaps, i)) + length(span)
        )
        return transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x), build_candidate
        )

    def locate_matches(spans: Column) -> Column:
        return when(
            size(spans) > 0,
            let(
                split(text, generator.pattern),
                lambda gaps: build_candidates(spans, gaps),
            ),
        )

    return let(regexp_extract_all(text, lit(generator.pattern), 0), locate_matches)


def features(candidate: Column) -> Column:
    """Build an integer feature vector from a candidate's format and context."""
    span = candidate["span"]
    before = candidate["before"]
    after = candidate["after"]
    feature_columns = [
        *(candidate["kind"] == kind for kind in PII_KINDS),
        length(span),
        luhn_sum(span) % 10 == 0,
        *(
            regexp_count(span, lit(f"[{char_class}]"))
            for char_class in CHARACTER_CLASSES
        ),
        *(span.rlike(pattern) for pattern in FORMAT_PATTERNS),
        *(
            context.rlike(rf"(?i)\b(?:{cues})\b")
            for cues in CONTEXT_CUE_PATTERNS
            for context in (before, after)
        ),
        before.rlike(r"[\w#$€=/]\z"),
        after.rlike(r"\A(?:[\w%€/]|[ .,:-]\d)"),
    ]
    return F.array(*(feature.cast("int") for feature in feature_columns))
