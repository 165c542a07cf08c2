"""Synthetic sentences for training a span model when no annotated text is available.

Annotated PII is still PII, so few teams can retain it. All values here are synthetic.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    get,
    length,
    lit,
    ltrim,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from swathbook.llm.frames import let
from swathbook.llm.pii.candidates import luhn_sum

# Value templates per kind. "#" is a digit, "%" a hex digit, "~" a few letters and "!" the Luhn check digit.
VALUE_TEMPLATES = {
    "email": [
        "~.~~@~~.com",
        "~~##@~.~~.org",
        "~~ [at] ~~ [dot] com",
        "~.~~(at)~~(dot)de",
        "~~[at]~~~.net",
        "~ {at} ~~.~",
        "~~## at ~~ dot org",
        "~~ AT ~ DOT ~~ DOT edu",
        "~~ at ~~~ dot com",
        "~~ @ ~~ . fr",
    ],
    "ip": [
        "1##.1##.#.##",
        "##.##.1##.#",
        "2001:db8:%%%%:%%:%%%%:%:%%%:%%%%",
        "2a0#:%%%%::%%",
        "fe80::%%%%:%%%:%%%%",
    ],
    "card": [
        "4##############!",
        "51## #### #### ###!",
        "4###-####-####-###!",
        "4###.####.####.###!",
        "37############!",
        "34## ###### ####!",
        "37## ###### ####!",
    ],
    "phone": [
        "+1 (###) 555-####",
        "+4# ## ########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
        "(0##) #######",
    ],
    "other": [
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/1#/20##",
        "20##-0#-2# 1#",
        "19##-20##",
        "978-#-###-#####-#",
        "978##########",
        "1# ### ###",
        "2.###.###.###",
        "3.#########",
        "1#######",
        "17########",
        "16###########",
        "################",
        "9#################",
        "## ## # ### ## ##",
        "1#.#.1####.####",
        "1#:##:##",
        "%%:%%:%%",
        "%%%a#############f%%%%%%",
        "~~ at ~~~.com",
        "~~ at ~~.~~",
        "~~ at www.~~.org",
    ],
}
# Context phrases that may precede a value, per kind.
CONTEXT_PREFIXES = {
    "email": ["Write to", "E-mail:", "You can reach me under", "Contact", "From:"],
    "ip": ["Login by", "client IP", "The host is", "connected to", "address"],
    "card": ["Card number:", "I paid with", "Visa", "Amex", "credit card"],
    "phone": ["Call me on", "Tel.", "Phone:", "mobile", "Fax", "call"],
    "other": [
        "Order",
        "Version",
        "ISBN",
        "Invoice no.",
        "Tracking id",
        "Date:",
        "a total of",
        "serial",
        "scores",
    ],
}
FILLERS = [
    "",
    "and so",
    "This is",
    "see",
    "we got",
    "of the",
    "It was there,",
    "for now",
    "thanks",
]

_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "~": ["a", "o", "ki", "lu", "mer", "son", "tran", "berg"],
}


def generate_training_examples(spark: SparkSession, count: int = 4_000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and ``spans``, each with a PII value or a hard negative."""

    def choose_by_hash(options: Column, salt: str | Column) -> Column:
        return get(options, pmod(xxhash64("id", lit(salt)), size(options)).cast("int"))

    def lookup_by_kind(options_by_kind: dict[str, list[str]]) -> Column:
        return create_map(
            *(lit(part) for entry in options_by_kind.items() for part in entry)
        )[col("kind")]

    def fill_placeholder(symbol: Column, i: Column) -> Column:
        choices = (
            when(symbol == placeholder, choose_by_hash(lit(list(alphabet)), i))
            for placeholder, alphabet in _ALPHABETS.items()
        )
        return coalesce(*choices, symbol)

    def fill_check_digit(value: Column) -> Column:
        digit = pmod(-luhn_sum(replace(value, lit("!"), lit("0"))), 10)
        return replace(value, lit("!"), digit.cast("string"))

    kind = choose_by_hash(lit([*VALUE_TEMPLATES, "other", "other"]), "kind")
    value = let(
        array_join(
            transform(
                split(choose_by_hash(lookup_by_kind(VALUE_TEMPLATES), "shape"), ""),
                fill_placeholder,
            ),
            "",
        ),
        fill_check_digit,
    )
    prefix = ltrim(
        concat(
            choose_by_hash(
                concat(lookup_by_kind(CONTEXT_PREFIXES), lit(FILLERS)), "lead-in"
            ),
            lit(" "),
        )
    )
    parts = (
        spark.range(count)
        .withColumn("kind", kind)
        .withColumns({"lead_in": prefix, "value": value})
    )

    start = length("lead_in")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts.select(
        concat(
            "lead_in",
            "value",
            choose_by_hash(lit([" ", ". ", ", "]), "stop"),
            choose_by_hash(lit(FILLERS), "end"),
        ).alias("text"),
        when(col("kind") != "other", array(span)).alias("spans"),
    )
