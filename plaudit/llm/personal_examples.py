"""Generate synthetic training examples for the PII detector when no hand-labelled data is available.

All values are randomly generated. Half are PII and half are hard negatives with similar formats. Many
examples of both classes have no preceding context keyword, so the detector learns which cases are ambiguous.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from plaudit.functions.draws import DEFAULT_SEED
from plaudit.llm.kernels.personal_spans import CONTEXT_KEYWORDS, KINDS
from plaudit.session import ship_package

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_ANNOTATED_SCHEMA = pa.schema({"text": pa.string(), "spans": SPANS_TYPE})

# Template placeholders: each key expands to a random character from its alphabet, and "~" to a random word.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "*": "0123456789abcdef",
    "!": "0123456789ABCDEF",
    "^": string.ascii_uppercase + string.digits,
    "?": string.ascii_letters + string.digits,
}
_PII_FORMATS = {
    "email": (
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~## at ~ dot net",
        "~[AT]~[DOT]de",
        "~ at ~ dot ~ dot fr",
    ),
    "ip": (
        "2***" + ":****" * 7,
        "2***:***::****:****",
        "2***:****:0:*:***:****:*:***",
        "fe80::****",
    ),
    "card": (
        "%###############",
        "%###.####.####.####",
        "%### #### #### ####",
        "%###-####-####-####",
    ),
    "phone": (
        *("(%##) %##-####", "%##-%##-####", "%##.%##.####", "0# ## ## ## ##"),
        *("0##/%######", "%## ### ####", "%#########"),
    ),
    "ssn": ("%##-##-####", "###-##-####", "%## ## ####", "%########"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 ^^^^ #### #### #### ##",
    ),
    "secret": (
        *("*" * 40, "*" * 32, "!" * 40, "?" * 24, "?" * 48),
        *("AKIA" + "^" * 16, "ghp_" + "?" * 36, "sk-" + "?" * 32),
    ),
}
_NON_PII_FORMATS = (
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "1#/0%/20##",
        "19##-20##",
        "1#:3#:4#",
        "**:**:**:**:**:**",
        "%# ### ###",
        "%##.##",
    ),
    *(
        "%#.######",
        "978-#-###-#####-#",
        "978##########",
        "1#########",
        "%########",
        "%#########",
        "%####-####",
    ),
    *(
        "################",
        "#### #### #### ####",
        "## ## ## ##",
        "%##-#######-#######",
        "%##.###.##.###",
        "%#.##.###",
    ),
    *(
        "*" * 40,
        "*" * 32,
        "*" * 64,
        "********-****-4***-****-************",
        "~_~_~_##",
        "~-~-~-20##",
    ),
    *("XY##" + "^" * 16, "~ at ~.~ ##", "~ at 1#.3#"),
)
_KEYWORD_SEPARATORS = (
    " ",
    ": ",
    " = ",
    ' = "',
    "=",
    " is ",
    " number ",
    " no. ",
    " me at ",
    '": "',
)
_SUFFIXES = (" ", ". ", ", ", '" ', "\n", " ##/## ")
_KEYWORD_PROBABILITY = 0.6


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(text, spans)`` rows of short texts, each with one generated value and its span if it is PII."""
    ship_package(spark)

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                _generate_example(Random(f"{seed}:{row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(examples, _ANNOTATED_SCHEMA)

    return spark.range(n_examples).mapInArrow(
        generate_batches, from_arrow_schema(_ANNOTATED_SCHEMA)
    )


def _generate_example(rng: Random) -> dict:
    kind = rng.choice(KINDS) if rng.random() < 0.5 else None
    value = _fill_template(
        rng.choice(_PII_FORMATS[kind] if kind else _NON_PII_FORMATS), rng
    )
    value = {"card": _with_luhn_digit, "iban": _with_iban_digits}.get(kind, str)(value)
    prefix = _fill_template("~ " * rng.randrange(7), rng)
    if rng.random() < _KEYWORD_PROBABILITY:
        keyword = rng.choice(CONTEXT_KEYWORDS[KINDS.index(kind) if kind else -1])
        prefix += rng.choice((str.lower, str.title, str.upper))(keyword) + rng.choice(
            _KEYWORD_SEPARATORS
        )
    else:
        prefix += _fill_template(
            rng.choice(
                (
                    "",
                    "",
                    "",
                    "%### ",
                    f"{rng.choice(rng.choice(CONTEXT_KEYWORDS))} ~ ~ ~ ",
                )
            ),
            rng,
        )
    suffix = _fill_template(rng.choice(_SUFFIXES) + "~ " * rng.randrange(4), rng)
    spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return {"text": prefix + value + suffix, "spans": spans}


def _fill_template(template: str, rng: Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, template))


def _with_luhn_digit(number: str) -> str:
    digits = [int(character) for character in number[:-1] if character.isdigit()]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::-2]) + sum(
        digits[-2::-2]
    )
    return f"{number[:-1]}{-total % 10}"


def _with_iban_digits(account: str) -> str:
    rotated = (account[4:] + account[:4]).replace(" ", "")
    remainder = int("".join(str(int(character, 36)) for character in rotated)) % 97
    return f"{account[:2]}{98 - remainder:02}{account[4:]}"
