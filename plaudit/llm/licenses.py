"""Recognizing licence statements by their sentences (German, Manabe and Inoue 2010), with built-in functions alone.

A text is split into sentences, and each is normalized, so that case, punctuation, comment markers and line
breaks don't matter. Known sentences become identifiers and the others are passed over. Ordered rules then
match runs of identifiers. A rule uses up what it matches, so three-clause BSD is not also two-clause BSD.
All of this is one projection: nothing is shuffled, and texts without a keyword are not even split.

Null and empty texts state no licence. Each row is judged alone, so repeated rows and null ids pass through.
"""

from __future__ import annotations

import functools
import json
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.license_catalog import CATEGORIES, STANDARD_CATALOG, UNKNOWN, Catalog

# A sentence ends at a full stop before white space, but not in "v. 2.0", or at an empty line.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*+\n"


def scan_licenses(docs: DataFrame, catalog: Catalog = STANDARD_CATALOG) -> DataFrame:
    """``(doc_id, sentence_ids, licenses, category)`` for each document.

    ``sentence_ids`` are in the order of the text, and ``licenses`` are distinct and sorted. ``category`` is the
    most restrictive of theirs, ``unknown`` if there are known sentences but no rule fits, and else null.
    """
    identified = docs.select(
        "doc_id", _extract_sentence_ids(F.col("text"), catalog).alias("sentence_ids")
    )
    matched = identified.withColumn(
        "rules", _match_rules(F.col("sentence_ids"), catalog)
    )
    strictest = F.get(F.array_intersect(F.lit(list(CATEGORIES)), "rules.category"), 0)
    return matched.select(
        "doc_id",
        "sentence_ids",
        F.array_sort(F.array_distinct("rules.license")).alias("licenses"),
        F.coalesce(strictest, F.when(F.size("sentence_ids") > 0, UNKNOWN)).alias(
            "category"
        ),
    )


def _extract_sentence_ids(text: Column, catalog: Catalog) -> Column:
    def has_keyword(lowered: Column) -> Column:
        return functools.reduce(
            operator.or_, (lowered.contains(keyword) for keyword in catalog.keywords)
        )

    def normalized(sentence: Column) -> Column:
        return F.trim(
            F.replace(
                F.regexp_replace(sentence, "[^a-z0-9]+", " "),
                F.lit("licenc"),
                F.lit("licens"),
            )
        )

    def identifiers(sentence: Column) -> Column:
        """Lines without a full stop run together, so one sentence may hold several."""
        places = (
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
                F.lit(name).alias("name"),
            )
            for name, pattern in catalog.sentences.items()
        )
        return F.sort_array(F.filter(F.array(*places), lambda place: place["at"] > 0))[
            "name"
        ]

    # As the element of an array, the text is lower-cased once and not once for each keyword.
    relevant = F.filter(F.array(F.lower(text)), has_keyword)
    sentences = F.filter(
        F.flatten(F.transform(relevant, lambda whole: F.split(whole, _SENTENCE_END))),
        has_keyword,
    )
    return F.flatten(F.transform(F.transform(sentences, normalized), identifiers))


def _match_rules(sentence_ids: Column, catalog: Catalog) -> Column:
    def bracketed(names: Column) -> Column:
        return F.concat(F.lit("<"), F.array_join(names, "><"), F.lit(">"))

    def apply(state: Column, rule: Column) -> Column:
        run = bracketed(rule["sequence"])
        rest = F.replace(state["rest"], run, F.lit("|"))
        rules = F.array_append(state["rules"], rule)
        return F.when(
            state["rest"].contains(run),
            F.struct(rest.alias("rest"), rules.alias("rules")),
        ).otherwise(state)

    listed = json.dumps(
        [rule._asdict() | {"sequence": rule.sequence.split()} for rule in catalog.rules]
    )
    rules = F.from_json(
        F.lit(listed),
        "array<struct<sequence array<string>, license string, category string>>",
    )
    no_rules = F.slice(rules, 1, 0)
    start = F.struct(bracketed(sentence_ids).alias("rest"), no_rules.alias("rules"))
    return F.when(
        F.size(sentence_ids) > 0, F.aggregate(rules, start, apply)["rules"]
    ).otherwise(no_rules)
