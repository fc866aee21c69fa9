"""Licence detection by sentence matching, in a single pass without a shuffle.

Each sentence with a licence keyword is normalised and mapped to the ids of the patterns it matches.
A licence is detected when the ids in its rule appear consecutively, so a text that reorders,
drops or adds a clause isn't mistaken for the real licence. See German, Manabe and Inoue, "A
sentence-matching method for automatic license identification of source code files", ASE 2010.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.expressions import let
from lodgelens.llm.licence_rules import CATEGORIES, RULEBOOK, Rulebook
from lodgelens.llm.tables import select_texts

UNKNOWN = "unknown"
"""Placeholder id for a sentence that mentions a licence but matches no known pattern."""

_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*\n"


def scan_licences(docs: DataFrame, rulebook: Rulebook = RULEBOOK) -> DataFrame:
    """Return each row's ``doc_id``, ``sentence_ids``, ``licences`` and strictest ``category``.

    Scans the full text. Sentence ids and distinct licences are listed in order of appearance. When
    rules overlap, the earlier rule takes precedence. If no licence matches, the category is
    ``unknown`` when the text has a licence sentence, and ``none`` otherwise (including null and
    empty texts). Rows are processed independently, so duplicates and null ids need no handling.
    """
    strictness = {
        rule.licence: CATEGORIES.index(rule.category) for rule in rulebook.rules
    }
    ranks = F.map_from_arrays(F.lit(list(strictness)), F.lit(list(strictness.values())))
    max_rank = F.array_max(F.transform("licences", lambda licence: ranks[licence]))
    fallback = F.when(F.size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    sentence_ids = let(F.lower("text"), lambda text: _sentence_ids(text, rulebook))
    return (
        select_texts(docs)
        .select("doc_id", sentence_ids.alias("sentence_ids"))
        .withColumn("licences", _apply_rules(F.col("sentence_ids"), rulebook))
        .withColumn(
            "category", F.coalesce(F.get(F.lit(list(CATEGORIES)), max_rank), fallback)
        )
    )


def _sentence_ids(text: Column, rulebook: Rulebook) -> Column:
    def has_keyword(fragment: Column) -> Column:
        return reduce(operator.or_, map(fragment.contains, rulebook.keywords))

    def match_patterns(sentence: Column) -> Column:
        """Return matching pattern ids in text order. A missing full stop can yield several."""
        positions = (
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b{pattern}\b")),
                F.lit(name).alias("id"),
            )
            for name, pattern in rulebook.sentences.items()
        )
        matched_ids = F.sort_array(
            F.filter(F.array(*positions), lambda pos: pos["col1"] > 0)
        )["id"]
        fallback_ids = F.array_compact(
            F.array(F.when(sentence.contains("license"), UNKNOWN))
        )
        return let(
            matched_ids,
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback_ids),
        )

    candidates = F.filter(F.split(text, _SENTENCE_END), has_keyword)
    all_ids = F.flatten(
        F.transform(F.transform(candidates, _normalise_sentence), match_patterns)
    )
    return F.when(has_keyword(text), all_ids).otherwise(F.array())


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = F.regexp_replace(sentence, "[^a-z0-9]+", " ")
    return F.replace(cleaned, F.lit("licenc"), F.lit("licens"))


def _apply_rules(sentence_ids: Column, rulebook: Rulebook) -> Column:
    """Find licences by encoding ids as ``<a><b>`` and replacing each rule match with ``[name]``."""
    sequences = F.lit(
        ["".join(f"<{name}>" for name in rule.sentences) for rule in rulebook.rules]
    )
    replacements = F.lit([f"[{rule.licence}]" for rule in rulebook.rules])
    rewritten = F.aggregate(
        F.arrays_zip(sequences.alias("run"), replacements.alias("name")),
        F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">")),
        lambda acc, rule: F.replace(acc, rule["run"], rule["name"]),
    )
    licences = F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[(.*?)\]"), 1))
    return F.when(F.size(sentence_ids) > 0, licences).otherwise(F.array())
