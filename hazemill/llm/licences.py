"""Detect licences by sentence matching (based on German, Manabe and Inoue, 2010).

Text is split into sentences, each sentence is normalised and mapped to the identifiers of known licence
sentences, and the identifier sequence is matched against ordered rules. Everything runs as a single
projection of built-in functions, with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm.licence_rules import (
    FALLBACK_RULE,
    KEYWORDS,
    LEGAL_WORDING_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
)
from hazemill.llm.spans import let
from hazemill.llm.tables import select_id_and_text
from hazemill.operators.frames import with_column_computed_once

# A sentence ends at terminal punctuation followed by whitespace (except after an abbreviation), or at a line
# that is blank or has only comment markers. Other line breaks are ignored because notices are hard-wrapped.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b(?i:v|ver|inc|ltd|corp|e\.g|i\.e)\.)(?=\s)|\n[ \t\r#*/;%-]*+\n"
)
_KEYWORD_PATTERN = f"(?i){'|'.join(KEYWORDS)}"


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " ")
    return F.trim(F.replace(cleaned, F.lit("licence"), F.lit("license")))


def _match_sentence_identifiers(sentence: Column) -> Column:
    """Return the identifiers of the patterns that match a normalised sentence, ordered by match position."""

    def match_pattern(rank: int, name: str, pattern: str) -> Column:
        position = F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b"))
        return F.struct(
            position.alias("position"),
            F.lit(rank).alias("rank"),
            F.lit(name).alias("name"),
        )

    matches = F.array(
        *[
            match_pattern(rank, *entry)
            for rank, entry in enumerate(SENTENCE_PATTERNS.items())
        ]
    )
    return F.sort_array(F.filter(matches, lambda match: match["position"] > 0))["name"]


def _extract_legal_sentences(text: Column) -> Column:
    """Return the normalised `sentence` and its `identifiers` for each sentence that contains a keyword."""
    candidates = F.filter(
        F.split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(_KEYWORD_PATTERN),
    )
    return F.transform(
        F.transform(candidates, _normalise_sentence),
        lambda sentence: F.struct(
            sentence.alias("sentence"),
            _match_sentence_identifiers(sentence).alias("identifiers"),
        ),
    )


def _build_sequence_pattern(rule: str) -> str:
    return "".join(
        f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
        for name in rule.split()
    )


def _apply_licence_rules(identifiers: Column) -> Column:
    """Apply the rules in order, replacing each match with its licence name so later rules cannot match it."""

    def apply_rule(sequence: Column, rule: Column) -> Column:
        return F.regexp_replace(sequence, rule[0], rule[1])

    rules = F.lit(
        [
            [_build_sequence_pattern(rule), f"[{licence}]" if licence else "|"]
            for licence, rule in RULES
        ]
    )
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    matched = F.array_distinct(
        F.regexp_extract_all(
            F.aggregate(rules, sequence, apply_rule), F.lit(r"\[(.+?)\]"), 1
        )
    )
    fallback_licence, fallback_identifier = FALLBACK_RULE
    fallback = F.when(
        F.array_contains(identifiers, fallback_identifier), F.lit([fallback_licence])
    ).otherwise(F.array())
    resolved = let(
        matched,
        lambda licences: F.when(F.size(licences) > 0, licences).otherwise(fallback),
    )
    return F.when(F.size(identifiers) > 0, resolved).otherwise(F.array())


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and its distinct `licences` in order of appearance.

    `sentence_ids` is the identifier sequence the licences were derived from, and `unknown_sentences` lists legal
    wording that matched no pattern. A licence named without a version is reported by its family, such as GPL.

    Null or empty text produces three empty arrays. Rows are independent, so null and duplicate ids pass through.
    """

    def is_unknown(candidate: Column) -> Column:
        return (F.size(candidate["identifiers"]) == 0) & candidate["sentence"].rlike(
            rf"\b(?:{LEGAL_WORDING_PATTERN})\b"
        )

    parsed_docs = with_column_computed_once(
        select_id_and_text(docs), "found", _extract_legal_sentences(F.col("text"))
    )
    identifiers = F.flatten("found.identifiers")
    return parsed_docs.select(
        "doc_id",
        _apply_licence_rules(identifiers).alias("licences"),
        identifiers.alias("sentence_ids"),
        F.filter("found", is_unknown)["sentence"].alias("unknown_sentences"),
    )
