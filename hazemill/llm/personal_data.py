"""Redact personal data and the terms that disclose it (based on Sánchez and Batet, 2016).

Regular expressions detect the protected entities: email and IP addresses, card and phone numbers. A term
discloses an entity if their pointwise mutual information over the corpus is at least the entity's information
content divided by `alpha`. With `alpha` = 1 the term must imply the entity; higher values redact more.
Uses only built-in Spark functions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm.spans import (
    blank_spans,
    slice_fixed_width,
    find_spans,
    encode_fixed_width,
    let,
    extract_matches,
    replace_spans,
)
from hazemill.llm.tables import select_id_and_text, join_lookup, store
from hazemill.operators.frames import with_column_computed_once
from hazemill.session import create_local_df

TERM = "term"
TERM_PATTERN = r"\p{L}{3,}+"
REDACTION_MARKER = "[REMOVED]"


@dataclass(frozen=True)
class DisclosureConfig:
    """Disclosure thresholds, plus a `broader` mapping from lower-case terms to more general replacements.

    A term co-occurs with an entity if both appear in the same document. Disclosing terms are always redacted
    from documents that contain the entity, however rare it is. They are redacted corpus-wide only if they
    co-occur with it in at least `min_contexts` distinct contexts (the words within `context_chars` of the
    entity), so a single passage and its duplicates cannot affect unrelated documents.
    """

    alpha: float = 1.05
    context_chars: int = 60
    min_contexts: int = 3
    broader: Mapping[str, str] = field(default_factory=dict)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (index_from_right % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted = F.transform(extract_matches(F.reverse(value), "[0-9]"), luhn_value)
    checksum = F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x)
    return F.length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


# Pattern and validator for each entity kind. The patterns never backtrack and match only at the
# start of a run of their leading characters, so long runs are scanned in linear time.
ENTITY_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ipv4),
    "card": (r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}
PII_KINDS = (*ENTITY_RULES, TERM)
_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"
)


def _label_spans(spans: Column, kind: str, value: Callable[[Column], Column]) -> Column:
    def label_span(span: Column) -> Column:
        return F.struct(
            span["start"],
            F.lit(PII_KINDS.index(kind)),
            span["end"],
            F.lit(kind),
            value(span["value"]),
        )

    return F.filter(
        F.transform(spans, label_span).cast(_SPANS_SCHEMA),
        lambda span: span["value"].isNotNull(),
    )


def find_entity_spans(text: Column) -> Column:
    """Return the entity spans in a text, sorted by start and then kind, with each `value` normalised."""

    def find_spans_of_kind(kind: str) -> Column:
        pattern, is_valid = ENTITY_RULES[kind]
        normalise = _extract_digits if kind in ("card", "phone") else F.lower
        return _label_spans(
            find_spans(text, pattern),
            kind,
            lambda value: F.when(is_valid(value), normalise(value)),
        )

    return F.when(
        text.rlike("[0-9@]"),
        F.sort_array(F.concat(*map(find_spans_of_kind, ENTITY_RULES))),
    ).otherwise(F.array())


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.transform(extract_matches(text, TERM_PATTERN), lambda term: F.lower(term))
    )


def _with_entities(docs: DataFrame) -> DataFrame:
    """Return each row's `text`, its `entities`, and `prose`: the text with entities replaced by spaces."""
    annotated = with_column_computed_once(
        select_id_and_text(docs), "entities", find_entity_spans(F.col("text"))
    )
    return annotated.withColumn("prose", blank_spans(F.col("text"), F.col("entities")))


def _get_distinct_entity_texts(annotated: DataFrame, context_chars: int) -> DataFrame:
    """Deduplicate texts that contain entities, returning `copies`, `terms` and `mentions` (`entity`, `context`)."""

    def build_mentions(encoded: Column) -> Column:
        def build_mention(span: Column) -> Column:
            context_window = slice_fixed_width(
                encoded, span["start"] - context_chars, span["end"] + context_chars + 2
            )
            whole_words = F.regexp_replace(
                context_window, r"^\p{L}++|(?<!\p{L})\p{L}++\z", ""
            )
            context = F.xxhash64(F.sort_array(_extract_terms(whole_words))).alias(
                "context"
            )
            return F.struct(
                F.xxhash64(span["kind"], span["value"]).alias("entity"), context
            )

        return F.transform("entities", build_mention)

    # Pad the text so that its first and last words are not treated as truncated.
    padded = encode_fixed_width(F.concat(F.lit(" "), F.col("prose"), F.lit(" ")))
    columns = {
        "text_hash": F.xxhash64("text"),
        "mentions": let(padded, build_mentions),
        "terms": _extract_terms(F.col("prose")),
    }
    by_text = (
        annotated.filter(F.size("entities") > 0)
        .withColumns(columns)
        .groupBy("text_hash")
    )
    return by_text.agg(
        F.count("*").alias("copies"),
        *[F.first(name).alias(name) for name in ("mentions", "terms")],
    )


def _group_entities_by_text(entity_texts: DataFrame) -> DataFrame:
    """Return the `entities` to score per `text_hash`: `entity`, `context` and document frequency `n_entity`.

    Entities that occur in the same texts, grouped the same way by context, have identical scores, so only one
    representative is kept. A list of a thousand addresses is then paired with its terms only once.
    """
    mentions = entity_texts.select("text_hash", "copies", F.inline("mentions")).groupBy(
        "text_hash", "copies", "entity"
    )
    mentions = mentions.agg(
        F.xxhash64(F.sort_array(F.collect_set("context"))).alias("context")
    )
    entity_contexts = mentions.groupBy("entity", "context").agg(
        F.sum("copies").alias("copies"), F.bit_xor("text_hash").alias("texts")
    )
    entities = entity_contexts.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"),
        F.bit_xor(F.xxhash64("texts")).alias("spread"),
    )
    entities = (
        entities.groupBy("n_entity", "spread")
        .agg(F.min("entity").alias("entity"))
        .drop("spread")
    )
    mentions_to_score = join_lookup(mentions, store(entities, "entities"), ["entity"])
    return mentions_to_score.groupBy("text_hash").agg(
        F.collect_list(F.struct("entity", "context", "n_entity")).alias("entities")
    )


def _build_term_postings(annotated: DataFrame) -> DataFrame:
    """Return one row per document and distinct `term`, with a hash of the text."""
    hashed = annotated.select("doc_id", F.xxhash64("text").alias("text_hash"), "prose")
    return hashed.select(
        "doc_id", "text_hash", F.explode(_extract_terms(F.col("prose"))).alias(TERM)
    )


def _find_disclosures(docs: DataFrame, disclosure: DisclosureConfig) -> DataFrame:
    """Return each `term` that discloses an entity, per `text_hash`, with the pair's `risk` and `contexts`."""
    annotated = _with_entities(docs)
    entity_texts = store(
        _get_distinct_entity_texts(annotated, disclosure.context_chars),
        "entity_holders",
    )
    text_terms = entity_texts.select(
        "text_hash", "copies", F.explode("terms").alias(TERM)
    )
    frequencies = (
        _build_term_postings(annotated).groupBy(TERM).agg(F.count("*").alias("n_term"))
    )
    # Use an inner join: Spark would push a semi join below the aggregation and probe per posting instead of per term.
    frequencies = store(
        frequencies.join(text_terms.select(TERM).distinct(), TERM), "term_frequencies"
    )
    terms_by_text = join_lookup(text_terms, frequencies, [TERM]).groupBy(
        "text_hash", "copies"
    )
    terms_by_text = terms_by_text.agg(
        F.collect_list(F.struct(TERM, "n_term")).alias("terms")
    )

    inverse_frequency = F.lit(float(docs.count())) / F.col("n_entity")
    # A more frequent term cannot reach the threshold, even if it occurs in every document containing the entity.
    max_term_frequency = F.ceil(
        F.col("n_entity") * F.pow(inverse_frequency, 1 - 1 / disclosure.alpha)
    )
    co_occurrences = terms_by_text.join(
        _group_entities_by_text(entity_texts), "text_hash"
    ).select("*", F.inline("entities"))
    candidate_terms = let(
        max_term_frequency,
        lambda limit: F.filter("terms", lambda term: term["n_term"] <= limit),
    )
    co_occurrences = store(
        co_occurrences.select("*", F.inline(candidate_terms)).drop("terms", "entities"),
        "co_occurrences",
    )
    pairs = co_occurrences.groupBy("entity", "n_entity", TERM, "n_term").agg(
        F.sum("copies").alias("n_both"), F.count_distinct("context").alias("contexts")
    )

    information_content = F.log(inverse_frequency)
    mutual_information = information_content + F.log(F.col("n_both") / F.col("n_term"))
    scored = pairs.select(
        "entity",
        TERM,
        F.try_divide(mutual_information, information_content).alias("risk"),
        "contexts",
    )
    risky_pairs = store(
        scored.filter(F.col("risk") * disclosure.alpha >= 1), "risky_pairs"
    )
    return join_lookup(co_occurrences, risky_pairs, ["entity", TERM]).select(
        "text_hash", TERM, "risk", "contexts"
    )


def _filter_by_min_contexts(disclosures: DataFrame, min_contexts: int) -> DataFrame:
    return (
        disclosures.filter(F.col("contexts") >= min_contexts)
        .groupBy(TERM)
        .agg(F.max("risk").alias("risk"))
    )


def find_disclosing_terms(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each `term` to redact corpus-wide and its `risk`: the largest share of an entity's information it reveals.

    Terms below `min_contexts` are redacted only from documents containing the entity, where `sanitise` reports them.
    """
    return _filter_by_min_contexts(
        _find_disclosures(docs, disclosure), disclosure.min_contexts
    )


def _build_term_replacements(terms: DataFrame, broader: Mapping[str, str]) -> DataFrame:
    """Map each disclosing `term` to its nearest non-disclosing broader term, or else to the redaction marker."""
    hierarchy = []
    for term in broader:
        chain = [term]
        while (parent := broader.get(chain[-1].lower())) and parent not in chain:
            chain.append(parent)
        hierarchy += [
            (term, distance, ancestor) for distance, ancestor in enumerate(chain)
        ]
    hierarchy = create_local_df(
        terms.sparkSession,
        hierarchy,
        {TERM: "string", "distance": "bigint", "wider": "string"},
    )
    safe_ancestors = hierarchy.join(
        terms.select(F.col(TERM).alias("unsafe")),
        F.lower("wider") == F.col("unsafe"),
        "left_anti",
    )
    nearest = safe_ancestors.groupBy(TERM).agg(
        F.min_by("wider", "distance").alias("wider")
    )
    return terms.join(nearest, TERM, "left").select(
        TERM, F.coalesce("wider", F.lit(REDACTION_MARKER)).alias("replacement")
    )


def sanitise(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `spans` (`kind`, `start`, `end`) sorted by start and then kind, and sanitised `text`.

    Entities are replaced by their kind, such as [EMAIL]. Disclosing terms (kind `term`) are generalised
    or removed in the documents that contain the entity, even if there is only one. Terms that co-occur
    with the entity in at least `min_contexts` contexts are also redacted from all other documents.

    Null or empty text yields no spans and an empty string. All rows are returned, including those with null
    or duplicate ids. A risk equal to the threshold counts as a disclosure. Empty input yields empty output.
    """
    disclosures = store(_find_disclosures(docs, disclosure), "disclosures")
    replacements = store(
        _build_term_replacements(
            disclosures.select(TERM).distinct(), disclosure.broader
        ),
        "replacements",
    )
    global_terms = store(
        _filter_by_min_contexts(disclosures, disclosure.min_contexts).select(TERM),
        "disclosing_terms",
    )
    annotated = _with_entities(docs)
    terms_to_redact = join_lookup(
        _build_term_postings(annotated), global_terms, [TERM]
    ).select("text_hash", TERM)
    terms_to_redact = store(
        terms_to_redact.union(disclosures.select("text_hash", TERM)), "unwanted_terms"
    )
    redactions = join_lookup(terms_to_redact, replacements, [TERM]).groupBy("text_hash")
    redactions = store(
        redactions.agg(F.collect_set(F.struct(TERM, "replacement")).alias("needed")),
        "needed_replacements",
    )
    hashed = annotated.withColumn("text_hash", F.xxhash64("text"))
    joined = join_lookup(
        hashed, redactions, ["text_hash"], "left", entries=F.size("needed")
    )

    def find_term_spans(replacement_map: Column) -> Column:
        return _label_spans(
            find_spans(F.col("prose"), TERM_PATTERN),
            TERM,
            lambda term: replacement_map[F.lower(term)],
        )

    def get_replacement(span: Column) -> Column:
        return F.when(span["kind"] == TERM, span["value"]).otherwise(
            F.format_string("[%s]", F.upper(span["kind"]))
        )

    all_spans = F.sort_array(
        F.concat("entities", let(F.map_from_entries("needed"), find_term_spans))
    )
    with_spans = with_column_computed_once(
        joined,
        "spans",
        F.when(F.isnull("needed"), F.col("entities")).otherwise(all_spans),
    )
    output_fields = ("kind", "start", "end")
    output_spans = F.transform(
        "spans",
        lambda span: F.struct(*[span[name].alias(name) for name in output_fields]),
    )
    text = replace_spans(F.col("text"), F.col("spans"), get_replacement)
    return with_spans.select("doc_id", output_spans.alias("spans"), text.alias("text"))
