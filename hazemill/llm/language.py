"""Identify languages by combining evidence from a text and its metadata.

    posterior ∝ P(text | language) · P(declared tag | language) · P(language | host, domain, suffix)

The first factor is a naive Bayes model of byte trigrams. The other two are estimated from the corpus
itself by summing the text-based probabilities per group, so each tag or suffix (TLD) is weighted by its
observed reliability. The text likelihood dominates for long texts; short or empty ones rely on metadata.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm.addresses import extract_registered_domain, extract_host, extract_tld
from hazemill.llm.batches import map_batches, to_utf8_buffer
from hazemill.llm.markup import ParsedPage, parse_attributes
from hazemill.llm.spans import let
from hazemill.llm.tables import join_lookup, store, sanitise_text

UNDETERMINED = "und"

# The model stores one weight per language and bucket; these limits cap its size at 128 MB.
BUCKET_BITS, MAX_LANGUAGES = 16, 500
SMOOTHING = 0.1

# Weight of the parent level's prior in a group's estimate, as a pseudo-count of rows.
PARENT_WEIGHT = 5.0

# Prior probability that a declared tag or country-code TLD is correct, before any corpus evidence.
HINT_RELIABILITY = 0.8

# Country-code TLDs that differ from the code of the country's main language.
TLD_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "be": "nl",
    "br": "pt",
    "ca": "en",
    "ch": "de",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "dk": "da",
    "gr": "el",
    "ie": "en",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nz": "en",
    "pe": "es",
    "se": "sv",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_NO_TRIGRAM = 1 << BUCKET_BITS
_LANGUAGE_TAG_PATTERN = re.compile(r"<(html|meta)\s([^<>]*+)", re.IGNORECASE)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram hash bucket at each byte of the lowercased, padded texts, and the text offsets."""
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    packed = np.ndarray(
        len(data), "<u4", data.tobytes() + bytes(3), strides=(1,)
    ) & np.uint32(0xFFFFFF)
    buckets = (packed * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)).astype(
        np.intp
    )
    buckets[offsets[1:] - 1] = buckets[offsets[1:] - 2] = _NO_TRIGRAM
    return buckets, offsets


@dataclass(frozen=True)
class TextModel:
    """Per-language log probabilities of trigram buckets. Buckets unseen in training have zero weight."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's log-likelihood per language, divided by 3 because every byte is in three trigrams."""
        buckets, offsets = _hash_trigrams(texts)
        totals = [
            np.add.reduceat(weights[buckets], offsets[:-1], dtype=np.float64)
            for weights in self.weights
        ]
        return list(np.column_stack(totals) / 3)


def train_text_model(labelled_docs: DataFrame) -> TextModel:
    """Train a trigram model on each `text` with a `lang` label. With no labels, the only language is `UNDETERMINED`."""

    def count_trigrams(batch: pa.RecordBatch) -> dict:
        labels = batch["lang"].unique()
        texts = [
            batch["text"].filter(pc.equal(batch["lang"], label)) for label in labels
        ]
        counts = np.array(
            [
                np.bincount(_hash_trigrams(group)[0], minlength=_NO_TRIGRAM)[
                    :_NO_TRIGRAM
                ]
                for group in texts
            ]
        )
        label_idx, bucket = np.nonzero(counts)
        return {
            "lang": labels.take(label_idx),
            "bucket": bucket,
            "n": counts[label_idx, bucket],
        }

    rows = labelled_docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitise_text().alias("text")
    )
    partial_counts = map_batches(
        rows, count_trigrams, "lang string, bucket int, n long", max_bytes=8 << 20
    )
    totals = store(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")),
        "trigram_counts",
    )
    languages = sorted(
        label for (label,) in totals.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} values, so it does not name languages"
        )

    table = totals.toArrow()
    languages = languages or [UNDETERMINED]
    counts = np.zeros((len(languages), _NO_TRIGRAM + 1), np.float32)
    counts[
        pc.index_in(table["lang"], pa.array(languages)).to_numpy(),
        table["bucket"].to_numpy(),
    ] = table["n"]
    seen_mask = counts.any(axis=0)
    smoothed = counts[:, seen_mask] + SMOOTHING
    counts[:, seen_mask] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return TextModel(tuple(languages), counts)


def declared_language(html: str) -> str | None:
    """Return the primary subtag of the first language declared in an `html` or `meta` element, if any."""
    for tag in _LANGUAGE_TAG_PATTERN.finditer(html):
        attributes = parse_attributes(tag[2])
        if tag[1].lower() == "html":
            value = attributes.get("lang") or attributes.get("xml:lang")
        else:
            meta_key = (
                attributes.get("http-equiv")
                or attributes.get("name")
                or attributes.get("property")
                or ""
            )
            value = meta_key.lower() in (
                "content-language",
                "language",
                "og:locale",
            ) and attributes.get("content")
        if subtag_match := re.match(r"\s*([A-Za-z]{2,3})(?![A-Za-z])", value or ""):
            return subtag_match[1].lower()
    return None


def page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return each page's `page_id`, `host`, `declared` language and the `log_likelihoods` of its main text."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        htmls = batch["html"].to_pylist()
        return {
            "page_id": batch["page_id"],
            "host": batch["host"],
            "declared": list(map(declared_language, htmls)),
            "log_likelihoods": model.log_likelihoods(
                pa.array([ParsedPage(html).main_text() for html in htmls])
            ),
        }

    rows = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        sanitise_text("html").alias("html"),
    )
    return map_batches(
        rows,
        score_batch,
        "page_id long, host string, declared string, log_likelihoods array<double>",
    )


def document_evidence(docs: DataFrame, model: TextModel) -> DataFrame:
    """Return each document's `doc_id`, `host` (from `source`), `log_likelihoods` and a null `declared` language."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        scores = model.log_likelihoods(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "host": batch["source"],
            "log_likelihoods": scores,
        }

    rows = docs.select("doc_id", "source", sanitise_text().alias("text"))
    scored = map_batches(
        rows, score_batch, "doc_id long, host string, log_likelihoods array<double>"
    )
    return scored.withColumn("declared", F.lit(None).cast("string"))


def _normalise_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total, lambda total: F.transform(values, lambda weight: weight / total)
        )

    return let(weights, divide_by_sum)


def _softmax(logs: Column) -> Column:
    return _normalise_weights(
        let(
            F.array_max(logs),
            lambda max_log: F.transform(logs, lambda x: F.exp(x - max_log)),
        )
    )


def _smooth_votes(votes_col: str, prior: Column) -> Column:
    """Estimate a group's distribution with a Dirichlet prior centred on `prior`, excluding the row's own vote."""
    other_votes = F.zip_with(
        F.coalesce(votes_col, "vote"),
        "vote",
        lambda total, vote: F.greatest(total - vote, F.lit(0.0)),
    )
    return _normalise_weights(
        F.zip_with(other_votes, prior, lambda count, prob: count + PARENT_WEIGHT * prob)
    )


def fuse_evidence(evidence: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Replace `log_likelihoods` with the predicted `language`, its `confidence` and the text-only `text_language`.

    An empty text has an undetermined `text_language`, contributes no vote and is classified from the
    other evidence. A null host or tag provides no evidence. Duplicate rows all vote and are all returned.
    Ties are broken alphabetically by language, and empty input produces an empty result.
    """
    labels = F.lit(list(languages))
    log_likelihoods = F.col("log_likelihoods")
    has_text = F.array_min(log_likelihoods) < 0
    vote = F.when(has_text, _softmax(log_likelihoods)).otherwise(
        F.array_repeat(F.lit(0.0), len(languages))
    )
    domain_columns = {
        "domain": extract_registered_domain(F.col("host")),
        "suffix": extract_tld(F.col("host")),
    }
    passthrough = F.struct(
        *[name for name in evidence.columns if name != "log_likelihoods"]
    ).alias("row")
    rows = evidence.select(
        passthrough, "host", "declared", log_likelihoods
    ).withColumns({"vote": vote, **domain_columns})
    rows = joined = store(rows, "language_evidence")

    vote_sums = F.array(
        *[F.sum(F.col("vote")[index]) for index in range(len(languages))]
    )
    for level in ("declared", "suffix", "domain", "host"):
        votes = (
            rows.filter(F.col(level).isNotNull())
            .groupBy(level)
            .agg(vote_sums.alias(f"{level}_votes"))
        )
        joined = join_lookup(
            joined,
            store(votes, f"{level}_votes"),
            [level],
            "left",
            F.lit(1 + len(languages) // 8),
        )
    totals = np.array([total or 0.0 for total in rows.agg(vote_sums).first()[0]]) + 1
    global_prior = F.lit((totals / totals.sum()).tolist())

    def build_hint_prior(hint: Column) -> Column:
        def apply_hint(label: Column, prob: Column) -> Column:
            return (1 - HINT_RELIABILITY) * prob + F.when(
                label == hint, HINT_RELIABILITY
            ).otherwise(0.0)

        return _normalise_weights(F.zip_with(labels, global_prior, apply_hint))

    def get_top_language(scores: Column) -> Column:
        return F.element_at(
            labels, F.array_position(scores, F.array_max(scores)).cast("int")
        )

    tld_lookup = F.map_from_arrays(
        F.lit(list(TLD_LANGUAGES)), F.lit(list(TLD_LANGUAGES.values()))
    )
    prior = build_hint_prior(F.coalesce(tld_lookup[F.col("suffix")], "suffix"))
    for level in ("suffix", "domain", "host"):
        prior = _smooth_votes(f"{level}_votes", prior)
    # By Bayes' rule, P(tag | language) is proportional to P(language | tag) / P(language).
    probs_given_tag = _smooth_votes(
        "declared_votes", build_hint_prior(F.col("declared"))
    )
    tag_likelihoods = F.zip_with(
        probs_given_tag,
        global_prior,
        lambda conditional, marginal: conditional / marginal,
    )
    metadata_scores = F.zip_with(
        prior, tag_likelihoods, lambda prob, likelihood: F.log(prob * likelihood)
    )
    posterior = let(
        F.zip_with(
            log_likelihoods, metadata_scores, lambda text, metadata: text + metadata
        ),
        _softmax,
    )
    return joined.withColumn("posterior", posterior).select(
        "row.*",
        get_top_language(F.col("posterior")).alias("language"),
        F.array_max("posterior").alias("confidence"),
        F.when(has_text, get_top_language(log_likelihoods))
        .otherwise(UNDETERMINED)
        .alias("text_language"),
    )
