"""Bayesian language identification that combines a text with metadata about its source.

The posterior of a language is the product of four terms:

- the likelihood of the text, from character trigram frequencies;
- the likelihood of the language declared in the markup, which is usually but not always correct;
- the likelihood of the address's top-level domain (TLD), if it is a country code;
- a prior from the other texts on the same host, smoothed towards the host's domain, which is in
  turn smoothed towards the whole corpus.

For long texts the text likelihood dominates and overrides an incorrect declaration; short texts
rely more on the other terms. Texts are scanned once and never shuffled. The priors are grouped
sums, so they scale to hosts of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.columns import ColumnOrName, as_column
from casewright.llm.arrays import iter_text_chunks
from casewright.llm.frames import (
    INPUT_ROW_COLUMN,
    wrap_input_rows,
    unwrap_input_rows,
    saved,
    sanitize_text,
)
from casewright.llm.ngrams import NgramExtractor, NgramConfig, count_by_class
from casewright.primitives.skew import broadcast_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 256

TRIGRAMS = NgramConfig(shortest=3, longest=3, bits=16)

# Country-code TLDs, keyed by the language that most of their sites use.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

# Expected fraction of out-of-language trigrams in the texts of any language.
_TRIGRAM_SMOOTHING = 0.1

_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*+>|\z)|<[^<>]*+>|&#?\w++;"
_LANG_ATTRIBUTE_VALUE = r"""\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_HTML_LANG = rf"(?i)<html\b[^<>]*?[\s:]lang{_LANG_ATTRIBUTE_VALUE}"
_META_LANG = (
    rf"(?i)<meta\b(?>[^<>]*?content-language)[^<>]*?content{_LANG_ATTRIBUTE_VALUE}"
)
_HOST = r"^(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:]*+)"
_DOMAIN = r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"


@dataclass(frozen=True)
class LanguageModel:
    """A trigram model, stored as ``log_likelihoods[language, bucket]``.

    The last entry in ``languages`` represents all unknown languages.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray


@dataclass(frozen=True)
class EvidenceWeights:
    """The weight given to each source of evidence.

    ``declared`` and ``suffix`` are the odds in favour of the language they indicate.
    ``smoothing`` is a pseudo-count: a host or domain with that many texts has the same weight as
    its parent level.
    """

    declared: float = 50.0
    suffix: float = 10.0
    smoothing: float = 5.0
    country_suffixes: Mapping[str, str] = field(default_factory=COUNTRY_SUFFIXES.copy)


def extract_visible_text(html: ColumnOrName) -> Column:
    """Strip tags, entities, comments, scripts, styles, navigation and footers from HTML."""
    return F.regexp_replace(sanitize_text(html), _BOILERPLATE_PATTERN, " ")


def extract_declared_language(html: ColumnOrName) -> Column:
    """Extract the language from the ``html`` element, falling back to ``meta`` and then to null."""
    codes = [
        F.regexp_extract(sanitize_text(html), pattern, 1)
        for pattern in (_HTML_LANG, _META_LANG)
    ]
    return F.lower(F.coalesce(*[F.nullif(code, F.lit("")) for code in codes]))


def _primary_language_subtag(language: ColumnOrName) -> Column:
    """Return the primary subtag (``pt`` for ``pt-BR``), or null if blank or undetermined."""
    tag = F.lower(F.regexp_extract(sanitize_text(language), r"^\s*([^\s_-]*)", 1))
    return F.when(~tag.isin("", UNDETERMINED), tag)


def train_language_model(
    examples: DataFrame, label_column: str = "lang", text_column: str = "text"
) -> LanguageModel:
    """Train a trigram model on labelled texts. Rows with a null or blank label are ignored.

    A model trained without examples classifies every text as undetermined.
    """
    df = examples.select(
        _primary_language_subtag(label_column), sanitize_text(text_column)
    ).toDF("tag", "text")
    tags = df.select("tag").dropna().distinct().take(MAX_LANGUAGES + 1)
    if len(tags) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    languages = sorted(row.tag for row in tags)
    label = F.array_position(F.lit(languages).cast("array<string>"), F.col("tag")) - 1
    labelled_df = df.withColumn("label", label).filter("label >= 0")
    counts = count_by_class(labelled_df, TRIGRAMS, len(languages))
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    uniform = np.full(TRIGRAMS.buckets, 1 / TRIGRAMS.buckets)
    probabilities = np.vstack(
        [(1 - _TRIGRAM_SMOOTHING) * frequencies + _TRIGRAM_SMOOTHING * uniform, uniform]
    )
    # Each character appears in three trigrams, so each trigram counts as a third of an observation.
    tempered_log_probs = np.log(probabilities) / TRIGRAMS.longest
    return LanguageModel(
        (*languages, UNDETERMINED), tempered_log_probs.astype(np.float32)
    )


def _text_log_likelihoods(text: Column, model: LanguageModel) -> Column:
    """Return each language's log likelihood minus the maximum, or null if there are no letters."""

    @F.arrow_udf("array<double>")
    def log_likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = NgramExtractor(TRIGRAMS)
        language_weights = model.log_likelihoods
        for texts in batches:
            for chunk in iter_text_chunks(texts):
                [(buckets, bounds)] = extractor.read(texts[chunk])
                buckets = buckets.astype(np.int64)
                is_empty = np.diff(bounds) == 0
                scores = np.zeros((len(is_empty), len(language_weights)))
                for column, weights in zip(scores.T, language_weights):
                    column[~is_empty] = np.add.reduceat(
                        weights.take(buckets), bounds[:-1][~is_empty]
                    )
                scores -= scores.max(axis=1, keepdims=True)
                offsets = np.arange(
                    0, scores.size + 1, len(language_weights), dtype=np.int32
                )
                yield pa.ListArray.from_arrays(
                    offsets, scores.ravel(), mask=pa.array(is_empty)
                )

    return log_likelihoods.asNondeterministic()(text)


def _with_normalized_weights(df: DataFrame, name: str, weights: Column) -> DataFrame:
    """Add ``weights`` as column ``name``, normalized to sum to one."""
    total = F.aggregate(name, F.lit(0.0), lambda acc, weight: acc + weight)
    normalized = F.zip_with(name, F.array_repeat(total, F.size(name)), F.try_divide)
    return df.withColumn(name, weights).withColumn(name, normalized)


def _with_host_priors(df: DataFrame, num_languages: int, smoothing: float) -> DataFrame:
    """Add a leave-one-out ``prior`` from the ``vote`` totals of the host, domain and corpus."""

    def sum_votes(vote_column: str, name: str) -> Column:
        sums = [
            F.zeroifnull(F.sum(F.col(vote_column)[i])) for i in range(num_languages)
        ]
        return F.array(*sums).alias(name)

    hosts = saved(
        df.groupBy("domain", "host").agg(sum_votes("vote", "host_votes")), "hosts"
    )
    domains = saved(
        hosts.groupBy("domain").agg(sum_votes("host_votes", "domain_votes")), "domains"
    )
    corpus_votes = domains.agg(sum_votes("domain_votes", "votes")).first().votes
    vote_totals = saved(hosts.join(domains, "domain").drop("domain"), "host-votes")
    priors_df = df.join(vote_totals, "host", "left").withColumns(
        {
            "corpus_votes": F.lit(corpus_votes),
            "prior": F.lit([1 / num_languages] * num_languages),
        }
    )
    for level in ("corpus_votes", "domain_votes", "host_votes"):
        level_votes, row_vote = (
            F.coalesce(name, F.lit([0.0] * num_languages)) for name in (level, "vote")
        )
        other_votes = F.zip_with(
            level_votes,
            row_vote,
            lambda total, vote: F.greatest(total - vote, F.lit(0.0)),
        )
        smoothed = F.zip_with(
            other_votes, "prior", lambda observed, prior: observed + smoothing * prior
        )
        priors_df = _with_normalized_weights(priors_df, "prior", smoothed)
    return priors_df


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    keys: Sequence[ColumnOrName],
    text: ColumnOrName = "text",
    address: ColumnOrName | None = None,
    declared: ColumnOrName | None = None,
    evidence_weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Return each row's ``keys``, most likely ``language`` and its posterior as ``confidence``.

    These are followed by the evidence columns ``text_language``, ``declared_language``,
    ``suffix_language``, ``host`` and ``host_prior`` (the prior of the predicted language).
    ``address`` is a URL or a bare host name.

    Evidence that is null, empty or refers to an unknown language is ignored. A text without letters
    has a null ``text_language`` and is classified from the remaining evidence, and a text unlike
    any known language is ``und``. Ties go to the language that sorts first. Texts are not
    truncated. Duplicate rows each get a result and a vote. Empty input produces empty output.
    """
    languages = F.lit(list(model.languages))
    suffix_map_entries = [
        F.lit(item)
        for language, suffixes in evidence_weights.country_suffixes.items()
        for suffix in suffixes.split()
        for item in (suffix, language)
    ]

    def select_by_max_weight(values: ColumnOrName, weights: str) -> Column:
        return F.get(
            values, F.array_position(weights, F.array_max(weights)).cast("int") - 1
        )

    def apply_metadata_odds(prior: Column, language: Column) -> Column:
        declared_odds = F.when(
            F.col("declared_language") == language, evidence_weights.declared
        )
        suffix_odds = F.when(
            F.col("suffix_language") == language, evidence_weights.suffix
        )
        return prior * declared_odds.otherwise(1) * suffix_odds.otherwise(1)

    address, declared = (
        F.lit(None) if c is None else as_column(c) for c in (address, declared)
    )
    host = F.rtrim(
        F.regexp_extract(F.lower(F.trim(sanitize_text(address))), _HOST, 1), F.lit(".")
    )
    evidence_df = df.select(
        F.struct(*keys).alias(INPUT_ROW_COLUMN),
        F.nullif(host, F.lit("")).alias("host"),
        _primary_language_subtag(declared).alias("declared_language"),
        _text_log_likelihoods(sanitize_text(text), model).alias("logs"),
    )
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN, 1), F.lit("")), "host"
    )
    votes_df = _with_normalized_weights(
        evidence_df, "vote", F.transform("logs", lambda log: F.exp(log))
    )
    votes_df = saved(
        votes_df.withColumn("domain", domain).drop("logs"), "language-evidence"
    )

    suffix = F.regexp_extract("host", r"\.([^.]++)$", 1)
    combined_df = _with_host_priors(
        votes_df, len(model.languages), evidence_weights.smoothing
    ).withColumn(
        "suffix_language",
        F.create_map(*suffix_map_entries).cast("map<string,string>")[suffix],
    )
    text_odds = F.coalesce("vote", F.lit([1.0] * len(model.languages)))
    weights = F.zip_with(
        text_odds,
        F.zip_with("prior", languages, apply_metadata_odds),
        lambda a, b: a * b,
    )
    results = {
        "language": select_by_max_weight(languages, "posterior"),
        "confidence": F.array_max("posterior"),
        "text_language": select_by_max_weight(languages, "vote"),
        "declared_language": F.col("declared_language"),
        "suffix_language": F.col("suffix_language"),
        "host": F.col("host"),
        "host_prior": select_by_max_weight("prior", "posterior"),
    }
    # Use inline to block predicate pushdown, which would re-evaluate every step for each reference
    # in a caller's filter.
    prediction = F.inline(
        F.array(F.struct(*[value.alias(name) for name, value in results.items()]))
    )
    return unwrap_input_rows(
        _with_normalized_weights(combined_df, "posterior", weights).select(
            INPUT_ROW_COLUMN, prediction
        ),
        *results,
    )


def filter_by_language(
    df: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.5,
    text: ColumnOrName = "text",
    address: ColumnOrName | None = None,
    declared: ColumnOrName | None = None,
    evidence_weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Keep rows in a ``wanted`` language with at least ``min_confidence``, preserving all columns.

    ``wanted`` defaults to every language known to the model. Rows without letters, including null
    and empty texts, are dropped. Rows with identical evidence share one prediction, so no id column
    is required.
    """
    evidence_key = F.xxhash64(
        *[sanitize_text(c) for c in (text, address, declared) if c is not None]
    )
    keys = [evidence_key.alias("key")]
    predictions = identify_languages(
        df, model, keys, text, address, declared, evidence_weights
    )
    is_accepted = (
        F.isnotnull("text_language")
        & F.col("language").isin(
            list(model.languages[:-1] if wanted is None else wanted)
        )
        & (F.col("confidence") >= min_confidence)
    )
    rejected_keys = saved(
        predictions.filter(~is_accepted).select("key").distinct(), "rejected"
    )
    return unwrap_input_rows(
        wrap_input_rows(df, key=evidence_key).join(
            broadcast_if_small(rejected_keys), "key", "anti"
        )
    )
