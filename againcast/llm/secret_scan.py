"""Secret scanning with regex patterns, plus character-level Markov models for keys with no known format.

One first-order chain is fitted to random strings and another to ordinary identifiers. A token is
classified as random if it is far more likely under the first. Counting and scanning use only built-in
functions; the model is a fixed-size lookup table, and the scan is a projection with no shuffle.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from againcast.llm.corpus import texts, hash_to_uniform
from againcast.llm.expressions import let, find_match_spans, named_struct


class Pattern(NamedTuple):
    """A regex whose matches count only if ``secret_group`` has at least ``least_length`` characters."""

    kind: str
    regex: str
    secret_group: int = 0
    least_length: int = 0


SECRET_PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        least_length=12,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{14,}"),
    Pattern("hex", r"[0-9a-f]{16,}"),
)

# Candidate tokens, reported only if the Markov models classify them as random.
RANDOM_TOKEN_PATTERN = Pattern("random", r"[A-Za-z0-9+/_-]{16,}")

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# Weight of the character-class estimate in each transition probability, to smooth unseen pairs.
BACKOFF_WEIGHT = 0.2

# Words common in program identifiers, which a corpus of prose may lack.
PROGRAMMING_TERMS = """
    abstract account action adapter address application array async authentication buffer build cache
    callback check class client column command component config connection context controller count
    create current data database debug default delete document element error event exception export
    factory field file filter find format function get group handler header image index input instance
    interface item job json key layout length list load local lookup manager max message method model
    module name network node number object option output package page path project property provider
    proxy public query queue read request resource response result schema server service session set
    size source start state status storage string system table task test thread time type update user
    utils valid value version view widget window worker write
""".split()


@dataclass(frozen=True)
class MarkovModels:
    """Row-major matrix of log P(next | previous, random) - log P(next | previous, ordinary)."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token; positive means it looks random. Characters outside the alphabet are ignored."""
        table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, index: acc + table[index],
        )


def fit_markov_models(samples: DataFrame) -> MarkovModels:
    """Fit both chains to rows of ``sample`` (string) and ``is_random`` (boolean).

    Rows with a null are ignored, and a chain without samples is uniform. At most two counts per
    character pair are collected to the driver, regardless of the number of samples.
    """
    transitions = samples.dropna(subset=["sample", "is_random"]).select(
        F.col("is_random").cast("boolean"),
        F.explode(_transition_indices(F.col("sample"))).alias("step"),
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition_index, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        source_index, target_index = divmod(transition_index, len(ALPHABET))
        counts[is_random][ALPHABET[source_index], ALPHABET[target_index]] = count
    prob_pairs = zip(
        _estimate_transition_probabilities(counts[True]),
        _estimate_transition_probabilities(counts[False]),
        strict=True,
    )
    return MarkovModels(
        tuple(
            round(math.log(p_random / p_ordinary), 4)
            for p_random, p_ordinary in prob_pairs
        )
    )


def generate_training_samples(
    docs: DataFrame, sample_bytes: int = 1_000_000
) -> DataFrame:
    """Generate synthetic training samples for an unlabelled corpus.

    Words from about ``sample_bytes`` of documents, sampled by hash, and from ``PROGRAMMING_TERMS`` are
    combined into identifiers using common naming conventions. Each identifier's digest, in a common
    key encoding, serves as a sample of the random class.
    """
    texts_df = texts(docs)
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    sampled_docs = texts_df.where(
        hash_to_uniform("doc_id", "text") < sample_bytes / total_bytes
    ).select(
        F.xxhash64("doc_id", "text").alias("seed"),
        F.regexp_extract_all("text", F.lit(r"\b[a-z]{2,15}\b"), 0).alias("words"),
    )
    corpus_identifiers = sampled_docs.select(
        F.explode(
            let(
                F.col("words"),
                lambda words: _generate_identifiers(words, F.col("seed")),
            )
        )
    )
    sample_pair = F.array(
        named_struct({"sample": F.col("col"), "is_random": F.lit(False)}),
        named_struct(
            {"sample": _generate_encoded_digest(F.col("col")), "is_random": F.lit(True)}
        ),
    )
    vocabulary = F.split(F.lit(" ".join(PROGRAMMING_TERMS)), " ")
    builtin_identifiers = docs.sparkSession.range(0, 40, 1, 1).select(
        F.explode(_generate_identifiers(vocabulary, F.col("id")))
    )
    return corpus_identifiers.unionByName(builtin_identifiers).select(
        F.inline(sample_pair)
    )


def scan_secrets(
    docs: DataFrame, models: MarkovModels, min_log_ratio: float = 8.0
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings sorted by start, then pattern order.

    A finding has a ``kind``, the ``start`` and ``end`` of the full match (zero-based code points, end
    exclusive) and the ``log_ratio`` of its secret. Matches of ``SECRET_PATTERNS`` are always reported;
    other tokens are reported as kind 'random' if they score at least ``min_log_ratio``. Findings of
    different kinds may overlap. Null or empty text has no findings. Duplicate rows and null ids are preserved.
    """
    text = F.col("text")
    candidates = F.concat(
        *[
            _find_matches(text, pattern, rank)
            for rank, pattern in enumerate((*SECRET_PATTERNS, RANDOM_TOKEN_PATTERN))
        ]
    )

    def score_match(match: Column) -> Column:
        span_fields = {name: match[name] for name in ("kind", "start", "end")}
        return named_struct(
            span_fields | {"log_ratio": models.log_likelihood_ratio(match["secret"])}
        )

    findings = F.filter(
        F.transform(F.sort_array(candidates), score_match),
        lambda finding: (finding["kind"] != RANDOM_TOKEN_PATTERN.kind)
        | (finding["log_ratio"] >= min_log_ratio),
    )
    return texts(docs).select("doc_id", findings.alias("findings"))


def _find_matches(text: Column, pattern: Pattern, rank: int) -> Column:
    def build_candidate(match: Column) -> Column:
        secret = F.regexp_extract(match["value"], pattern.regex, pattern.secret_group)
        sort_fields = {"start": match["start"], "rank": F.lit(rank)}
        return named_struct(
            sort_fields
            | {"end": match["end"], "kind": F.lit(pattern.kind), "secret": secret}
        )

    matches = F.transform(find_match_spans(text, pattern.regex), build_candidate)
    return F.filter(
        matches, lambda match: F.length(match["secret"]) >= pattern.least_length
    )


def _transition_indices(token: Column) -> Column:
    """Return the transition table index of each adjacent pair of alphabet characters in the token."""

    def encode_bigrams(codes: Column) -> Column:
        return F.array_compact(
            F.transform(
                codes, lambda code, i: code * len(ALPHABET) + F.get(codes, i + 1)
            )
        )

    def encode_character(character: Column) -> Column:
        return let(
            F.instr(F.lit(ALPHABET), character),
            lambda position: F.when(position > 0, position - 1),
        )

    return let(F.transform(F.split(token, ""), encode_character), encode_bigrams)


def _estimate_transition_probabilities(counts: Counter) -> list[float]:
    """Estimate character transition probabilities, interpolated with character-class probabilities."""
    probabilities = []
    for source_class in CHARACTER_CLASSES:
        class_counts = {
            target_class: sum(
                counts[source, target] + 1
                for source in source_class
                for target in target_class
            )
            for target_class in CHARACTER_CLASSES
        }
        class_total = sum(class_counts.values())
        for source in source_class:
            total = sum(counts[source, target] for target in ALPHABET)
            for target_class, class_count in class_counts.items():
                backoff_prob = class_count / class_total / len(target_class)
                for target in target_class:
                    bigram_prob = (counts[source, target] + backoff_prob) / (total + 1)
                    probabilities.append(
                        (1 - BACKOFF_WEIGHT) * bigram_prob
                        + BACKOFF_WEIGHT * backoff_prob
                    )
    return probabilities


def _pick_by_hash(options: Column, *seed: Column) -> Column:
    return let(
        options,
        lambda values: values[F.pmod(F.xxhash64(*seed), F.size(values)).cast("int")],
    )


def _generate_identifiers(words: Column, seed: Column) -> Column:
    """Generate one identifier per word by combining it with two more words from the array."""
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase

    def capitalize(word: Column) -> Column:
        return F.concat(
            F.translate(F.left(word, F.lit(1)), lower, upper), F.substr(word, F.lit(2))
        )

    def apply_naming_style(parts: Column, i: Column) -> Column:
        numeric_suffix = F.pmod(F.xxhash64(parts), F.lit(3000)).cast("string")
        styles = F.array(
            F.concat(parts[0], capitalize(parts[1]), capitalize(parts[2])),
            F.concat_ws("", F.transform(parts, capitalize)),
            F.concat(capitalize(parts[0]), parts[1], parts[2]),
            F.concat_ws("_", parts),
            F.translate(F.concat_ws("_", parts), lower, upper),
            F.concat_ws("-", parts, numeric_suffix),
            F.concat_ws("/", parts),
        )
        return _pick_by_hash(styles, seed, i)

    def build_identifier(word: Column, i: Column) -> Column:
        parts = F.array(
            word,
            _pick_by_hash(words, seed, i, F.lit(1)),
            _pick_by_hash(words, seed, i, F.lit(2)),
        )
        return let(parts, lambda bound_parts: apply_naming_style(bound_parts, i))

    return F.transform(words, build_identifier)


def _generate_encoded_digest(identifier: Column) -> Column:
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase
    hex_digest = F.sha1(identifier)
    base64 = F.base64(F.unhex(hex_digest))
    long_base64 = F.base64(F.unhex(F.sha2(identifier, 384)))
    encodings = F.array(
        hex_digest,
        F.translate(hex_digest, lower, upper),
        base64,
        F.translate(base64, "+/", "-_"),
        F.regexp_replace(long_base64, "[^A-Z0-9]", ""),
        F.regexp_replace(long_base64, "[^a-z0-9]", ""),
    )
    return _pick_by_hash(encodings, identifier)
