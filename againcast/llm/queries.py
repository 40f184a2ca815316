"""Named queries that run each operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.llm import mixing, personal_data, quality, secret_scan
from againcast.llm.corpus import read_corpus
from againcast.llm.jaccard_join import cluster_by_jaccard
from againcast.llm.neighbours import VectorIndex
from againcast.llm.paragraph_dedup import dedup_paragraphs
from againcast.llm.piece_model import PieceModel
from againcast.llm.piece_sampling import sample_segmentations
from againcast.llm.shingles import SimilaritySettings
from againcast.llm.suffix_dedup import remove_duplicate_substrings
from againcast.llm.toxicity import fit_toxicity

MIX_SETTINGS = mixing.MixSettings(weights=(3, 1, 2), share=1.5, max_epochs=2)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, with 25% of labels ``held_out`` of training."""
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_corpus(spark, data_dir)
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels").where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.3D) AS predicted"),
        F.expr(
            "concat_ws(',', transform(passages, one -> concat_ws(':', one.start, one.end))) AS passages"
        ),
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate paragraphs and passages, and its text with later copies removed."""
    return dedup_paragraphs(read_corpus(spark, data_dir))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's coverage by duplicate 200-byte substrings and a digest of the remaining bytes."""
    return remove_duplicate_substrings(
        read_corpus(spark, data_dir), window=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the unobfuscated findings."""
    findings = F.col("findings")
    unobfuscated = F.filter(findings, lambda finding: ~finding["disguised"])
    return personal_data.find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[_count_findings(kind, unobfuscated) for kind in personal_data.PII_KINDS],
        F.sha2(_format_findings(unobfuscated), 256).alias("base_sha256"),
        _format_findings(findings).alias("spans"),
        (F.size(findings) - F.size(unobfuscated)).cast("long").alias("n_disguised"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of pattern matches per document, plus all spans including random tokens."""
    docs = read_corpus(spark, data_dir)
    models = secret_scan.fit_markov_models(secret_scan.generate_training_samples(docs))
    findings = F.col("findings")
    pattern_matches = F.filter(
        findings,
        lambda finding: finding["kind"] != secret_scan.RANDOM_TOKEN_PATTERN.kind,
    )
    return secret_scan.scan_secrets(docs, models).select(
        "doc_id",
        *[
            _count_findings(pattern.kind, findings)
            for pattern in secret_scan.SECRET_PATTERNS
        ],
        F.sha2(_format_findings(pattern_matches), 256).alias("base_sha256"),
        _format_findings(findings).alias("spans"),
        _count_findings(secret_scan.RANDOM_TOKEN_PATTERN.kind, findings),
        F.array_max("findings.log_ratio").alias("max_log_ratio"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rule results per document; ``base_failed`` flags short or mostly repeated texts."""
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return quality.assess_quality(read_corpus(spark, data_dir)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct segmentations per document, decoding each as a round-trip check."""
    return sample_segmentations(read_corpus(spark, data_dir), PieceModel.load())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix 1.5 times the size of the corpus."""
    return mixing.plan_mix(read_corpus(spark, data_dir), MIX_SETTINGS)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster, using a Jaccard similarity of at least 0.9 on three-word shingles."""
    return cluster_by_jaccard(
        read_corpus(spark, data_dir), SimilaritySettings(shingle_words=3, threshold=0.9)
    )


def _count_findings(kind: str, findings: Column) -> Column:
    return (
        F.size(F.filter(findings, lambda finding: finding["kind"] == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def _format_findings(findings: Column) -> Column:
    def format_finding(finding: Column) -> Column:
        return F.concat_ws(":", finding["kind"], finding["start"], finding["end"])

    return F.concat_ws(",", F.transform(findings, format_finding))
