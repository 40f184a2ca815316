"""Convert raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage takes (spark, docs, sf_dir). Its output is materialized as Parquet in shared storage and read
back as the next stage's ``docs``, so losing an executor recomputes at most part of one stage. All stages
except the last return the columns of ``documents``; other columns are dropped.

    python corpus_pipeline.py run --sf-dir data --output out/tokens
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.cli import main, build_query_parser
from againcast.llm.corpus import read_corpus
from againcast.llm.jaccard_join import drop_near_duplicates
from againcast.llm.mixing import mix_documents
from againcast.llm.personal_data import redacted
from againcast.llm.piece_model import PieceModel
from againcast.llm.piece_sampling import sample_segmentations
from againcast.llm.quality import keep_good_documents
from againcast.llm.queries import MIX_SETTINGS
from againcast.llm.staging import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return keep_good_documents(docs.select(*COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. All rows are preserved, and null text stays null."""
    return _with_text(docs.select(*COLUMNS), redacted(F.col("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. A document sampled in two epochs yields two rows with the same ID."""
    return _with_text(mix_documents(docs.select(*COLUMNS), MIX_SETTINGS), F.col("text"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document by sampling SentencePiece segmentations."""
    return sample_segmentations(docs, PieceModel.load())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    return docs.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


if __name__ == "__main__":
    main(parser=build_query_parser("corpus_pipeline.py", [run]))
