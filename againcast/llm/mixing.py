"""Mix sources according to target weights, with exact word budgets.

Each source's documents are ordered by a deterministic hash. A running sum of their word counts in that
order determines where the source's budget runs out; a budget larger than the source is first filled
with full epochs. Because hashes are uniform, equal-width hash ranges split even the largest source into
balanced tasks without sampling. Each range is summed independently and offset by the total of the
preceding ranges.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from againcast.functions.measures import Measure
from againcast.llm.corpus import WORD_PATTERN, doc_id, hash_to_uniform, sanitized_text
from againcast.llm.expressions import find_match_spans
from againcast.operators.keyed import lookup_join
from againcast.operators.ranges import Ranges, task_count
from againcast.operators.running import with_row_number, with_running_aggregates
from againcast.sources.scratch import stage
from againcast.validation import require_columns

RANGES_PER_TASK = 4

# These prefixes make source keys non-null and sort them by code point, with the null source last.
_NAMED, _UNNAMED = "0", "1"


@dataclass(frozen=True)
class MixSettings:
    """Settings for splitting a word budget across sources by weight.

    The budget is ``share`` times the corpus word count, and each source is capped at ``max_epochs``.
    ``weights`` maps sources to weights (missing sources get 0; None is the null source). A sequence of
    weights is assigned round-robin to the sources in code-point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A recipe needs weights and a share of at least 0, and at least one epoch"
            )


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row.

    ``taken`` is the number of words sampled across all epochs, and sums to the rounded ``target`` within
    each source. A capped source's shortfall is redistributed to the others by weight. Null is treated as
    a separate source, and null or empty text has size 0. Duplicate rows are allocated one after another;
    their relative order does not affect the result.
    """
    plan = _planned(docs, doc_id(), settings).withColumnRenamed("document", "doc_id")
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the mixed corpus with the schema of ``docs``, emitting each row once per epoch that samples it.

    The document that exhausts a source's budget is truncated after its last sampled word. Documents
    with no words are excluded.
    """
    plan = _planned(docs, F.struct("*"), settings).where("taken > 0")
    words_left = F.explode(F.sequence("taken", F.lit(1).cast("long"), -F.col("size")))
    text = F.col("document.text")
    remaining = F.col("words_left")
    truncated = F.left(
        text, find_match_spans(text, WORD_PATTERN)[(remaining - 1).cast("int")]["end"]
    )
    sampled_doc = F.col("document").withField(
        "text", F.when(remaining < F.col("size"), truncated).otherwise(text)
    )
    return (
        plan.withColumn("words_left", words_left)
        .select(sampled_doc.alias("taken"))
        .select("taken.*")
    )


def _planned(docs: DataFrame, document: Column, settings: MixSettings) -> DataFrame:
    require_columns(docs, ["doc_id", "text", "source"], "The corpus")
    source = F.col("source").cast("string")
    keyed = docs.select(
        document.alias("document"),
        source.alias("source"),
        F.coalesce(F.concat(F.lit(_NAMED), source), F.lit(_UNNAMED)).alias(
            "source_key"
        ),
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        hash_to_uniform(F.lit(settings.seed), doc_id(), sanitized_text()).alias("key"),
    ).withColumn(
        "range", F.floor(F.col("key") * RANGES_PER_TASK * task_count(docs.sparkSession))
    )

    ranges = stage(
        keyed.groupBy("source_key", "range").agg(F.sum("size").alias("range_size"))
    )
    sources = stage(
        ranges.groupBy("source_key").agg(F.sum("range_size").alias("source_size"))
    )
    range_offsets = ranges.withColumn(
        "range_start", _exclusive_running_sum("range_size", ["source_key"], ["range"])
    )
    range_offsets = lookup_join(
        range_offsets,
        _compute_targets(stage(_with_weights(sources, settings)), settings),
        ["source_key"],
    )

    word_offset = F.col("range_start") + _exclusive_running_sum(
        "size", ["source_key", "range"], ["key", "size"]
    )
    full_epochs = F.expr("bigint(round(target)) div greatest(source_size, 1)")
    remainder = F.round("target").cast("long") - full_epochs * F.col("source_size")
    sampled_words = full_epochs * F.col("size") + F.least(
        F.greatest(remainder - word_offset, F.lit(0)), "size"
    )
    return keyed.join(range_offsets, ["source_key", "range"]).withColumn(
        "taken", sampled_words
    )


def _exclusive_running_sum(
    value_col: str, partition_by: list[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _with_weights(sources: DataFrame, settings: MixSettings) -> DataFrame:
    if isinstance(settings.weights, Mapping):
        keys = [
            _UNNAMED if name is None else _NAMED + name for name in settings.weights
        ]
        weight_map = F.map_from_arrays(
            F.lit(keys), F.lit([float(weight) for weight in settings.weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source_key")], F.lit(0.0))
        )
    numbered = with_row_number(
        sources, Ranges.of(sources, [], ["source_key"]), "position"
    )
    weight_idx = ((F.col("position") - 1) % len(settings.weights)).cast("int")
    return numbered.withColumn(
        "weight", F.lit([float(weight) for weight in settings.weights])[weight_idx]
    )


def _compute_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's target as ``min(cap, weight * scale)``, finding the scale by water-filling.

    Sources reach their caps in ascending order of cap / weight. Assuming the first k sources are capped
    underestimates the scale unless k is correct, so the true scale is the maximum over all k.
    """
    budget = settings.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = (F.col("source_size") * settings.max_epochs).cast("double")
    active_sources = sources.where("weight > 0").withColumns(
        {"cap": cap, "full_at": cap / F.col("weight")}
    )
    running_sums = with_running_aggregates(
        active_sources,
        Ranges.of(active_sources, [], ["full_at", "source_key"]),
        behind=[Measure("caps_so_far", "sum", "cap")],
        ahead=[Measure("weight_left", "sum", "weight")],
    )
    scale = running_sums.agg(
        F.max((budget - F.col("caps_so_far") + F.col("cap")) / F.col("weight_left"))
    ).first()[0]
    target = F.least(cap, F.col("weight") * (scale or 0.0))
    return sources.select("source_key", "source_size", target.alias("target"))
