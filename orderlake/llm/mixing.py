"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), with built-in functions only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import (
    broadcast_if_small,
    checkpoint_to_parquet,
    with_prefix_sums,
    word_count,
)


@dataclass(frozen=True)
class MixConfig:
    """What a mix should hold.

    ``weights`` go to the sources in code-point order, null last, and repeat. The sources share ``volume`` times
    the corpus, and none gives more than ``max_repeats`` times its size. A document's inclusion odds grow with
    its size to the power ``size_preference``; zero gives all documents of a source the same chance.
    """

    weights: Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_repeats: int = 2
    size_preference: float = 0.5
    seed: int = 42

    def __post_init__(self):
        if not self.weights or min(self.weights) <= 0:
            raise ValueError("A mix needs weights above zero.")


def _compute_source_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Share the volume by weight, and what full sources cannot take among the others.

    Sources fill up in the order of their room per weight. Supposing that all before a source are full gives a
    share per weight for the rest, and the true share is the largest of these, so no loop is needed.
    """
    numbered = with_prefix_sums(sources, ["key"], {"number": F.lit(1)})
    weights = F.lit([float(weight) for weight in recipe.weights])
    weighed = numbered.withColumns(
        {
            "weight": weights[(F.col("number") % len(recipe.weights)).cast("int")],
            "room": F.col("source_size") * recipe.max_repeats,
        }
    ).withColumn("full_at", F.col("room") / F.col("weight"))
    amounts = {"room_before": F.col("room"), "weight_before": F.col("weight")}
    ordered = checkpoint_to_parquet(
        with_prefix_sums(weighed, ["full_at", "key"], amounts)
    )
    size, weight = ordered.agg(F.sum("source_size"), F.sum("weight")).first()
    rest = (recipe.volume * (size or 0) - F.col("room_before")) / (
        F.lit(weight) - F.col("weight_before")
    )
    share = ordered.agg(F.max(rest)).first()[0] or 0.0
    return ordered.select(
        *sources.columns,
        F.least(F.col("room"), F.col("weight") * share).alias("target"),
    )


def _source_key() -> Column:
    """The source in a form that sorts null last and joins null with null."""
    return F.struct(
        F.col("source").isNull().alias("missing"),
        F.col("source").cast("string").alias("name"),
    )


def _pareto_rank(
    doc_id: Column, size: Column, plan: Column, recipe: MixConfig
) -> Column:
    """A document's random odds over its inclusion odds. Null where there is nothing to draw."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(recipe.seed), doc_id), 12) + 0.5
    ) / float(1 << 52)
    source_odds = F.try_divide(
        plan["remainder"], plan["source_size"] - plan["remainder"]
    )
    inclusion_odds = source_odds * F.try_divide(
        F.pow(size, recipe.size_preference), plan["usual_preference"]
    )
    return F.try_divide(uniform / (1 - uniform), inclusion_odds)


def _build_sampling_plans(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per source: its size and target, the copies that are certain, and the last rank in its sample."""
    # Rounded to whole numbers, the sum does not depend on the order of adding, so reruns agree exactly.
    preference = F.sum(
        F.pow("size", 1 + recipe.size_preference).cast("decimal(28, 0)")
    ).cast("double")
    sources = checkpoint_to_parquet(
        sized.groupBy("key").agg(
            F.sum("size").alias("source_size"),
            F.try_divide(preference, F.sum("size")).alias("usual_preference"),
        )
    )
    count = sources.count()
    certain = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - certain * F.col("source_size")
    plan = F.struct(
        "source_size",
        "usual_preference",
        "target",
        certain.alias("certain"),
        remainder.alias("remainder"),
    )
    plans = _compute_source_targets(sources, recipe).select("key", plan.alias("plan"))

    rank = _pareto_rank(F.col("doc_id"), F.col("size"), F.col("plan"), recipe)
    ranked = (
        sized.join(broadcast_if_small(plans, count), "key")
        .select("key", "size", "plan.remainder", rank.alias("rank"))
        .filter(F.col("rank").isNotNull())
    )
    cutoffs = (
        with_prefix_sums(
            ranked, ["rank", "size"], {"before": F.col("size")}, within=["key"]
        )
        .filter(F.col("before") + F.col("size") / 2 <= F.col("remainder"))
        .groupBy("key")
        .agg(F.max("rank").alias("cutoff"))
    )
    complete = F.col("plan").withField("cutoff", F.col("cutoff"))
    return broadcast_if_small(
        checkpoint_to_parquet(
            plans.join(cutoffs, "key", "left").select("key", complete.alias("plan"))
        ),
        count,
    )


def allocate_copies(
    docs: DataFrame, recipe: MixConfig = MixConfig(), size: Column | None = None
) -> DataFrame:
    """Add to ``(doc_id, source, text)`` how often the mix takes each row.

    The new columns are ``size`` (words, unless given), ``source_size``, the source's ``target``, ``copies`` and
    ``taken = copies * size``. Every document first gets the whole copies that its source's target makes certain.
    The rest of the target is a sample of fixed size: the documents are ranked by random odds over inclusion odds
    and taken in that order. The size is fixed in words, so a source misses its target by at most half a document.

    The draw depends on the seed, ids and sizes alone. Rows equal in source, id (null too) and size each count
    and share one fate. Null is a source, a null size is 0, and a source of size 0 has target 0. No rows give no rows.
    """
    size = word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0))
    rows = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        _source_key().alias("key"),
        size.alias("size"),
    )
    plan = F.col("plan")
    drawn = _pareto_rank(F.col("doc_id"), F.col("size"), plan, recipe) <= plan["cutoff"]
    copies = plan["certain"] + F.when(drawn, 1).otherwise(0)
    added = {
        "size": F.col("size"),
        "source_size": plan["source_size"],
        "target": plan["target"],
        "taken": copies * F.col("size"),
        "copies": copies.cast("int"),
    }
    return rows.join(
        _build_sampling_plans(checkpoint_to_parquet(rows.drop("row")), recipe), "key"
    ).select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in added
        ),
        *(column.alias(name) for name, column in added.items()),
    )


def mix_sources(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """The mix itself: every row of ``docs``, unchanged, as often as ``allocate_copies`` takes it."""
    allocated = allocate_copies(
        docs.select("doc_id", "source", "text", F.struct("*").alias("original")), recipe
    )
    return allocated.select(F.inline(F.array_repeat("original", F.col("copies"))))
