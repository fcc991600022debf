"""Mix sources to target weights by repeating documents.

Word counts are summed per source, each source gets a target and so a
repetition rate, and each document is taken floor(rate) times plus once more
with a probability equal to the rate's fraction.  That last draw is a hash of
the document, so reruns agree and no state is kept.

Everything is DataFrame expressions.  Only per-source rows are gathered: one
row per source and map task is shuffled, whatever a source's share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ballotline.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
# Weights in the order of the sources' names, repeating.
WEIGHTS = (5, 2, 1)
# A source is never repeated more often than this.
MAX_REPEATS = 3
# Hash seeds tried per source; the one whose draw lands nearest the target is kept.
SEEDS = 64


def word_count(text: Column) -> Column:
    """Number of space-separated words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, draw_key``: what mixing needs of each document, without its text.

    ``draw_key`` identifies the document in the draws.  Documents without an id
    are told apart by their text.
    """
    unnamed = F.when(F.col("doc_id").isNull(), F.col("text"))
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", unnamed).alias("draw_key"))


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target, rate`` per source of ``sizes`` (source, size).

    The targets share the total size by weight.  A target above ``max_repeats``
    times its source's size stops there, and the excess is shared again by
    weight, until none is above.  Sources take their weights in code point
    order, NULL last.

    The resharing has a closed form: with sources ordered by cap / weight, those
    up to some point are capped and the others get one common level times their
    weight.  The windows see one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    capped = (per_source.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level_here = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                  / F.sum("weight").over(onwards))
    levels = capped.withColumn("level_here", level_here)
    reached = F.when(F.col("full_at") >= F.col("level_here"), F.col("level_here"))
    level = F.max(reached).over(everything)  # it only falls after the first source that isn't capped
    target = F.least(F.col("cap"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    rate = F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(float(max_repeats))))
    return levels.select("source", "source_size", target.alias("target"),
                         F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _copies(rate: Column, draw_key: Column, seed: Column | int) -> Column:
    """floor(rate), plus one if the document's draw under ``seed`` is below the fraction."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    draw = F.shiftrightunsigned(F.xxhash64(draw_key, seed), 11) / F.lit(float(2 ** 53))
    return F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)


def mixing_plan(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seeds: int = SEEDS) -> DataFrame:
    """``source_targets`` with the hash ``seed`` of each source, written to the work folder.

    Few or long documents make a single draw miss its target, so ``seeds`` draws
    are summed per source in one pass and the nearest one is kept.
    """
    targets = stored(source_targets(sizes, weights, max_repeats), "source-targets")
    drawn = _with_plan(sizes, targets).groupBy("plan.source").agg(
        *[F.sum(F.col("size") * _copies(F.col("plan.rate"), F.col("draw_key"), seed)).alias(f"taken_{seed}")
          for seed in range(seeds)], F.first("plan.target").alias("aim"))
    misses = [F.struct(F.abs(F.col(f"taken_{seed}") - F.col("aim")).alias("miss"), F.lit(seed).alias("seed"))
              for seed in range(seeds)]
    chosen = drawn.select("source", F.array_min(F.array(*misses))["seed"].alias("seed"))
    plan = targets.alias("t").join(chosen.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")))
    return stored(plan.select("t.*", "c.seed"), "mixing-plan")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row with its source's plan as the struct ``plan``."""
    packed = plan.select(F.struct("*").alias("plan"))
    return rows.join(packed, rows["source"].eqNullSafe(F.col("plan.source")))


def source_mix(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Per document of ``sized``: how many words the mix takes of it, repeats counted.

    Returns ``doc_id, size, source_size, target, copies, taken``.  Documents
    without words are taken 0 words.  An empty table gives an empty result.
    """
    copies = _copies(F.col("plan.rate"), F.col("draw_key"), F.col("plan.seed"))
    return _with_plan(sizes, plan).select(
        "doc_id", "size", "plan.source_size", "plan.target", copies.cast("int").alias("copies"),
        (F.col("size") * copies).cast("long").alias("taken"))


def mixed(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents themselves, each as often as the mix takes it, with their columns unchanged."""
    unnamed = F.when(docs["doc_id"].isNull(), docs["text"])
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["source"].alias("source"),
                         F.xxhash64(docs["doc_id"], unnamed).alias("draw_key"))
    copies = _copies(F.col("plan.rate"), F.col("draw_key"), F.col("plan.seed")).cast("int")
    repeated = _with_plan(packed, plan).select("doc", F.explode(F.array_repeat(F.lit(0), copies)))
    return repeated.select("doc.*")
