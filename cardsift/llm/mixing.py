"""Resample sources to target weights with Poisson sampling, using only built-in DataFrame functions."""

from collections.abc import Mapping
from itertools import chain
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.columns import AliasedTable, text_bytes, deterministic_uniform
from cardsift.operators.lookup import Measured, join_lookup

SMOOTHING = 0.5

# Higher rates are split into several draws, whose sum is still Poisson. The draws are repartitioned across tasks.
_MAX_RATE_PER_DRAW = 128.0


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return the ``size``, target ``share`` and sampling ``rate`` of each ``source``.

    A document's size is its text length in bytes plus one for the end marker. ``weights`` are relative shares of the
    output. Sources missing from ``weights`` get a zero share, and weights for sources not in ``docs`` are ignored. A
    null source is treated like any other and keyed by ``None``. Without ``weights``, shares are proportional to
    ``size ** smoothing``, which upsamples small sources. The target output size is ``epochs`` times that of ``docs``.
    """
    if not all(
        isfinite(value) and value >= 0 for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(text_bytes() + 1).alias("size")
    )
    weight = F.pow("size", smoothing) if weights is None else _weight_by_name(weights)
    sources = Measured.of(sizes.withColumn("weight", weight)).rows
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / F.col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    smoothing: float = SMOOTHING,
    seed: int = 0,
) -> DataFrame:
    """Replicate documents by Poisson sampling at the rates from :func:`compute_source_rates`, then shuffle the copies.

    Returns the columns of ``docs`` plus the ``copy`` index and the ``shuffle_key`` that the rows are sorted by.
    Counts and order depend only on id, text and ``seed``, not on partitioning. Duplicate rows therefore get the same
    count, but sorting their copies is still spread over as many tasks as read them. Null ids and texts are sampled
    like any other value. The result is empty if no source has a positive weight.
    """
    rates = compute_source_rates(docs, weights, epochs, smoothing)
    rates = Measured.of(
        rates.filter("rate > 0").select(F.struct("source").alias("source"), "rate")
    )
    aliased = AliasedTable(docs, "copy", "shuffle_key")
    source = F.struct(F.col("source").cast("string").alias("source"))
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    df = aliased.rows(source=source, identity=doc_hash, origin=F.spark_partition_id())

    n_draws = F.ceil(F.col("rate") / _MAX_RATE_PER_DRAW)
    draws = join_lookup(df, rates, ["source"], "inner")
    draws = draws.withColumn("draw", F.explode(F.sequence(F.lit(0), n_draws - 1)))
    if not rates.rows.filter(n_draws > 1).isEmpty():
        draws = draws.repartition("identity", "draw", "origin")
    n_copies = poisson_quantile(
        deterministic_uniform("identity", "draw"), F.col("rate") / n_draws
    )
    copies = draws.select("*", F.posexplode(F.array_repeat(F.lit(True), n_copies)))
    copies = copies.withColumn("copy", F.col("pos") * n_draws + F.col("draw"))
    keyed = copies.withColumn("shuffle_key", F.xxhash64("copy", "identity"))
    return aliased.restored(keyed.orderBy("shuffle_key", "origin"))


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``. Supports a ``mean`` up to 700."""

    def make_state(count: Column, pmf: Column, remaining: Column) -> Column:
        return F.struct(
            count.alias("count"), pmf.alias("mass"), (remaining - pmf).alias("missing")
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = make_state(count, acc["mass"] * mean / count, acc["missing"])
        return F.when(acc["missing"] > 0, next_state).otherwise(acc)

    # The tail probability beyond this count is negligible at double precision.
    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 12).cast("int"))
    return F.aggregate(
        counts,
        make_state(F.lit(0), F.exp(-mean), probability),
        update_state,
        lambda acc: acc["count"],
    )


def _weight_by_name(weights: Mapping[str | None, float]) -> Column:
    entries = (
        (F.lit(name), F.lit(float(weight)))
        for name, weight in weights.items()
        if name is not None
    )
    source_weight = F.try_element_at(
        F.create_map(*chain.from_iterable(entries)).cast("map<string, double>"),
        "source",
    )
    null_source_weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    return F.coalesce(source_weight, null_source_weight, F.lit(0.0))
