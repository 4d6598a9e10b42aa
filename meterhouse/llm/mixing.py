"""Mixing sources to target weights by Poisson replication, in SQL expressions alone."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from meterhouse.llm.distributions import build_poisson_cdf
from meterhouse.llm.frames import (
    broadcast_if_small,
    let,
    create_literal_table,
    get_shuffle_partitions,
)
from meterhouse.sources.storage import materialize

_BYTES_PER_PARTITION = 256 * 2**20
_COPIES_PER_BLOCK = 1024


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Per ``source``: its ``n_bytes``, its target ``weight``, and the ``rate`` that reaches it.

    A weight is a share of the mix's bytes, and the mix is ``epochs`` times as large as the corpus.
    A document counts as its text (null: empty) and one separator byte. Given ``weights`` are scaled
    to add up to 1 over the sources that occur, and an unlisted source gets 0. Without them, a
    source weighs its size to the power ``exponent``: 1 keeps the natural shares, 0 levels them.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("epochs and weights cannot be negative")
    size = coalesce(octet_length("text"), lit(0)) + 1
    sources = documents.groupBy("source").agg(F.sum(size).alias("n_bytes"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("n_bytes", lit(exponent)))
    else:
        given = create_literal_table(
            sources.sparkSession, weights.items(), "name: string, weight: double"
        )
        listed = col("source").eqNullSafe(col("name"))
        sources = (
            sources.join(given, listed, "left").drop("name").fillna({"weight": 0.0})
        )
    sources = materialize(sources, "source-sizes")
    all_bytes, all_weights = sources.agg(F.sum("n_bytes"), F.sum("weight")).first()
    weight = col("weight") / (all_weights or 1.0)
    rate = weight * (epochs * (all_bytes or 0)) / col("n_bytes")
    return sources.select(
        "source", "n_bytes", weight.alias("weight"), rate.alias("rate")
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document a Poisson number of times, and shuffle all copies into one random order.

    The mean is the ``rate`` of the document's source, from :func:`repetition_rates`. The count
    inverts the distribution at a hash of the seed, ``doc_id`` and ``text``, so a retry or another
    partitioning gives the same mix, and raising a rate only adds copies.

    Returns a row per copy with all input columns, ``copy_no`` (from 1) and ``shuffle_key``, in
    ascending order of that key. These two replace input columns of the same names. Null is a source
    like any other, null ids and texts are mixed as they are, and equal rows draw equal counts.
    """
    tables = materialize(_build_inverse_cdf_tables(rates), "poisson-tables")
    tables = broadcast_if_small(
        tables, expr("8 * size(cdf) + ifnull(octet_length(source), 0)")
    )
    identity = (lit(seed), col("row.doc_id"), col("row.text"))
    drawn = (
        documents.select(struct("*").alias("row"))
        .withColumn("draw", xxhash64(*identity))
        .join(tables, col("row.source").eqNullSafe(col("source")))
    )
    passed = let(
        _hash_to_uniform(col("draw")),
        lambda u: F.size(F.filter("cdf", lambda p: p <= u)),
    )
    copies = _explode_copies(drawn, col("least") + passed).withColumn(
        "shuffle_key", _hash_to_uniform(xxhash64("draw", "copy_no"))
    )

    # The keys are uniform, so equal key ranges are equal partitions and no sampling pass is needed.
    mix_bytes = rates.agg(F.sum(col("rate") * col("n_bytes"))).first()[0] or 0
    partitions = max(
        get_shuffle_partitions(documents), int(mix_bytes // _BYTES_PER_PARTITION)
    )
    added = ("copy_no", "shuffle_key")
    carried = [
        col("row")[c].alias(c) for c in documents.columns if c.lower() not in added
    ]
    return (
        copies.select(*carried, *added)
        .repartitionById(partitions, (col("shuffle_key") * partitions).cast("int"))
        .sortWithinPartitions("shuffle_key")
    )


def _build_inverse_cdf_tables(rates: DataFrame) -> DataFrame:
    """Per source, the cumulative probabilities of the counts from ``least`` upwards."""
    return (
        build_poisson_cdf(rates.filter("rate > 0"), ["source"], col("rate"))
        .groupBy("source")
        .agg(F.min("k").alias("least"), sort_array(collect_list("cdf")).alias("cdf"))
    )


def _explode_copies(frame: DataFrame, count: Column) -> DataFrame:
    """Explode to ``copy_no`` 1 to ``count``, in blocks so that a huge count needs no huge array."""

    def blocks(n: Column) -> Column:
        firsts = when(n > 0, sequence(lit(1), n, lit(_COPIES_PER_BLOCK)))
        return transform(
            firsts, lambda i: array(i, least(i + _COPIES_PER_BLOCK - 1, n))
        )

    block = col("block")
    return frame.withColumn("block", explode(let(count, blocks))).withColumn(
        "copy_no", explode(sequence(block[0], block[1]))
    )


def _hash_to_uniform(hashed: Column) -> Column:
    """A 64-bit hash as a double from 0 up to, but excluding, 1."""
    return shiftrightunsigned(hashed, 11) / float(2**53)
