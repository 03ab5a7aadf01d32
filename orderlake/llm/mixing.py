"""Mixes sources to target weights by systematic sampling.

Within a source every document expects the same number of copies. Documents stand
in order of size; their expected copies are summed up along that order from one
random offset, and a document is taken once for each whole number its share of the
sum crosses. The sums come from counts: rows of one source and size are dealt into
groups of bounded size, the groups' counts are summed up, and only a row's place
within its group needs a sort. So no task sees all rows of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import ensure_checkpoint_dir

#: Weights of the sources in order of name; they repeat.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word there is, and the most times a document may be taken.
SHARE, MOST_COPIES = 1.5, 2.0
#: A source and size with more than one in so many of all rows is dealt into several groups; there can be no more of them than that.
GROUPS = 10_000

ADDED = ("size", "source_size", "target", "copies")


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size; one row for each source) with the column ``target``.

    The targets add up to ``share`` times all sizes and are in proportion to the
    weights, but none is above ``most`` times its source's size: what is above is
    shared among the others by weight, until none is. Sources stand by code point,
    null last.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    weighed = weighed.withColumn("cap", most * F.col("source_size"))
    # Sources reach their caps in order of cap / weight. Level: what a unit of weight gets once all before are capped.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    whole = share * F.sum("source_size").over(Window.partitionBy())
    levels = weighed.withColumn("level", (whole - capped) / weight_left)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(Window.partitionBy())
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", tie: tuple[str, ...] = ("doc_id",), seed: int = 0, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``docs`` with the columns size, source_size, target and copies, in place of any of these names.

    ``copies`` is how often the mix takes the document, 0 to ``most``; the sizes
    taken from a source come within about one large document of its target. Equal
    sizes stand in an order drawn from ``tie`` and ``seed``, so reruns agree.
    Null sources are one source; null and empty texts have size 0 and may be
    taken too.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    keys = ["known", "source", "size", "part"]
    rows = docs.toDF(*names.values()).withColumns({
        "known": F.col(names[source]).isNotNull(), "source": F.coalesce(names[source], F.lit("")),
        "size": count_words(F.col(names[text])), "draw": F.xxhash64(F.lit(seed), *[names[c] for c in tie]),
    })
    counts = rows.groupBy("known", "source", "size").agg(F.count("*").alias("rows")).checkpoint()
    group_rows = 1 + (counts.agg(F.sum("rows")).first()[0] or 0) // GROUPS
    large = counts.where(F.col("rows") > group_rows).select("known", "source", "size", F.ceil(F.col("rows") / group_rows).alias("parts"))
    rows = rows.join(F.broadcast(large), ["known", "source", "size"], "left")
    rows = rows.withColumn("part", F.coalesce(F.pmod("draw", "parts"), F.lit(0))).drop("parts")

    by_source = counts.groupBy("known", "source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    named = by_source.select(F.when(F.col("known"), F.col("source")).alias("source"), "source_size")
    targets = source_targets(named, weights, share, most).select(
        F.col("source").isNotNull().alias("known"), F.coalesce("source", F.lit("")).alias("source"), "source_size", "target"
    )
    earlier = Window.partitionBy("known", "source").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy(*keys).agg(F.count("*").alias("rows"))
    groups = groups.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).drop("rows").join(targets, ["known", "source"])

    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("draw"))).join(groups, keys)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "known", "source"), F.lit(1 << 20)) / float(1 << 20)
    crossed = [F.floor(offset + rate * (F.col("before") + F.col("place") - k)) for k in (0, 1)]
    copies = F.least(crossed[0] - crossed[1], F.ceil(rate)).cast("long")
    return placed.select(*[F.col(n).alias(c) for c, n in names.items() if c not in ADDED], "size", "source_size", "target", copies.alias("copies"))
