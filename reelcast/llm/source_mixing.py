"""Mixing of sources to target weights by a tree of token budgets.

Documents are leaves' members in a tree such as domain - language - source.  A
token budget flows from the root downwards by weight.  No node gets more than
its documents can give; what a short node cannot use goes to its siblings first,
and only what all children of a node cannot use goes to that node's siblings.
Every leaf then takes whole passes over its documents and, for the rest, the first ones of
one more pass.  Its documents lie on a seeded circle, and each pass starts at a place of its
own.  A document that does not fit is stepped over; what a leaf of long documents cannot
spend goes to its siblings too.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.shared import written

#: Share of all tokens that the mixture may hold.
BUDGET_SHARE = 0.8
#: Without a target, a node weighs its tokens to this power: small sources gain.
TEMPERATURE = 0.5
MAX_EPOCHS = 4
SEED = 7
#: Budgets are dealt anew while whole documents leave more than this share of them unspent.
UNSPENT_SHARE = 0.01
#: Arcs of a leaf's circle.  Documents with a larger share of its tokens than one in so many
#: are decided on singly; there are fewer of them than that.
ARCS = 1024

Event = tuple[int, int | None, int]  # arc, place of a long document or None for all short ones, tokens


def count_words(text: Column) -> Column:
    """White-space separated words, the token measure used unless one is given."""
    trimmed = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    return F.when(trimmed == "", 0).otherwise(
        F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit(""))) + 1).cast("long")


def allot(leaves: DataFrame, levels: Sequence[str], budget: Column | float,
          targets: Mapping[tuple, float] | None = None,
          temperature: float = TEMPERATURE) -> DataFrame:
    """``leaves`` (levels, tokens, capacity) with ``budget``, the tokens each may take.

    The whole ``budget`` is a number or an aggregate of the leaves.
    ``targets`` maps a path, for example ``("web", "de")``, to its weight among its
    siblings; other nodes weigh their tokens to the power ``temperature``.
    """
    above = None
    total = float(leaves.agg(budget).first()[0] or 0) if isinstance(budget, Column) else budget
    parents: list[str] = []
    for depth, level in enumerate(levels, 1):
        path = list(levels[:depth])
        weight = F.pow(F.col("tokens"), F.lit(temperature))
        for target, value in (targets or {}).items():
            if len(target) == depth:
                same = [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(path, target)]
                weight = F.when(_all(same), F.lit(float(value))).otherwise(weight)
        nodes = (leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity"))
                 .withColumn("weight", F.greatest(weight, F.lit(1e-9))))
        nodes = _join(nodes, above, parents) if parents else nodes.withColumn("budget", F.lit(total))
        siblings = Window.partitionBy(*[F.col(p) for p in parents] or [F.lit(0)])
        order = siblings.orderBy(F.col("capacity") / F.col("weight"), F.col(level))
        full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        # The common rate per weight is highest just when all smaller siblings are used up.
        nodes = nodes.withColumn("rate", (F.col("budget") - full) / open_weight)
        nodes = nodes.withColumn("rate", F.max("rate").over(siblings))
        above = nodes.select(*path, F.least(F.col("capacity").cast("double"), F.col("weight") * F.col("rate"))
                             .alias("budget"))
        parents = path
    return _join(leaves, above, list(levels))


def _all(conditions: Sequence[Column]) -> Column:
    total = F.lit(True)
    for condition in conditions:
        total = total & condition
    return total


def _join(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Inner join in which nulls are equal."""
    renamed = right.select(*[F.col(c).alias(f"_{c}") if c in columns else F.col(c) for c in right.columns])
    return left.join(renamed, _all([F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])).drop(
        *[f"_{c}" for c in columns])


def last_pass(events: Sequence[Event], rest: float, start: int) -> tuple[list[int], int, int, int]:
    """What a pass takes that begins at arc ``start`` and may cost ``rest`` tokens.

    Returns the places of the long documents taken; the number of arcs whose short
    documents are all taken; the tokens for those of the next arc; and the tokens left
    unspent because nothing more fits.
    """
    left, taken = int(rest + 1e-6), []
    for arc, place, tokens in sorted(events, key=lambda e: ((e[0] - start) % ARCS, e[1] is not None, e[1] or 0)):
        if tokens <= left:
            left -= tokens
            if place is not None:
                taken.append(place)
        elif place is None:
            return taken, (arc - start) % ARCS, left, 0
    return taken, ARCS, 0, left


def _is_long() -> Column:
    return F.col("tokens") * ARCS > F.col("total")


def _spend(leaves: DataFrame, names: Sequence[str], budget_share: float, max_epochs: int,
           targets: Mapping[tuple, float] | None, temperature: float, seed: int) -> DataFrame:
    """Leaves with ``passes``, and in ``last`` what one more pass takes, given their ``events``."""
    choose = F.udf(lambda events, rest, start: last_pass(events, rest, start),
                   "taken array<long>, arcs int, rest long, unspent long")
    leaves = leaves.withColumn("capacity", F.col("tokens") * max_epochs).withColumn("settled", F.lit(False))
    leaves = leaves.withColumn("passes", F.lit(0).cast("long")).withColumn("start", F.lit(0)).withColumn(
        "last", F.lit(None).cast("struct<taken:array<long>,arcs:int,rest:long,unspent:long>"))
    budget = float(leaves.agg(F.sum("tokens")).first()[0] or 0) * budget_share
    while True:
        dealt = allot(leaves, names, budget, targets, temperature)
        passes = F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9)
        dealt = dealt.withColumn("passes", F.when(F.col("settled"), F.col("passes")).otherwise(passes))
        dealt = dealt.withColumn("start", F.pmod(F.xxhash64(*names, "passes", F.lit(seed)), F.lit(ARCS)).cast("int"))
        rest = F.greatest(F.col("budget") - F.col("passes") * F.col("tokens"), F.lit(0.0))
        dealt = dealt.withColumn("last", F.when(F.col("settled"), F.col("last")).otherwise(choose("events", rest, "start")))
        dealt = written(dealt, "leaf-budgets")
        wasteful = ~F.col("settled") & (F.col("last.unspent") > F.col("budget") * UNSPENT_SHARE)
        unspent, count = dealt.agg(F.sum(F.when(wasteful, F.col("last.unspent"))), F.count_if(wasteful)).first()
        if not unspent or unspent <= UNSPENT_SHARE * budget:
            return dealt.select(*names, F.col("tokens").alias("total"), "passes", "start", "last.*")
        # Those that waste most keep what they have; the others may use what that sets free.
        wasteful = wasteful & (F.col("last.unspent") >= unspent / count)
        leaves = dealt.withColumn("capacity", F.when(wasteful, F.col("budget") - F.col("last.unspent"))
                                  .otherwise(F.col("capacity").cast("double")))
        leaves = leaves.withColumn("settled", F.col("settled") | wasteful).drop("budget")


def mix(docs: DataFrame, levels: Mapping[str, Column | str], key: str = "doc_id", text: str = "text",
        targets: Mapping[tuple, float] | None = None, budget_share: float = BUDGET_SHARE,
        max_epochs: int = MAX_EPOCHS, temperature: float = TEMPERATURE, seed: int = SEED) -> DataFrame:
    """One row per document: ``key``, the tree levels, ``tokens`` and ``copies``.

    ``levels`` names the levels from the root down and gives each one's column.
    ``copies`` is how often the mixture holds the document, 0 to ``max_epochs``.
    A null level value is a node of its own; a null or empty text has no tokens and
    costs nothing, so it stays once.  Repeated rows are documents of their own.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    place = F.xxhash64(F.col(key), F.lit(seed))
    rows = written(docs.select(F.col(key).alias("key"), count_words(F.col(text)).alias("tokens"),
                               place.alias("place"), F.pmod(place, F.lit(ARCS)).cast("int").alias("arc"),
                               *[(F.col(c) if isinstance(c, str) else c).alias(n)
                                 for n, c in zip(names, levels.values())]), "document-tokens")
    totals = written(rows.groupBy(*names).agg(F.sum("tokens").alias("total")), "leaf-tokens")
    events = _join(rows, totals, names).groupBy(*names, "total", "arc", F.when(_is_long(), F.col("place")).alias("place"))
    leaves = events.agg(F.sum("tokens").alias("tokens")).groupBy(*names, F.col("total").alias("tokens")).agg(
        F.collect_list(F.struct("arc", "place", "tokens")).alias("events"))
    plan = _spend(written(leaves, "leaves"), names, budget_share, max_epochs, targets, temperature, seed)

    placed = _join(rows, plan, names).withColumn("step", F.pmod(F.col("arc") - F.col("start"), F.lit(ARCS)))
    short_end = (F.col("step") == F.col("arcs")) & ~_is_long()
    within = Window.partitionBy(*names).orderBy("place", "key").rowsBetween(Window.unboundedPreceding, 0)
    ends = placed.where(short_end).withColumn("more", F.sum("tokens").over(within) <= F.col("rest"))
    others = placed.where(~short_end).withColumn("more", F.when(
        _is_long(), F.array_contains("taken", F.col("place"))).otherwise(F.col("step") < F.col("arcs")))
    copies = F.when(F.col("tokens") == 0, 1).otherwise(
        F.least(F.col("passes") + F.col("more").cast("int"), F.lit(max_epochs))).cast("long")
    return others.unionByName(ends).select(
        F.col("key").alias(key), *[F.col(n).alias(c) for n, c in zip(names, levels)], "tokens",
        copies.alias("copies"))
