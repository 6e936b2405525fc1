"""Secret scan that links the parts of a credential.

Some spans are secrets by their look alone: assignments to a password or token,
access identifiers and long hexadecimal strings.  Others are weak: a bare random
string, a login name or a service address means little alone, but a login beside
a secret is a credential.  Weak spans are reported only if their complements lie
within one scope, measured from the end of one span to the start of the other.  Of the
spans that start no later, the furthest end decides; of the others, the nearest start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.shared import written

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group whose length counts, its least length, and role in a credential.
PARTS = (
    ("assign", ASSIGN, 2, 6, "secret"),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20, "login"),
    ("hex", r"[0-9a-f]{24,}", 0, 24, "secret"),
    ("bare", r"(?<![A-Za-z0-9+/=_.-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])"
             r"[A-Za-z0-9+/]{24,}+={0,2}+(?![A-Za-z0-9+/=_.-])", 0, 24, "secret"),
    ("login", r"""(?i)\b(?:user_?name|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?[a-z0-9@._-]{3,}""",
     0, 0, "login"),
    ("endpoint", r"""(?i)\b(?:https?|ftps?|s3|ssh|postgres|postgresql|mysql|mongodb|redis|amqp)://[^\s"'<>]{4,}""",
     0, 0, "endpoint"),
)
STRONG = ("assign", "access", "hex")
#: What must be near a weak span of a role.
NEEDS = {"secret": ("login",), "login": ("secret",), "endpoint": ("login", "secret")}
#: Complements have at most so many characters between them.
SCOPE = 300


def _matches(text: Column, index: int) -> Column:
    """Every match of a part's pattern: place in order, characters since the last match, length."""
    kind, pattern, group, least, _ = PARTS[index]
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    between = F.split(text, pattern, -1)
    counted = F.regexp_extract_all(text, regex, F.lit(group)) if group else found
    rows = F.transform(F.arrays_zip(found.alias("found"), between.alias("gap"), counted.alias("counted")),
                       lambda m, i: F.struct(F.lit(index).alias("kind"), i.alias("i"),
                                             F.length(m["gap"]).alias("gap"), F.length(m["found"]).alias("length"),
                                             (F.length(m["counted"]) >= least).alias("valid")))
    rows = F.filter(rows, lambda m: m["length"].isNotNull())
    return F.when(text.rlike(pattern), rows)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per document: ``key`` and ``spans``, sorted by start and kind.

    A span is a struct of ``start``, ``end`` (exclusive, both in characters),
    ``kind`` and ``strong``.  Spans of different kinds may overlap.  A null or empty
    text has no span; repeated rows and null keys are documents of their own.
    """
    own = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    none = F.array().cast("array<struct<kind:int,i:int,gap:int,length:int,valid:boolean>>")
    found = F.concat(*[F.coalesce(_matches(F.col("text"), i), none) for i in range(len(PARTS))])
    # Numbers of rows are drawn as the table is written, and stay what they are from then on.
    rows = written(own.select(F.monotonically_increasing_id().alias("row"), "key", found.alias("found")),
                   "credential-parts")
    parts = rows.select("row", F.explode("found").alias("m")).select("row", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    parts = (parts.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far)).where("valid")
             .select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))
    role = F.element_at(F.array(*[F.lit(p[4]) for p in PARTS]), F.col("kind") + 1)
    strong = F.col("kind") < len(STRONG)
    parts = parts.select("*", role.alias("role"), strong.alias("strong"))
    spans = parts.where("strong").unionByName(_linked(parts, scope))
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "strong"))).alias("s"))
    spans = spans.select("row", F.transform("s", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.element_at(F.array(*[F.lit(p[0]) for p in PARTS]), s["kind"] + 1).alias("kind"),
        s["strong"].alias("strong"))).alias("spans"))
    empty = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("row", "key").join(spans, "row", "left").select(
        F.col("key").alias(key), F.coalesce("spans", empty).alias("spans"))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts that have all their complements within the scope."""
    # Frames that grow from one side only, as Spark computes these in one go.
    earlier = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    kinds = [p[0] for p in PARTS]
    # A random string that is a login's own value is no secret beside it.
    login_end = F.max(F.when(F.col("kind") == kinds.index("login"), F.col("end"))).over(earlier)
    parts = parts.withColumn("login_end", login_end).where(
        (F.col("kind") != kinds.index("bare")) | F.col("login_end").isNull() | (F.col("login_end") <= F.col("start")))
    near = parts.select("*", *[F.max(F.when(F.col("role") == r, F.col("end"))).over(earlier).alias(f"{r}_before")
                               for r in ("login", "secret")])
    near = near.select("*", *[F.min(F.when(F.col("role") == r, F.col("start"))).over(later).alias(f"{r}_after")
                              for r in ("login", "secret")])

    def beside(r: str) -> Column:
        return (F.coalesce(F.col("start") - F.col(f"{r}_before") <= scope, F.lit(False))
                | F.coalesce(F.col(f"{r}_after") - F.col("end") <= scope, F.lit(False)))

    fits = [(F.col("role") == r) & reduce(Column.__and__, map(beside, needs)) for r, needs in NEEDS.items()]
    return near.where(~F.col("strong") & reduce(Column.__or__, fits)).select("row", "kind", "start", "end", "role", "strong")
