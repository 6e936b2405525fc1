"""SpotSigs fingerprints: chains of content words that follow common words.

Natural prose is full of articles, prepositions and auxiliaries; menus and other
page furniture are not.  Each such anchor word spots the next three content words,
and the set of all spots of a text is its fingerprint.  Two fingerprints are
compared by the Jaccard likeness of their sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.shared import bind, written

#: Common words of English, German, French and Spanish that serve as anchors.
ANCHORS = ("a an and are as at be by for from had has have he in is it of on or that the this to was were "
           "which will with you "
           "auf aus das dem den der des die ein eine einer für im ist mit nicht sich und von zu zum "
           "au avec ce dans du elle est et il la le les ne par pas plus pour que qui sur un une "
           "al con como del el en era las lo los más no para por se su una y").split()
CHAIN = 3
LIKENESS = 0.8
_MARK = "\x01"  # follows an anchor; no word holds it


def spots(text: Column) -> Column:
    """The sorted set of spot hashes of a text.

    Text without any anchor (headings, lists, other languages) is spotted at
    every word.  Chains at the end of a text may be shorter than three words.  A
    null text, or one without letters and digits, has an empty set.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def chained(words: Column) -> Column:
        # Each content word with the anchors before it, and last of all the anchors that none follows.
        marked = F.transform(words, lambda w: F.concat(w, F.when(w.isin(ANCHORS), _MARK).otherwise(" ")))
        steps = F.split(F.array_join(marked, ""), " ")
        none = F.array().cast("array<long>")

        def spotted(content: Column, step: Column, i: Column) -> Column:
            anchors = F.split(step, _MARK)
            return bind(F.slice(content, i + 1, CHAIN), lambda chain: F.transform(
                F.slice(anchors, F.lit(1), F.size(anchors) - 1), lambda a: F.xxhash64(a, chain)))

        return bind(steps, lambda steps: bind(
            F.transform(F.slice(steps, F.lit(1), F.size(steps) - 1), lambda s: F.substring_index(s, _MARK, -1)),
            lambda content: F.flatten(F.transform(steps, lambda s, i: F.when(
                F.contains(s, F.lit(_MARK)), spotted(content, s, i)).otherwise(none)))))

    def of(words: Column) -> Column:
        return bind(chained(words), lambda found: F.when(F.size(found) > 0, found).otherwise(
            F.transform(words, lambda w, i: F.xxhash64(F.slice(words, i + 1, CHAIN + 1)))))

    return F.array_sort(F.array_distinct(bind(words, of)))


def fingerprint(spots: Column) -> Column:
    """A spot set as a short text: 32 hexadecimal digits, equal for equal sets."""
    return F.md5(F.concat_ws(",", spots.cast("array<string>")).cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two spot sets, 0 to 1; two empty sets are alike."""
    both = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - both
    return F.when(total == 0, F.lit(1.0)).otherwise(both / total)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    least: float = LIKENESS) -> tuple[DataFrame, DataFrame]:
    """Membership (``key``, ``class_id``) of every row, and likely copies among classes.

    Rows with equal fingerprints form a class named by its smallest key, so exact
    copies never meet each other.  The second table holds ``a``, ``b`` and
    ``likeness`` for every two classes at least ``least`` alike.  Sets are
    partitioned by length: one that is shorter than ``least`` times another cannot
    reach that likeness, so only equal and neighbouring length classes meet.  Of
    each set only its rarest spots are looked up, as many as two alike sets cannot
    both miss.  Texts without any spot form one class; rows with a null key belong
    to the class of their fingerprint.
    """
    sets = docs.select(F.col(key).alias("key"), spots(F.col(text)).alias("spots"))
    sets = written(sets.withColumn("print", fingerprint(F.col("spots"))), "spot-sets")
    classes = sets.groupBy("print").agg(F.min("key").alias("class_id"), F.first("spots").alias("spots"))
    classes = written(classes, "spot-classes")
    members = sets.select("key", "print").join(classes.select("print", "class_id"), "print").drop("print")

    one = classes.where("class_id is not null and size(spots) > 0").select("class_id", "spots")
    each = one.select("class_id", F.size("spots").alias("n"), F.explode("spots").alias("spot"))
    known = each.groupBy("spot").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ranked = each.join(known, "spot", "left").groupBy("class_id", "n").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("holders", F.lit(1)).alias("holders"), "spot"))).alias("by"))
    reach = F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1
    length_class = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1 / least)) + 1e-9)
    rare = ranked.select("class_id", "n", length_class.alias("length_class"),
                         F.explode(F.slice("by", F.lit(1), reach.cast("int"))).alias("s"))
    rare = rare.where("s.holders > 1").select("class_id", "n", "length_class", F.col("s.spot").alias("spot"))
    left = rare.select(F.col("class_id").alias("a"), F.col("n").alias("n_a"), "spot", "length_class")
    right = rare.select(F.col("class_id").alias("b"), F.col("n").alias("n_b"), "spot",
                        F.explode(F.array(F.col("length_class"), F.col("length_class") + 1)).alias("length_class"))
    pairs = (left.join(right, ["spot", "length_class"]).where("a != b and n_b <= n_a")
             .where(F.col("n_b") >= F.col("n_a") * least - 1e-9)
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    with_sets = (pairs.join(one.select(F.col("class_id").alias("a"), F.col("spots").alias("spots_a")), "a")
                 .join(one.select(F.col("class_id").alias("b"), F.col("spots").alias("spots_b")), "b"))
    alike = with_sets.select("a", "b", likeness(F.col("spots_a"), F.col("spots_b")).alias("likeness"))
    return members.select("key", "class_id"), alike.where(F.col("likeness") >= least)
