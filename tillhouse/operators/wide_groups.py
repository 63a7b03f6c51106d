"""Exact item co-occurrence counts for groups that are too wide to enumerate all pairs.

Items in exactly the same wide groups are interchangeable and form an equivalence class (``kind``).
One huge group, or many duplicates of it, thus collapses to a single class. Two exact filters prune
class pairs before they are counted. Prefix filter: a class that must share n groups with another
shares one outside its n - 1 widest, so only the others are probed. Bitmap filter: a signature of
each class's groups bounds the overlap during the join, so pruned pairs are never shuffled or stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import fingerprint, null_as_false
from tillhouse.operators.joins import salted_join, skew_join
from tillhouse.operators.ordering import numbered, top_k
from tillhouse.operators.reshape import build_struct
from tillhouse.sources.scratch import materialize

# The top-k search starts on a sample in which the widest group has about this many classes, then
# expands the sample by the growth factor on each pass.
INITIAL_SAMPLE_SIZE = 64
_SAMPLE_GROWTH_FACTOR = 8

# Number of 64-bit words per signature. The widest groups get a bit each; the rest reuse those bits.
SIGNATURE_WORDS = 4


class WideGroups:
    """Overlap index over ``members``: distinct rows of ``group`` and struct ``a`` (support, item)."""

    def __init__(self, members: DataFrame):
        self.members = materialize(members)
        # XOR the group fingerprints to identify the set without collecting it into one row.
        group_hash = fingerprint(F.col("group"))
        class_id = F.struct(
            *(F.bit_xor(group_hash[half]).alias(half) for half in ("high", "low"))
        )
        self._kind_of_item = materialize(
            self.members.groupBy("a").agg(class_id.alias("kind"))
        )

        memberships = skew_join(self.members, self._kind_of_item, ["a"]).select(
            "group", "kind"
        )
        memberships = materialize(memberships.distinct())
        widths = numbered(
            memberships.groupBy("group").count(), [F.desc("count"), "group"], "number"
        )
        self._widest = widths.agg(F.max("count")).first()[0]
        # From here on, groups are keyed by rank; ``place`` numbers a class's groups, widest first.
        memberships = skew_join(memberships, widths, ["group"]).select(
            "kind", F.col("number").alias("group")
        )
        signatures = memberships.groupBy("kind").agg(
            _bitmap_signature().alias("signature")
        )
        memberships = skew_join(
            numbered(memberships, ["group"], "place", ["kind"]), signatures, ["kind"]
        )
        self._placed = materialize(
            memberships.withColumnRenamed("place_total", "groups")
        )

    def add_overlaps(self, pairs: DataFrame) -> DataFrame:
        """Increment ``shared`` by the number of wide groups that contain both ``a`` and ``b``."""
        for side in ("a", "b"):
            pairs = skew_join(pairs, self._kinds(side), [side], "left")
        overlaps = self._count_shared(
            pairs.select("kind_a", "kind_b").distinct(), self._side("a")
        )
        joined = skew_join(pairs, overlaps, ["kind_a", "kind_b"], "left")
        return joined.select(
            "a", "b", (F.col("shared") + F.zeroifnull("count")).alias("shared")
        )

    def pairs(self, min_shared: int) -> DataFrame:
        """Return all pairs ``a < b`` whose ``shared`` wide group count is >= ``min_shared``."""
        queries = self._side("a").withColumn("least", F.lit(min_shared))
        overlaps = self._overlaps(queries, self._side("b"), F.lit(True))
        with_item_a = salted_join(self._kinds("a"), overlaps, ["kind_a"], F.col("a"))
        item_pairs = salted_join(with_item_a, self._kinds("b"), ["kind_b"], F.col("a"))
        return item_pairs.filter("a < b").select("a", "b", "shared")

    def best_partners(self, count: int, min_shared: int, by_cosine: bool) -> DataFrame:
        """Return at least the top ``count`` matches ``b`` per ``a``, with their ``shared`` counts.

        Only wide groups are considered. The top matches in a sample of the classes set a cutoff
        that prunes most of the next sample. The last sample is all classes, so the result is exact.
        """

        def sort_key(shared: Column) -> Column:
            score = (
                shared * shared / F.col("b.support")
                if by_cosine
                else shared.cast("double")
            )
            return build_struct(weakness=-score, item=F.col("b.item"))

        # Request one extra match to allow for the self-match.
        k = count + 1
        top_items = materialize(
            top_k(self._kinds("b"), ["kind_b"], [sort_key(F.lit(1))], k)
        )
        targets = skew_join(
            self._side("b"), top_items.filter("rank = 1").drop("rank"), ["kind_b"]
        )
        cutoffs = top_items.limit(0).select(
            F.col("kind_b").alias("kind_a"), sort_key(F.lit(1))
        )

        for stride in _sampling_strides(self._widest):
            # For either metric, the score is a lower bound on the overlap.
            min_overlap = F.greatest(F.ceil(-F.col("bar.weakness")), F.lit(min_shared))
            queries = skew_join(
                self._side("a"), cutoffs.toDF("kind_a", "bar"), ["kind_a"], "left"
            )
            sample = targets.filter(F.pmod("kind_b.low", F.lit(stride)) == 0)
            is_candidate = ~null_as_false(
                sort_key(_overlap_upper_bound()) > F.col("bar")
            )
            overlaps = self._overlaps(
                queries.withColumn("least", min_overlap), sample, is_candidate
            )
            matches = skew_join(overlaps, top_items.drop("rank"), ["kind_b"])
            top_matches = materialize(
                top_k(matches, ["kind_a"], [sort_key(F.col("shared"))], k)
            )
            cutoffs = top_matches.filter(F.col("rank") == k).select(
                "kind_a", sort_key(F.col("shared"))
            )

        pairs = skew_join(self._kinds("a"), top_matches, ["kind_a"])
        return pairs.filter(F.col("a") != F.col("b")).select("a", "b", "shared")

    def _overlaps(
        self, queries: DataFrame, targets: DataFrame, is_candidate: Column
    ) -> DataFrame:
        """Return the candidate class pairs whose ``shared`` count reaches the query's ``least``."""
        is_probed = F.col("place_a") >= F.col("least")
        pair_keys = ["kind_a", "kind_b"]
        joined = salted_join(
            queries.filter(is_probed), targets, ["group"], F.col("kind_a")
        )
        filtered = joined.filter(
            (_overlap_upper_bound() >= F.col("least")) & is_candidate
        )
        candidates = materialize(
            filtered.groupBy(*pair_keys, "least").agg(F.count("*").alias("probed"))
        )
        unprobed_counts = self._count_shared(
            candidates.select(*pair_keys), queries.filter(~is_probed)
        )
        shared = F.col("probed") + F.zeroifnull("count")
        verified = candidates.join(unprobed_counts, pair_keys, "left").filter(
            shared >= F.col("least")
        )
        return verified.select(*pair_keys, shared.alias("shared"))

    def _count_shared(self, pairs: DataFrame, groups_of_a: DataFrame) -> DataFrame:
        """Count, per pair, the given groups of ``kind_a`` that also contain ``kind_b``."""
        pair_groups = salted_join(
            pairs, groups_of_a.select("kind_a", "group"), ["kind_a"], F.col("kind_b")
        )
        shared_groups = skew_join(
            pair_groups, self._side("b"), ["kind_b", "group"], "left_semi"
        )
        return shared_groups.groupBy("kind_a", "kind_b").count()

    def _kinds(self, side: str) -> DataFrame:
        return self._kind_of_item.toDF(side, f"kind_{side}")

    def _side(self, side: str) -> DataFrame:
        columns = ("kind", "place", "groups", "signature")
        return self._placed.withColumnsRenamed(
            {name: f"{name}_{side}" for name in columns}
        )


def _bitmap_signature() -> Column:
    word_index = F.expr("`group` div 64") % SIGNATURE_WORDS
    mask = F.expr("1L << int(`group` % 64)")
    words = (F.when(word_index == i, mask).otherwise(0) for i in range(SIGNATURE_WORDS))
    return F.array(*map(F.bit_or, words))


def _overlap_upper_bound() -> Column:
    """Bound the overlap from above: each bit set in only one signature implies an unshared group."""

    def compute_bound(side: str, other_side: str) -> Column:
        bits = F.col(f"signature_{side}")
        other_bits = F.col(f"signature_{other_side}")
        unshared = (
            bits[i].bitwiseAND(F.bitwise_not(other_bits[i]))
            for i in range(SIGNATURE_WORDS)
        )
        return F.col(f"groups_{side}") - sum(map(F.bit_count, unshared))

    return F.least(compute_bound("a", "b"), compute_bound("b", "a"))


def _sampling_strides(max_width: int) -> list[int]:
    """Return the sampling stride for each pass, decreasing to 1 (all classes)."""
    strides = [1]
    while max_width > INITIAL_SAMPLE_SIZE * strides[0]:
        strides.insert(0, strides[0] * _SAMPLE_GROWTH_FACTOR)
    return strides
