"""Exact item co-occurrence counts, such as the number of baskets containing two given products.

Enumerating a group's pairs is quadratic in its size, so it is done only for narrow groups, where
the cost per row is bounded. Wide groups, such as a reseller's basket, are never expanded;
``wide_groups`` searches them instead. No group is dropped and no count is approximated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import salted_join, skew_join
from tillhouse.operators.ordering import top_k
from tillhouse.operators.reshape import symmetrize_pairs
from tillhouse.operators.wide_groups import WideGroups
from tillhouse.sources.scratch import materialize

WIDE_GROUP_THRESHOLD = 200

# Round similarities to this many decimals so that floating-point noise does not break ties.
RANKING_DECIMALS = 9


class ItemCooccurrence:
    """Finds items that co-occur in at least ``min_support`` groups.

    ``memberships`` holds distinct rows of ``group`` and ``item``. Results have item columns ``a``,
    ``b`` and ``c``; each is a struct of the ``item`` and its ``support`` (its number of groups).
    """

    def __init__(
        self,
        memberships: DataFrame,
        min_support: int = 1,
        wide_above: int = WIDE_GROUP_THRESHOLD,
    ):
        self._min_shared = min_support
        self._wide_above = wide_above

        support = memberships.groupBy("item").agg(F.count("*").alias("support"))
        frequent = skew_join(
            memberships, support.filter(F.col("support") >= min_support), ["item"]
        )
        members = materialize(
            frequent.select("group", F.struct("support", "item").alias("a"))
        )
        wide_groups = materialize(
            members.groupBy("group")
            .count()
            .filter(F.col("count") > wide_above)
            .drop("count")
        )
        self._narrow, self._wide = members, None
        if not wide_groups.isEmpty():
            self._narrow = skew_join(members, wide_groups, ["group"], "left_anti")
            self._wide = WideGroups(
                skew_join(members, wide_groups, ["group"], "left_semi")
            )

    def strongest_partners(self, k: int, by_cosine: bool = False) -> DataFrame:
        """Return the top ``k`` items ``b`` for each ``a``, with ``shared``, ``cosine`` and ``rank``.

        Items are ranked by co-occurrence count or cosine similarity, with ties broken by item.
        """
        pairs = symmetrize_pairs(self._pairs_seen_in_narrow_groups(), "a", "b")
        if self._wide is not None:
            # Any other item ranks below all of these, unless it also co-occurs in a narrow group.
            wide_pairs = self._wide.best_partners(k, self._min_shared, by_cosine)
            pairs = _keep_max_pair_counts(pairs.unionByName(wide_pairs))
        cosine = F.col("shared") / F.sqrt(
            F.col("a.support").cast("double") * F.col("b.support")
        )
        score = F.round("cosine", RANKING_DECIMALS) if by_cosine else F.col("shared")
        return top_k(
            pairs.withColumn("cosine", cosine), ["a.item"], [-score, "b.item"], k
        )

    def pairs(self) -> DataFrame:
        """Return each frequent pair once as ``a``, ``b`` and ``shared``, rarer item first."""
        pairs = self._pairs_seen_in_narrow_groups()
        if self._wide is None:
            return pairs
        return _keep_max_pair_counts(
            pairs.unionByName(self._wide.pairs(self._min_shared))
        )

    def triples(self, pairs: DataFrame) -> DataFrame:
        """Extend ``pairs()`` to distinct frequent triples, as ``a``, ``b``, ``c`` and ``shared``.

        A triple combines two frequent pairs that have the same first item and co-occur in groups.
        Since that item is the rarest of the three, a high-support item never has to be extended.
        """
        occurrences = skew_join(
            self._listed_pairs(), pairs.select("a", "b"), ["a", "b"], "left_semi"
        )
        if self._wide is not None:
            candidates = salted_join(
                self._wide.members, pairs.select("a", "b"), ["a"], F.col("group")
            )
            wide_members = self._wide.members.withColumnRenamed("a", "b")
            occurrences = occurrences.unionByName(
                skew_join(candidates, wide_members, ["group", "b"], "left_semi")
            )
        projected = occurrences.select(
            F.struct("group", "a.item").alias("group"), F.struct("a", "b").alias("item")
        )
        triple_counts = ItemCooccurrence(
            materialize(projected), self._min_shared, self._wide_above
        ).pairs()
        return triple_counts.select(
            "a.item.a", "a.item.b", F.col("b.item.b").alias("c"), "shared"
        )

    def _listed_pairs(self) -> DataFrame:
        grouped = self._narrow.groupBy("group").agg(
            F.sort_array(F.collect_list("a")).alias("members")
        )
        exploded = grouped.select("*", F.posexplode("members").alias("place", "a"))
        following_items = F.slice("members", F.col("place") + 2, self._wide_above)
        return exploded.select("group", "a", F.explode(following_items).alias("b"))

    def _pairs_seen_in_narrow_groups(self) -> DataFrame:
        """Return frequent pairs that co-occur in a narrow group, counted across all groups."""
        pairs = self._listed_pairs().groupBy("a", "b").agg(F.count("*").alias("shared"))
        if self._wide is not None:
            pairs = self._wide.add_overlaps(materialize(pairs))
        return pairs.filter(F.col("shared") >= self._min_shared)


def _keep_max_pair_counts(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs by maximum count, so a full count overrides one from wide groups only."""
    return pairs.groupBy("a", "b").agg(F.max("shared").alias("shared"))
