"""Connected components of entities linked by shared values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, filter_not_null
from tillhouse.operators.reshape import build_struct
from tillhouse.sources.scratch import materialize


def find_connected_components(links: DataFrame, max_sharers: int) -> DataFrame:
    """Return each ``member`` with the ``smallest`` member and the ``size`` of its component.

    Members are connected if they share a ``link`` value, unless it is null or shared by more than
    ``max_sharers`` members. A component contains all transitively connected members.

    Each iteration merges every member into its lowest-hash neighbour and contracts the graph,
    as in Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). The graph
    shrinks geometrically, so even a very long chain takes few iterations.
    """
    links = materialize(links.distinct())
    non_null_links = filter_not_null(links, "link")
    valid_links = (
        non_null_links.groupBy("link")
        .count()
        .filter(F.col("count").between(2, max_sharers))
    )
    by_link = skew_join(non_null_links, valid_links, ["link"], "left_semi").groupBy(
        "link"
    )
    cliques = _deduplicate_cliques(by_link.agg(F.collect_set("member").alias("found")))

    parent_mappings = []
    while not cliques.isEmpty():
        parents = _choose_parents(cliques, len(parent_mappings))
        parent_mappings.append(parents)
        exploded = cliques.withColumn("member", F.explode("members"))
        with_parents = skew_join(exploded, parents, ["member"], "left")
        cliques = _deduplicate_cliques(
            with_parents.groupBy("members").agg(F.collect_set("parent").alias("found"))
        )

    # Resolve roots in reverse order so that each join is only as large as its iteration's mapping.
    identity_mapping = links.select(
        "member", F.col("member").alias("parent")
    ).distinct()
    *earlier_mappings, roots = [identity_mapping, *parent_mappings]
    for parents in reversed(earlier_mappings):
        with_roots = skew_join(
            parents, roots.toDF("parent", "root"), ["parent"], "left"
        )
        roots = with_roots.select(
            "member", F.coalesce("root", "parent").alias("parent")
        )

    roots = materialize(roots)
    component_stats = roots.groupBy("parent").agg(
        F.min("member").alias("smallest"), F.count("*").alias("size")
    )
    return skew_join(roots, component_stats, ["parent"]).drop("parent")


def _deduplicate_cliques(candidates: DataFrame) -> DataFrame:
    cliques = candidates.filter(F.size("found") > 1).select(
        F.sort_array("found").alias("members")
    )
    return materialize(cliques.distinct())


def _choose_parents(cliques: DataFrame, salt: int) -> DataFrame:
    def build_sort_key(member: Column) -> Column:
        return build_struct(draw=F.xxhash64(member, F.lit(salt)), member=member)

    with_min_key = cliques.withColumn(
        "lowest", F.array_min(F.transform("members", build_sort_key))
    )
    candidates = with_min_key.withColumn("member", F.explode("members"))
    return candidates.groupBy("member").agg(F.min("lowest")["member"].alias("parent"))
