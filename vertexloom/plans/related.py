"""Articles that are linked together: for each one, the others with the most similar sets of linking articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vertexloom.plans import articles
from vertexloom.session import numbered, stash

# Articles with more links than this are hubs: pairs of their links are never formed.
MOST_LINKS = 128


def _pairs(items: str) -> Column:
    """All pairs (a, b) of a sorted array, a before b."""
    return F.expr(f"flatten(transform({items}, (x, i) -> transform(slice({items}, i + 2, size({items})), y -> struct(x as a, y as b))))")


def most_related(links: DataFrame, k: int = 10, most_links: int = MOST_LINKS) -> DataFrame:
    """The ``k`` most related others of each linked article: ``id, position, related, both, score``.

    ``links`` has distinct pairs ``src, dst``.  Two articles are as related as the sets of articles that link to
    them are similar: ``both`` link to either, and ``score`` divides that by all that link to one or
    both.  Equal scores go by id.

    Pairs come from two sides.  Articles with up to ``most_links`` links give each pair of them.  Hubs would
    give too many, but for a pair that only hubs link to, nothing counts except which hubs those are and how many
    articles link to each of the two.  So among the articles with the same hubs only the ``k + 1`` that fewest link
    to can be among anyone's best, and all articles with the same hubs and as many linkers have the same best.
    """
    degrees = links.groupBy("src").agg((F.count("*") > most_links).alias("hub"))
    links = stash(links.join(degrees, "src"), "marked-links")
    hubs = F.array_sort(F.collect_list(F.when(F.col("hub"), F.col("src"))))
    sets = stash(links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("linkers"), hubs.alias("hubs")), "linked-articles")

    lists = links.where("not hub").groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("items"))
    met = lists.select(F.explode(_pairs("items")).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count("*").alias("both"))
    for end in ("a", "b"):
        met = met.join(sets.select(F.col("id").alias(end), F.col("linkers").alias(f"linkers_{end}"), F.col("hubs").alias(f"hubs_{end}")), end)
    met = stash(met.withColumn("both", F.col("both") + F.size(F.array_intersect("hubs_a", "hubs_b"))).drop("hubs_a", "hubs_b"), "linked-together")
    found = [
        met.select(F.col(x).alias("id"), F.col(y).alias("related"), "both", (F.col("linkers_a") + F.col("linkers_b")).alias("linkers"))
        for x, y in ("ab", "ba")
    ]

    def best(rows: DataFrame, group: list[str], order: list[Column], most: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        return rows.withColumn("position", place).where(F.col("position") <= most)

    of_hubs = sets.where(F.size("hubs") > 0)
    fewest = best(of_hubs, ["hubs"], [F.col("linkers"), F.col("id")], k + 1)
    fewest = fewest.select("hubs", F.struct("linkers", F.col("id").alias("related")).alias("other"))
    kinds = of_hubs.select("hubs").distinct().withColumn("hub", F.explode("hubs"))
    alike = kinds.join(kinds.select("hub", F.col("hubs").alias("other_hubs")), "hub").groupBy("hubs", "other_hubs").agg(F.count("*").alias("both"))
    groups = of_hubs.select("hubs", F.col("linkers").alias("own")).distinct()
    offered = (
        groups.join(alike, "hubs")
        .join(fewest.withColumnRenamed("hubs", "other_hubs"), "other_hubs")
        .select("hubs", "own", "both", "other.related", (F.col("own") + F.col("other.linkers")).alias("linkers"))
    )
    offered = best(offered, ["hubs", "own"], [F.desc(F.col("both") / (F.col("linkers") - F.col("both"))), F.col("related")], k + 1)
    found.append(
        of_hubs.select("id", "hubs", F.col("linkers").alias("own"))
        .join(offered, ["hubs", "own"])
        .where("id <> related")
        .select("id", "related", "both", "linkers")
    )

    # A pair may come from both sides; the greater count is then the whole one.
    whole = found[0].unionByName(found[1]).unionByName(found[2]).groupBy("id", "related").agg(F.max("both").alias("both"), F.max("linkers").alias("linkers"))
    scored = whole.select("id", "related", "both", (F.col("both") / (F.col("linkers") - F.col("both"))).alias("score"))
    return best(scored, ["id"], [F.desc("score"), F.col("related")], k).select("id", "position", "related", "both", "score")


def related_articles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` articles most often linked together with each: ``title, position, related, both, score``."""
    graph = articles.link_graph_of(articles.dump_lines(spark, folder))
    # Pairs are many, so they hold numbers; these stand in the order of the titles, which decides between equal scores.
    numbers = numbered(graph.vertices)
    links = graph.edges.select("src", "dst").distinct()
    for end in ("dst", "src"):
        links = links.join(numbers.select(F.col("id").alias(end), F.col("number").alias(f"{end}_number")), end).drop(end)
    found = most_related(links.select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst")), k)
    found = found.join(numbers.select(F.col("number").alias("id"), F.col("id").alias("title")), "id")
    others = numbers.select(F.col("number").alias("related"), F.col("id").alias("related_title"))
    return found.join(others, "related").select("title", "position", F.col("related_title").alias("related"), "both", "score")
