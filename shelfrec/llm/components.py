"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrec.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Name every linked node's component.

    ``links`` has two columns of node ids. Returns ``node`` and ``root``, a
    node that all of a component share; a node without links to others is not
    listed. In each round every node joins the neighbour (or itself) that
    comes first in a fresh random order, which shrinks what is left by a
    constant factor, so long chains take few rounds. Rows with a NULL end are
    ignored.
    """
    a, b = links.columns
    edges = materialize(
        links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links"
    )
    members = None
    round_no = 0
    while members is None or not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(round_no)).alias("o"), F.col(c).alias("node"))
        both = edges.union(edges.select("b", "a"))
        parents = materialize(
            both.groupBy("a")
            .agg(F.min(order("b")).alias("best"))
            .select(F.col("a").alias("child"), F.least("best", order("a"))["node"].alias("parent")),
            "parents",
        )
        if members is None:
            members = parents.select(F.col("child").alias("node"), F.col("parent").alias("root"))
        else:
            members = members.join(parents, members["root"] == parents["child"], "left").select(
                "node", F.coalesce("parent", "root").alias("root")
            )
        edges = materialize(
            edges.join(parents.toDF("a", "pa"), "a")
            .join(parents.toDF("b", "pb"), "b")
            .where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct(),
            "links",
        )
        round_no += 1
    return members
