"""Connected components by repeated hooking of components to their smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danbi.llm.common import written


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``labels`` (node, comp) with the components that ``edges`` (a, b) link made one.

    Every round each component takes the smallest label next to it, and that
    one's own new label with it, so the rounds grow with the logarithm of the
    longest chain. Nothing is gathered in one place.
    """
    while True:
        ends = edges.join(labels.toDF("a", "comp_a"), "a").join(labels.toDF("b", "comp_b"), "b").where("comp_a <> comp_b")
        links = written(ends.select("comp_a", "comp_b").distinct(), "component-links")
        if not links.head(1):
            return labels
        both = links.union(links.select("comp_b", "comp_a"))
        hooked = written(both.groupBy(F.col("comp_a").alias("comp")).agg(F.min("comp_b").alias("next")).where("next < comp"), "component-hooks")
        onward = hooked.toDF("next", "further")
        jump = hooked.join(onward, "next", "left").select("comp", F.coalesce("further", "next").alias("next"))
        labels = written(labels.join(jump, "comp", "left").select("node", F.coalesce("next", "comp").alias("comp")), "components")
        edges = links.toDF("a", "b")  # a component's label is one of its nodes
