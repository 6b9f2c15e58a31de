"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import RunFolder


def connected_components(links: DataFrame, run: RunFolder) -> DataFrame:
    """``(node, component)`` for every node that has a smaller node in its component.

    ``links`` has columns ``a`` and ``b`` (long). Each round, every node hooks to its smallest
    linked neighbour, the chains this makes are followed to their ends, and the links are rewritten
    between those ends; links inside one component vanish. A node hooks once, so all hooks together
    form a forest whose roots are the smallest node of each component. Roots and unlinked nodes are
    not returned: their component is the node itself.
    """
    live = run.keep(_oriented(links.select("a", "b")))
    hooks = None
    while not live.isEmpty():
        step = follow(run.keep(live.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component"))), run)
        ends = (
            live.join(step.withColumnsRenamed({"node": "hi", "component": "a"}), "hi")
            .join(step.withColumnsRenamed({"node": "lo", "component": "end"}), "lo", "left")
            .select("a", F.coalesce("end", "lo").alias("b"))
        )
        before, live = live, run.keep(_oriented(ends))
        run.drop(before)
        hooks = step if hooks is None else hooks.unionByName(step)
    if hooks is None:
        return live.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return follow(hooks, run)


def follow(hooks: DataFrame, run: RunFolder) -> DataFrame:
    """Replace each node's parent by the end of its chain of parents, doubling the step each round."""
    while True:
        ahead = hooks.select(F.col("node").alias("component"), F.col("component").alias("next"))
        joined = hooks.join(ahead, "component", "left")
        doubled = run.keep(joined.select("node", F.coalesce("next", "component").alias("component"), F.col("next").isNotNull().alias("moved")))
        if doubled.filter("moved").isEmpty():
            return doubled.select("node", "component")
        hooks = doubled.select("node", "component")


def _oriented(links: DataFrame) -> DataFrame:
    return (
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )
