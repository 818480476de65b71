"""Choosing one option per item within a total budget, by a price on what the budget limits.

At a price ``w`` every item takes the option with the largest value - w * cost.  As
the price rises, items move to cheaper options, each at prices of its own.  The
search is for the lowest price at which the total cost fits the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.sources.sinks import materialize

COLLECTED = 10_000  # price steps that the driver takes in at once, at most
RANGES = 1_000  # of prices, told apart in one pass
EXACT = "decimal(38,6)"  # costs are added up as decimals, so that their order doesn't matter


def plan_within_budget(options: DataFrame, item: str, option: str, value: str, cost: str, budget: float | None = None) -> DataFrame:
    """``options`` reduced to one per ``item``: the plan at the lowest price whose total ``cost`` is within ``budget``.

    No plan of the same or a lower total cost has a higher total ``value``.  Ties go to the lower
    cost, then to the smaller ``option``.  If no plan fits, it is the cheapest one.  The
    default budget lies midway between the cheapest plan and the one that ignores cost.
    An item's options should be few; they are put into one row.
    """
    choices = options.groupBy(item).agg(F.collect_list(F.struct(F.lit(0.0).alias("price"), F.col(cost).alias("cost"), F.col(option).alias("option"), F.col(value).alias("value"))).alias("options"))
    path = F.aggregate("options", F.array(_first("options")), lambda path, _: F.concat(path, _next(path, F.col("options"))))
    paths = materialize(choices.select(item, path.alias("path")), "budget-paths")
    steps = paths.select(F.posexplode("path").alias("at", "step"), "path").where("at > 0")
    steps = steps.select("step.price", (F.get("path", F.col("at") - 1)["cost"] - F.col("step.cost")).cast(EXACT).alias("saved"))
    free, least = paths.agg(F.sum(F.get("path", F.lit(0))["cost"].cast(EXACT)), F.sum(F.element_at("path", -1)["cost"].cast(EXACT))).first()
    if free is None:
        return options.limit(0)
    excess = (free - least) / 2 if budget is None else free - type(free)(str(budget))
    price = _price(steps, excess) if excess > 0 else 0.0
    chosen = F.element_at(F.filter("path", lambda step: step["price"] <= F.lit(price)), -1)
    return paths.select(item, chosen.alias("chosen")).select(item, F.col("chosen.option").alias(option), F.col("chosen.value").alias(value), F.col("chosen.cost").alias(cost))


def _first(options: str) -> Column:
    """The option with the largest value."""
    best = F.array_min(F.transform(options, lambda o: F.struct((-o["value"]).alias("low"), o["cost"].alias("cost"), o["option"].alias("option"), o.alias("whole"))))
    return best["whole"]


def _next(path: Column, options: Column) -> Column:
    """The option that the last one of a path gives way to, with the price at which it does."""

    def after(last: Column) -> Column:
        cheaper = F.filter(options, lambda o: o["cost"] < last["cost"])
        priced = F.transform(
            cheaper,
            lambda o: F.struct(((last["value"] - o["value"]) / (last["cost"] - o["cost"])).alias("price"), o["cost"].alias("cost"), o["option"].alias("option"), o["value"].alias("value")),
        )
        return F.slice(F.sort_array(priced), 1, 1)

    return F.flatten(F.transform(F.slice(path, -1, 1), after))


def _price(steps: DataFrame, excess) -> float:
    """The lowest price up to which the steps save at least ``excess``; infinite if all of them don't."""
    found, low, high = steps.agg(F.sum("saved"), F.min("price"), F.max("price")).first()
    if found is None or found < excess:
        return float("inf")
    while steps.select("price").distinct().limit(COLLECTED + 1).count() > COLLECTED:
        edges = steps.agg(F.percentile_approx("price", [i / RANGES for i in range(1, RANGES)], 100 * RANGES)).first()[0]
        # The range of a price is the first edge that it doesn't exceed.
        edge = F.coalesce(F.array_min(F.filter(F.array(*map(F.lit, sorted(set(edges)))), lambda e: e >= F.col("price"))), F.lit(high))
        saved = steps.groupBy(edge.alias("edge")).agg(F.sum("saved").alias("saved"), F.min("price").alias("low")).orderBy("edge").collect()
        for part in saved:
            if part["saved"] >= excess:
                break
            excess -= part["saved"]
        if part["low"] == part["edge"]:
            return part["edge"]
        steps, high = steps.where(F.col("price").between(part["low"], part["edge"])), part["edge"]
    for row in steps.groupBy("price").agg(F.sum("saved").alias("saved")).orderBy("price").collect():
        excess -= row["saved"]
        if excess <= 0:
            return row["price"]
    return high
