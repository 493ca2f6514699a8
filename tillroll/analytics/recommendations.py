"""Recommend products from what customers of similar taste buy.

The model is a mixture of taste groups (Breese, Heckerman and Kadie, 1998), fitted by expectation
maximization on all purchases. It has a row per product. While that fits a broadcast, it is taken to
the customers' ``histories``. A larger model stays a DataFrame, and every step is a join. Either way
sums are merged on the map side, so neither a best seller nor a huge account is a hot spot, and no
pairs of products or customers are formed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, expr, lit, row_number

from tillroll.analytics.customers import (
    filter_known_customer_lines,
    get_last_order_date,
)
from tillroll.analytics.histories import PurchaseHistories, as_matrix
from tillroll.operators.joins import (
    Lookup,
    build_lookup,
    join_lookup,
    build_lookup_with_metrics,
)
from tillroll.operators.sequencing import bucket_offsets, repeat_rows, with_position
from tillroll.runtime.scratch import pin, checkpoint_with_metrics

NUM_COMPONENTS = 24

# Fitting ends when a pass improves the log-likelihood by less than this share.
CONVERGENCE_TOLERANCE = 2e-3

# Each group starts with this many purchases, spread by popularity, which steadies small groups.
_PRIOR_PURCHASES = 100
# The weight of a whole history levels off towards this, so that resellers do not shape the groups.
_HISTORY_SCALE = 15
_WEIGHT_SQL = f"{_HISTORY_SCALE} / hypot(owned, {_HISTORY_SCALE}D)"
# A draft from this many of a customer's likeliest groups sets the score that others must reach.
_TOP_COMPONENTS = 3
# This part of that score is split evenly, not by share, so that far groups are hardly read.
_UNIFORM_QUOTA_SHARE = 0.25
# Rankings have this many steps per unit of taste. Like the two above, it changes no result.
_RANKING_STEPS = 32
_EPSILON = 1e-9


def _format_per_component(template: str) -> list[str]:
    return [template.format(g=group) for group in range(NUM_COMPONENTS)]


def _component_aggregates(template: str) -> list[Column]:
    return list(map(expr, _format_per_component(template)))


def _estimate_parameters(products: DataFrame) -> tuple[Lookup, list[float]]:
    """From the purchases ``credit``-ed to each group: its ``taste`` for each product, and its size.

    Both are logarithms of shares.
    """
    credits, *totals = build_lookup_with_metrics(
        products, *_component_aggregates("sum(credit_{g})")
    )
    tastes = [
        f"ln(credit_{g} / {total}D) AS taste_{g}" for g, total in enumerate(totals)
    ]
    model = credits.narrowed(lambda rows: rows.selectExpr("product_name", *tastes))
    return model, [math.log(total / sum(totals)) for total in totals]


def _compute_responsibilities(
    purchases: DataFrame, tastes: Lookup, sizes: list[float]
) -> tuple[Lookup, float]:
    """Each customer's ``share`` in each group, and the log-likelihood of all histories."""
    fits = (
        expr(f"sum(weight * taste_{g}) + {size}D AS fit_{g}")
        for g, size in enumerate(sizes)
    )
    customers = (
        join_lookup(purchases, tastes, ["product_name"])
        .groupBy("customer_id", "owned")
        .agg(*fits)
        .selectExpr(
            "*", f"greatest({', '.join(_format_per_component('fit_{g}'))}) AS best"
        )
        .selectExpr(
            "*",
            f"best + ln({' + '.join(_format_per_component('exp(fit_{g} - best)'))}) AS fit",
        )
        .selectExpr(
            "customer_id",
            "owned",
            "fit",
            *_format_per_component("exp(fit_{g} - fit) AS share_{g}"),
        )
    )
    return build_lookup_with_metrics(customers, F.sum("fit"))


def _init_expected_counts(bought: DataFrame, prior: str, seed: int) -> Lookup:
    """Each product's ``prior``, and the credits to start from: popularity with random tilts."""
    tilt = f"exp(pmod(xxhash64({seed}, {{g}}, product_name), 3500) / 1000)"
    products = bought.groupBy("product_name").agg(expr(f"{prior} AS prior"))
    return build_lookup(
        products.selectExpr(
            "*", *_format_per_component(f"prior * {tilt} AS credit_{{g}}")
        )
    )


def _has_converged(likelihood: float, before: float) -> bool:
    return likelihood - before <= CONVERGENCE_TOLERANCE * max(abs(likelihood), 1)


def _fit_by_joins(
    bought: DataFrame, credits: DataFrame, prior: str
) -> tuple[Lookup, Lookup]:
    owners = build_lookup(
        bought.groupBy("customer_id").agg(F.count("*").alias("owned"))
    )
    purchases = join_lookup(bought, owners, ["customer_id"])
    purchases = pin(purchases.withColumn("weight", expr(_WEIGHT_SQL)))
    before = -math.inf
    while True:
        tastes, sizes = _estimate_parameters(credits)
        members, likelihood = _compute_responsibilities(purchases, tastes, sizes)
        if _has_converged(likelihood, before):
            return tastes, members
        before = likelihood
        credits = join_lookup(purchases.drop("owned"), members, ["customer_id"])
        credits = credits.groupBy("product_name").agg(
            *_component_aggregates(
                f"{prior} + sum(weight * share_{{g}}) AS credit_{{g}}"
            )
        )


def _fit_by_broadcast(
    histories: PurchaseHistories, start: DataFrame
) -> tuple[Lookup, Lookup]:
    products = start.toArrow().sort_by("product_name")
    credits = as_matrix(products, _format_per_component("credit_{g}"))
    before = -math.inf
    while True:
        totals = credits.sum(axis=0)
        tastes = np.log(credits / totals)
        sizes = np.log(totals / totals.sum())
        earned, likelihood = histories.credits(tastes, sizes)
        if _has_converged(likelihood, before):
            break
        credits = as_matrix(products, ["prior"]) + earned
        before = likelihood
    model = pa.table(
        [histories.names, *tastes.T],
        ["product_name", *_format_per_component("taste_{g}")],
    )
    members = histories.memberships(tastes, sizes, _format_per_component("share_{g}"))
    return build_lookup(start.sparkSession.createDataFrame(model)), build_lookup(
        members
    )


def _fit(
    bought: DataFrame, histories: PurchaseHistories | None, start: DataFrame, prior: str
) -> tuple[Lookup, Lookup]:
    """Tastes and memberships, from the credits in ``start``."""
    if histories:
        return _fit_by_broadcast(histories, start)
    return _fit_by_joins(bought, start, prior)


def _rank_products(tastes: DataFrame) -> tuple[Lookup, Lookup]:
    """Each group's products by falling steps of taste, and its ``depths``: how many products it
    has down to each step."""
    scores = f"posexplode(array({', '.join(_format_per_component('taste_{g}'))})) AS (taste_group, taste)"
    products = tastes.selectExpr("product_name", scores).selectExpr(
        "taste_group",
        "product_name",
        f"greatest(floor(taste * -{_RANKING_STEPS}), 0) AS step",
        "hash(product_name) & 15 AS lot",
    )
    offsets = pin(bucket_offsets(products, ["step", "lot"], within=["taste_group"]))
    ranked = with_position(products, offsets, order_by=["product_name"])
    down_to = "aggregate(steps, 0L, (so_far, it) -> so_far + if(it.step <= at, it.products, 0))"
    depths = (
        offsets.groupBy("taste_group", "step")
        .agg(F.sum("count").alias("products"))
        .groupBy("taste_group")
        .agg(
            expr("collect_list(struct(step, products)) AS steps"),
            expr("max(step) AS lowest"),
        )
        .selectExpr(
            "taste_group", f"transform(sequence(0, lowest), at -> {down_to}) AS depths"
        )
    )
    return build_lookup(
        ranked.select("taste_group", "position", "product_name")
    ), build_lookup(depths)


def _initial_search_depths(members: DataFrame, wanted: int) -> DataFrame:
    """The tops of each customer's nearest groups, deep enough to leave ``wanted`` unbought."""
    groups = ", ".join(
        _format_per_component("struct(-share_{g} AS distance, {g} AS taste_group)")
    )
    nearest = f"inline(slice(sort_array(array({groups})), 1, {_TOP_COMPONENTS}))"
    return members.selectExpr(
        "customer_id", f"owned + {wanted} AS depth", nearest
    ).drop("distance")


def _required_search_depths(
    bars: DataFrame, members: Lookup, depths: Lookup
) -> DataFrame:
    """How deep to read each group's ranking to meet every product that reaches a customer's score.

    The score is split into a quota for each group. A product that reaches it gets at least the
    quota from some group (Cao and Wang, "Efficient Top-K Query Calculation in Distributed
    Networks", 2004). No customer reads more than the catalogue: one whole ranking holds it all.
    """
    shares = f"posexplode(array({', '.join(_format_per_component('share_{g}'))})) AS (taste_group, share)"
    quota = f"score * ({1 - _UNIFORM_QUOTA_SHARE}D * share + {_UNIFORM_QUOTA_SHARE / NUM_COMPONENTS}D)"
    step = f"floor((ln(share) - ln({quota}) + {_EPSILON}D) * {_RANKING_STEPS})"
    customer = Window.partitionBy("customer_id")
    return (
        join_lookup(bars, members, ["customer_id"])
        .selectExpr("customer_id", "score", shares)
        .selectExpr("customer_id", "taste_group", f"{step} AS step")
        .filter("step >= 0")
        .transform(join_lookup, depths, ["taste_group"])
        .selectExpr(
            "customer_id",
            "taste_group",
            "depths[int(least(step, size(depths) - 1))] AS depth",
            "element_at(depths, -1) AS catalogue",
        )
        .withColumn("whole", F.sum("depth").over(customer) >= col("catalogue"))
        .withColumn("leads", col("taste_group") == F.min("taste_group").over(customer))
        .filter("leads OR NOT whole")
        .selectExpr(
            "customer_id", "if(whole, catalogue, depth) AS depth", "taste_group"
        )
    )


def _candidates(lists: DataFrame, ranked: Lookup) -> DataFrame:
    """The products down to the ``depth`` of each customer's ``taste_group``."""
    places = repeat_rows(lists, col("depth")).withColumnRenamed("copy_no", "position")
    offered = join_lookup(places, ranked, ["taste_group", "position"])
    return offered.select("customer_id", "product_name")


def _top_k_by_joins(
    bought: DataFrame, tastes: Lookup, members: Lookup, wanted: int
) -> DataFrame:
    """Each customer's list, from the tops of the groups' rankings."""
    ranked, depths = _rank_products(tastes.rows)
    score = " + ".join(_format_per_component("share_{g} * exp(taste_{g})"))
    best_first = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_name"
    )

    def best_of(offered: DataFrame) -> DataFrame:
        new = offered.distinct().join(bought, bought.columns, "left_anti")
        scored = join_lookup(
            join_lookup(new, tastes, ["product_name"]), members, ["customer_id"]
        )
        return (
            scored.selectExpr("customer_id", "product_name", f"{score} AS score")
            .withColumn("position", row_number().over(best_first))
            .filter(col("position") <= wanted)
        )

    # A draft that is not full already holds all that its customer has not bought.
    draft = pin(
        best_of(_candidates(_initial_search_depths(members.rows, wanted), ranked))
    )
    bars = draft.filter(col("position") == wanted).select("customer_id", "score")
    rivals = _candidates(_required_search_depths(bars, members, depths), ranked)
    best = best_of(rivals.union(draft.select(rivals.columns)))
    return best.select("customer_id", "position", "product_name")


def recommend(
    staged: DataFrame, wanted: int = 10, held_out_days: int = 0, seed: int = 0
) -> DataFrame:
    """For each known customer, the ``wanted`` best products that they have not bought.

    The lists are those that scoring the whole catalogue would give, with ties decided by name.
    Lines of the last ``held_out_days`` are treated as if they had not happened yet.
    """
    lines = filter_known_customer_lines(staged).dropna(subset="product_name")
    if held_out_days:
        cutoff = date_sub(get_last_order_date(lines), held_out_days)
        lines = lines.filter(col("order_date") <= cutoff)
    bought, count = checkpoint_with_metrics(
        lines.select("customer_id", "product_name").distinct(), F.count("*")
    )
    if not count or wanted < 1:
        return bought.select(
            "customer_id", lit(1).alias("position"), "product_name"
        ).limit(0)

    prior = f"count(*) * {_PRIOR_PURCHASES / count}D"
    start = _init_expected_counts(bought, prior, seed)
    histories = None
    if start.is_small:
        names = start.rows.select("product_name").toArrow()[0].combine_chunks().sort()
        histories = PurchaseHistories.gather(bought, names, _WEIGHT_SQL)
    tastes, members = _fit(bought, histories, start.rows, prior)
    if not histories:
        return _top_k_by_joins(bought, tastes, members, wanted)
    shares = members.rows.select("customer_id", *_format_per_component("share_{g}"))
    return histories.best_products(shares, tastes.rows.toArrow(), wanted)
