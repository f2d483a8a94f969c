"""Proxy and anomaly scores that prioritise addresses for fraud review."""

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    from_json,
    greatest,
    length,
    lit,
    log,
    log1p,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    try_divide,
    when,
)

from tillstream.analytics.buyers import ADDRESS
from tillstream.analytics.partners import complaints_per_address
from tillstream.analytics.subnets import build_flag_index
from tillstream.models.behaviour import (
    FACETS,
    compute_activity,
    is_held_out,
    compute_facet_distributions,
)
from tillstream.operators.address_index import with_address
from tillstream.operators.lookup import Lookup
from tillstream.operators.running import with_running_totals
from tillstream.schemas import columns
from tillstream.scratch import checkpoint

# Smoothing strength: pseudocount of purchases added to each address from the average distribution.
_TYPICAL_PURCHASES = 20
_ACTIVITY_COLUMNS = ("purchases", "active_hours", "busiest_hour")
_FEATURE_KEYS = ["facet", "value"]


def score_proxies(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Estimate each valid address's probability of being an anonymous proxy from its purchases.

    A logistic regression is trained on the proxy flags of addresses that are not ``held_out``.
    Addresses and their blocks are not features, so a high score on an unflagged address is worth
    investigating. Each time-of-day bin, price bin and category has its own coefficient.
    """
    flagged = build_flag_index(networks).attach(
        with_address(_with_features(purchases)), skewed=False
    )
    addresses = checkpoint(
        flagged.select(
            ADDRESS,
            coalesce(col("proxy") > 0, lit(False)).alias("is_proxy"),
            is_held_out(col(ADDRESS)).alias("held_out"),
            "features",
        )
    )
    label = col("is_proxy").cast("double")
    training = addresses.where(~col("held_out")).withColumn("label", label)
    proxy_rate = training.agg(avg("label")).first()[0] or 0.0
    if proxy_rate in (0, 1):
        return addresses.withColumn("score", lit(proxy_rate)).drop("features")
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training)
    score = vector_to_array(col("probability"))[1].alias("score")
    return model.transform(addresses).select(ADDRESS, "is_proxy", "held_out", score)


def score_anomalies(purchases: DataFrame) -> DataFrame:
    """Rank all valid addresses by anomaly score; ``place`` 1 is the most anomalous.

    Hours, prices and categories are measured by KL divergence from the average distribution, and
    pace by the peak hourly purchase count. Each ``_score`` column is that metric's z-score across
    addresses, floored at zero. ``score`` is their Euclidean norm, and ``reason`` names the
    largest.
    """
    metric_names = ("pace", *FACETS)
    metrics = checkpoint(
        compute_activity(purchases)
        .withColumn("pace", log1p("busiest_hour"))
        .join(
            _compute_kl_divergences(
                checkpoint(compute_facet_distributions(purchases, *FACETS))
            ),
            ADDRESS,
            "left",
        )
        .fillna(0.0, FACETS)
    )

    stats = metrics.agg(
        *(array(avg(name), stddev_pop(name)) for name in metric_names)
    ).first()
    z_scores = {
        name: greatest((col(name) - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
        for name, (mean, stddev) in zip(metric_names, stats)
    }
    named_scores = (
        struct(z.alias("z"), lit(name).alias("name")) for name, z in z_scores.items()
    )
    top_metric = greatest(*named_scores)
    # Round so that the ranking does not depend on floating-point summation order in the means.
    scored = metrics.select(
        ADDRESS,
        "purchases",
        *(F.round(z, 4).alias(f"{name}_score") for name, z in z_scores.items()),
        F.round(sqrt(reduce(add, (z * z for z in z_scores.values()))), 4).alias(
            "score"
        ),
        when(top_metric["z"] > 0, top_metric["name"]).alias("reason"),
    )
    ranked = with_running_totals(
        scored, [], [desc("score"), asc(ADDRESS)], {"place": lit(1)}
    )
    return ranked.drop("place_overall")


def with_complaints(ranked: DataFrame, complaints: DataFrame) -> DataFrame:
    """Add the number of ``complaints`` against each address."""
    counts = complaints_per_address(complaints)
    return ranked.join(counts, ADDRESS, "left").fillna(0, ["complaints"])


def compute_review_yield(ranked: DataFrame) -> DataFrame:
    """Compute the cumulative lift from reviewing the top 1, 2, 4, ... ranked addresses.

    ``ranked`` must have ``place`` and ``complaints`` columns. ``complained_of`` counts the
    ``reviewed`` addresses with a complaint, and ``lift`` compares that rate with random selection.
    """
    depth = length(F.bin(2 * col("place") - 1)).alias("depth")
    rank_buckets = ranked.groupBy(depth).agg(
        count("*").alias("addresses"), count_if(col("complaints") > 0).alias("named")
    )
    sum_exprs = {"reviewed": col("addresses"), "complained_of": col("named")}
    base_rate = col("complained_of_overall") / col("reviewed_overall")
    lift = try_divide(col("complained_of") / col("reviewed"), base_rate)
    cumulative = with_running_totals(
        checkpoint(rank_buckets), [], [col("depth")], sum_exprs, slices=col("depth")
    )
    return cumulative.select(*sum_exprs, lift.alias("lift"))


def _with_features(purchases: DataFrame) -> DataFrame:
    """Build a sparse ``features`` vector of activity metrics and facet shares per valid address."""
    shares = compute_facet_distributions(purchases, *FACETS)
    order = [col(name) for name in _FEATURE_KEYS]
    feature_ids = Lookup(
        with_running_totals(
            shares.select(_FEATURE_KEYS).distinct(), [], order, {"n": lit(1)}
        )
    )
    index = (col("n") - 1 + len(_ACTIVITY_COLUMNS)).cast("int").alias("index")
    entries = sort_array(collect_list(struct(index, "share"))).alias("entries")
    entries_by_address = (
        feature_ids.join(shares, _FEATURE_KEYS).groupBy(ADDRESS).agg(entries)
    )

    def append_entries(head: Column, field: str) -> Column:
        return concat(head, coalesce(col("entries")[field], array()))

    # JSON is the only built-in way to convert columns to a sparse vector; type 0 means sparse.
    vector = struct(
        lit(0).alias("type"),
        lit(len(_ACTIVITY_COLUMNS) + feature_ids.rows.count()).alias("size"),
        append_entries(lit(list(range(len(_ACTIVITY_COLUMNS)))), "index").alias(
            "indices"
        ),
        append_entries(array(*map(log1p, _ACTIVITY_COLUMNS)), "share").alias("values"),
    )
    parsed = from_json(
        to_json(struct(vector.alias("vector"))), columns(vector=VectorUDT())
    )
    addresses = compute_activity(purchases).join(entries_by_address, ADDRESS, "left")
    return addresses.select(ADDRESS, parsed["vector"].alias("features"))


def _compute_kl_divergences(shares: DataFrame) -> DataFrame:
    """Compute the Kullback-Leibler divergence from the average distribution per address and facet.

    Smoothing limits the effect of small samples. It also gives all of an address's unobserved
    values the same ratio to their baseline share, so they reduce to one term and need no rows.
    """
    value_totals = checkpoint(
        shares.groupBy(_FEATURE_KEYS).agg(F.sum("share").alias("part"))
    )
    facet_totals = value_totals.groupBy("facet").agg(F.sum("part").alias("whole"))
    baseline = value_totals.join(broadcast(facet_totals), "facet")
    baseline = baseline.select(
        *_FEATURE_KEYS, (col("part") / col("whole")).alias("usual")
    )

    prior = col("usual")
    smoothed_total = col("total") + _TYPICAL_PURCHASES
    posterior = (col("count") + _TYPICAL_PURCHASES * prior) / smoothed_total
    unseen_ratio = _TYPICAL_PURCHASES / smoothed_total
    divergence = F.sum(posterior * log(posterior / prior)) + (
        1 - F.sum(prior)
    ) * unseen_ratio * log(unseen_ratio)
    return (
        Lookup(baseline)
        .join(shares, _FEATURE_KEYS)
        .groupBy(ADDRESS, "facet", "total")
        .agg(F.round(divergence, 12).alias("divergence"))
        .groupBy(ADDRESS)
        .pivot("facet", list(FACETS))
        .sum("divergence")
    )
