"""What listings would cost by their place, room type, score and safety: a least-squares fit for each city."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sinks.lineage import cut_lineage

_FITTED = "city string, neighbourhood string, room_type string, base double, by_score double, by_events double"
_PLACE = ("city", "neighbourhood")
_VALUES = ("score", "events", "price")


def expected_prices(listings: DataFrame) -> DataFrame:
    """``listings`` with their ``expected_price`` and the ``ratio`` of the price to it; below 1 is cheap.

    The rows have ``city``, ``neighbourhood``, ``room_type``, ``price`` above 0,
    ``score`` and ``events``. In each city the logarithm of the price is fitted as a
    constant of the neighbourhood, one of the room type (NULL is a type of its own), and
    multiples of the score and of ln(1 + ``events``). Only sums for each neighbourhood
    and room type are fitted in one task, never the listings themselves.
    """
    logs = {"score": F.col("score"), "events": F.log1p("events"), "price": F.log("price")}
    rows = cut_lineage(listings.select("*", *(value.alias(f"_{name}") for name, value in logs.items())))
    means = rows.groupBy(*_PLACE).agg(*(F.avg(f"_{name}").alias(f"_mean_{name}") for name in _VALUES))
    apart = rows.join(means, list(_PLACE)).select(
        *_PLACE, "room_type", *(f"_mean_{name}" for name in _VALUES), *((F.col(f"_{name}") - F.col(f"_mean_{name}")).alias(name) for name in _VALUES)
    )
    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a in _VALUES[:2] for b in _VALUES]
    sums = apart.groupBy(*_PLACE, "room_type").agg(
        F.count("*").alias("n"), *(F.sum(name).alias(name) for name in _VALUES), *products, *(F.first(f"_mean_{name}").alias(f"mean_{name}") for name in _VALUES)
    )
    fitted = sums.groupBy("city").applyInPandas(_fit_city, _FITTED).select(
        *_PLACE, F.col("room_type").alias("_type"), "base", "by_score", "by_events"
    )
    of_type = [rows[name] == fitted[name] for name in _PLACE] + [rows["room_type"].eqNullSafe(fitted["_type"])]
    expected = F.exp(F.col("base") + F.col("by_score") * F.col("_score") + F.col("by_events") * F.col("_events"))
    priced = rows.join(fitted, of_type).select(*(rows[name] for name in listings.columns), expected.alias("expected_price"))
    return priced.withColumn("ratio", F.col("price") / F.col("expected_price"))


def _fit_city(sums: pd.DataFrame) -> pd.DataFrame:
    """Constants and multiples of a city from the sums of its neighbourhoods and room types.

    Values are taken less their neighbourhood's mean, which leaves the other
    unknowns. Of several best fits, which all give the same prices, one is taken.
    """
    kind, kinds = pd.factorize(sums["room_type"], use_na_sentinel=False)
    place, places = pd.factorize(sums["neighbourhood"])
    n, k = sums["n"].to_numpy(float), len(kinds)
    counts = np.zeros((len(places), k))
    np.add.at(counts, (place, kind), n)
    shares = counts / counts.sum(1, keepdims=True)
    squares, right = np.zeros((k + 2, k + 2)), np.zeros(k + 2)
    squares[:k, :k] = np.diag(counts.sum(0)) - counts.T @ shares
    for i, name in enumerate(_VALUES[:2], k):
        squares[i, :k] = squares[:k, i] = np.bincount(kind, sums[name], k)
        squares[i, k:] = [sums[f"{name}_{other}"].sum() for other in _VALUES[:2]]
        right[i] = sums[f"{name}_price"].sum()
    right[:k] = np.bincount(kind, sums["price"], k)
    # What rounding alone can leave of a value that is the same throughout each neighbourhood.
    noise = [*(1e-12 * counts.sum(0)), *(1e-24 * (n * sums[f"mean_{name}"] ** 2).sum() for name in _VALUES[:2])]
    scale = np.where(squares.diagonal() > noise, 1 / np.sqrt(np.maximum(squares.diagonal(), 1e-300)), 0)
    weights = scale * (np.linalg.pinv(squares * np.outer(scale, scale), rcond=1e-11, hermitian=True) @ (scale * right))
    by_score, by_events = weights[k:]
    base = sums["mean_price"] + weights[kind] - (shares @ weights[:k])[place] - by_score * sums["mean_score"] - by_events * sums["mean_events"]
    return sums[[*_PLACE, "room_type"]].assign(base=base, by_score=by_score, by_events=by_events)
