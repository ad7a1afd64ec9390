"""Safety-side queries: fixed feeds, manifest files, unified events, heatmaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as E
from ..operators import heatmap as H
from ..operators import manifest as M
from ..operators import trends as TR
from ..operators import zones as Z
from ..sources import feeds as FD
from ..sources import tables as T


def feed_events(spark: SparkSession, source: str, spec: FD.FeedSpec) -> DataFrame:
    return E.normalise_feed(T.read_table(spark, source, spec.name), spec)


def current_incidents(spark: SparkSession, source: str) -> DataFrame:
    return feed_events(spark, source, FD.CURRENT_INCIDENTS)


def historical_incidents(spark: SparkSession, source: str) -> DataFrame:
    return feed_events(spark, source, FD.HISTORICAL_INCIDENTS)


def complaints(spark: SparkSession, source: str) -> DataFrame:
    return feed_events(spark, source, FD.COMPLAINTS)


def full_load_events(spark: SparkSession, source: str) -> DataFrame:
    """All three fixed feeds as one classed event table (duplicates kept)."""
    return E.with_class(E.unify(
        current_incidents(spark, source), historical_incidents(spark, source), complaints(spark, source)
    ))


def manifest_events(spark: SparkSession, source: str) -> DataFrame:
    """Events of the publisher files listed in the manifest, inside each entry's window."""
    return M.manifest_events(
        T.read_table(spark, source, T.FEED_MANIFEST), T.read_table(spark, source, T.FEED_FILES)
    )


def all_events(spark: SparkSession, source: str) -> DataFrame:
    """Fixed-feed full load together with manifest-loaded events, repeats kept."""
    return E.unify(full_load_events(spark, source), manifest_events(spark, source))


def geohash_cells(spark: SparkSession, source: str) -> DataFrame:
    return H.geohash_cells(full_load_events(spark, source))


def safety_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Heat cells of the fixed-feed full load."""
    return H.heatmap(full_load_events(spark, source))


def refreshed_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Heat cells over all events: full load plus manifest-loaded files."""
    return H.heatmap_of_parts([full_load_events(spark, source), manifest_events(spark, source)])


def heatmap_by_city(spark: SparkSession, source: str, city: str = "sf") -> DataFrame:
    """Heat cells of one city. The city predicate is applied before the
    aggregate, so other cities' events never reach the shuffle."""
    return H.heatmap(full_load_events(spark, source).where(F.col("city") == F.lit(city)))


def heatmap_by_type_month(spark: SparkSession, source: str) -> DataFrame:
    return H.heatmap_by_type_month(all_events(spark, source))


def heatmap_multi_precision(spark: SparkSession, source: str) -> DataFrame:
    return H.heatmap_levels(all_events(spark, source), (5, 6, 7))


def hot_cells_top(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    return H.hottest_cells(refreshed_heatmap(spark, source), k)


def heatmap_in_date_range(spark: SparkSession, source: str, from_date: str = "2018-01-01",
                          to_date: str = "2018-12-31") -> DataFrame:
    lo, hi = F.lit(from_date).cast("date"), F.lit(to_date).cast("date")
    events = all_events(spark, source).where((F.col("occur_date") >= lo) & (F.col("occur_date") <= hi))
    return H.heatmap(events)


def city_safety_summary(spark: SparkSession, source: str) -> DataFrame:
    return E.yearly_summary(all_events(spark, source))


def feed_overlap_report(spark: SparkSession, source: str) -> DataFrame:
    return E.feed_overlap(current_incidents(spark, source), historical_incidents(spark, source))


def events_without_overlap(spark: SparkSession, source: str, cut_date: str = "2018-01-01") -> DataFrame:
    return E.without_overlap(
        current_incidents(spark, source), historical_incidents(spark, source), complaints(spark, source), cut_date
    )


def events_in_date_range(spark: SparkSession, source: str, city: str = "sf", from_date: str = "2018-01-01",
                         to_date: str = "2018-05-31") -> DataFrame:
    return E.in_date_range(all_events(spark, source), from_date, to_date, city)


def manifest_validation(spark: SparkSession, source: str) -> DataFrame:
    return M.validate(T.read_table(spark, source, T.FEED_MANIFEST), T.read_table(spark, source, T.FEED_FILES))


def manifest_load_audit(spark: SparkSession, source: str) -> DataFrame:
    return M.load_audit(T.read_table(spark, source, T.FEED_MANIFEST), T.read_table(spark, source, T.FEED_FILES))


def hot_zones(spark: SparkSession, source: str) -> DataFrame:
    """Areas of adjoining hot cells over all events, to outline on the map."""
    return Z.hot_zones(H.counts_of_parts([full_load_events(spark, source), manifest_events(spark, source)]))


def heatmap_by_class_and_hour(spark: SparkSession, source: str) -> DataFrame:
    """Heat cells per event class and hour of day over all events, for day and night layers of the map."""
    timed = M.manifest_events(T.read_table(spark, source, T.FEED_MANIFEST), T.read_table(spark, source, T.FEED_FILES), hours=True)
    timed = timed.select("city", "type", "hour", "latitude", "longitude")
    for spec in FD.FIXED_FEEDS:
        feed = E.normalise_feed(T.read_table(spark, source, spec.name), spec, hours=True)
        timed = timed.unionByName(feed.select(*timed.columns))
    return H.heatmap_by_class_hour(timed)


def heat_trend(spark: SparkSession, source: str) -> DataFrame:
    """Monthly events of each heat cell against its usual share of the city's, to show where it got worse or calmer."""
    return TR.heat_trend(all_events(spark, source))
