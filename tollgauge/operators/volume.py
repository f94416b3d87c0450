"""Trip volumes by zone, location and route, before and after the toll."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, try_divide

from tollgauge.config import DEFAULT_CONFIG, FLEETS, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import pct_change, sum_if, sum_over_partition
from tollgauge.functions.clock import month_bounds, month_of, timestamp_ntz_lit
from tollgauge.operators.graph import symmetrize_edges, compute_hop_distances, page_rank
from tollgauge.operators.populations import filter_comparison_years, with_zone_flags
from tollgauge.operators.relational import AggregationSpec, explode_fixed_rows, top_k
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.schemas import ROUTE_COLUMNS


def counts_toward_zone_volume(year: int, config: AuditConfig) -> Column:
    """Return a predicate for trips from source year `year` that ended in the zone during that year's comparison months.

    Requires the columns added by `with_zone_flags`.
    """
    first_day, _ = month_bounds(year, config.first_month)
    _, last_day = month_bounds(year, config.last_month)
    dropoff_time = col("dropoff_time")
    in_period = (dropoff_time >= timestamp_ntz_lit(first_day)) & (
        dropoff_time < timestamp_ntz_lit(last_day + timedelta(days=1))
    )
    return rules.from_year(year) & in_period & rules.ends_in_zone()


def compute_zone_volume(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count zone dropoffs in the comparison months by fleet and year, omitting groups with no dropoffs."""
    in_baseline_volume, in_audit_volume = (
        counts_toward_zone_volume(year, config) for year in config.years
    )
    return (
        with_zone_flags(trips, zone)
        .filter(in_baseline_volume | in_audit_volume)
        .groupBy("fleet", "src_year")
        .agg(expr("count(*) AS trips"))
    )


def compute_volume_change(
    volumes: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot the `compute_zone_volume` output by year and add the percent change, for each fleet and for 'all'."""
    year_filters = {f"q1_{year}_vol": rules.from_year(year) for year in config.years}
    fleet_filters = {
        **{fleet: col("fleet") == fleet for fleet in FLEETS},
        "all": lit(True),
    }
    fleet_rows = explode_fixed_rows(
        {
            "fleet": fleet,
            **{
                name: sum_if(in_fleet & in_year, "trips")
                for name, in_year in year_filters.items()
            },
        }
        for fleet, in_fleet in fleet_filters.items()
    )
    return volumes.agg(fleet_rows).withColumn(
        "q1_pct_change", pct_change(*year_filters)
    )


def _get_count_column_names(config: AuditConfig) -> list[str]:
    return [f"count_{year}" for year in config.years]


def _dropoff_counts_spec(config: AuditConfig, **keys: Column) -> AggregationSpec:
    """Return the spec that counts dropoffs in the comparison months by `keys`, with a column per comparison year.

    Trips are assigned by source year, regardless of the year of the dropoff timestamp.
    """
    condition = col("src_year").isin(*config.years) & month_of("dropoff_time").isin(
        *config.compared_months
    )
    return AggregationSpec(
        condition,
        keys,
        {f"count_{year}": count_if(rules.from_year(year)) for year in config.years},
    )


def location_dropoffs_spec(config: AuditConfig) -> AggregationSpec:
    """Return the aggregation spec used by `count_dropoffs_by_location`."""
    null_location_year = expr("IF(dropoff_loc IS NULL, src_year, 0)")
    return _dropoff_counts_spec(
        config, location_id=col("dropoff_loc"), unknown_in=null_location_year
    )


def count_dropoffs_by_location(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each comparison year's dropoffs by location, both inside and outside the zone.

    Null locations get a separate row per year because they may not refer to the same place in both years.
    """
    return location_dropoffs_spec(config).of(trips).drop("unknown_in")


def with_border_changes(
    dropoffs: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add `diff` and `pct_change` to the output of `count_dropoffs_by_location`.

    `pct_change` is 0 for locations with no baseline dropoffs and -100 for those with no audit-year dropoffs.
    """
    before_col, after_col = _get_count_column_names(config)
    return dropoffs.withColumns(
        {
            "diff": expr(f"{after_col} - {before_col}"),
            "pct_change": pct_change(before_col, after_col),
        }
    )


def border_effect(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Compute the change in dropoffs per location."""
    return with_border_changes(count_dropoffs_by_location(trips, config), config)


def get_top_border_increases(
    border_effect: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the top `border_effect` rows by percent change, among those above the minimum baseline count."""
    before_col, _ = _get_count_column_names(config)
    eligible_locations = border_effect.filter(
        col(before_col) > config.min_location_trips
    ).drop("diff")
    return top_k(
        eligible_locations, config.top_borders, by="pct_change", tie_break="location_id"
    )


def compute_dropoff_change_by_ring(
    trips: DataFrame,
    zone: LocationSet,
    borders: DataFrame,
    locations: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the dropoff change for each location in `locations` and for its `ring` (hop distance from the zone)."""
    edges = symmetrize_edges(borders)
    zone_nodes = zone.mark(
        edges.selectExpr("src AS node").distinct(), {"node": "inside"}
    ).filter("inside")
    distances = compute_hop_distances(edges, zone_nodes).toDF("location_id", "hops")

    count_cols = _get_count_column_names(config)
    flagged_locations = zone.mark(
        locations.selectExpr("locationid AS location_id", "zone_name"),
        {"location_id": "inside"},
    )
    location_counts = (
        flagged_locations.join(distances, "location_id", "left")
        .join(count_dropoffs_by_location(trips, config), "location_id", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "location_id", "zone_name", "IF(inside, 0, hops) AS ring", *count_cols
        )
    )
    ring_totals = (sum_over_partition(count_col, "ring") for count_col in count_cols)
    return location_counts.withColumns(
        {
            "pct_change": pct_change(*count_cols),
            "ring_pct_change": pct_change(*ring_totals),
        }
    )


def route_flow_change(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each route's trip count and share of its pickup location's trips for both years."""
    count_cols = _get_count_column_names(config)
    route_spec = _dropoff_counts_spec(
        config, **{name: col(name) for name in ROUTE_COLUMNS}
    )
    routes = with_zone_flags(route_spec.of(trips.dropna(subset=ROUTE_COLUMNS)), zone)
    crossing_type = rules.first_match(
        {
            "outside": rules.is_outside_zone(),
            "enters": rules.enters_zone(),
            "within": rules.ends_in_zone(),
        },
        "leaves",
    )
    share_exprs = (
        try_divide(count_col, sum_over_partition(count_col, "pickup_loc")).alias(
            f"share_{year}"
        )
        for year, count_col in zip(config.years, count_cols)
    )
    return routes.select(
        *ROUTE_COLUMNS,
        crossing_type.alias("crossing"),
        *count_cols,
        pct_change(*count_cols).alias("pct_change"),
        *share_exprs,
    )


def compute_location_page_rank(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each location's PageRank per comparison year, with edges weighted by trip count."""
    route_counts = (
        filter_comparison_years(trips, config)
        .dropna(subset=ROUTE_COLUMNS)
        .groupBy("src_year", *ROUTE_COLUMNS)
        .count()
    )
    ranks = page_rank(
        route_counts.toDF("src_year", "src", "dst", "weight"), graph=["src_year"]
    )
    return zone.mark(ranks, {"node": "in_zone"}).selectExpr(
        "src_year", "node AS location_id", "in_zone", "score"
    )
