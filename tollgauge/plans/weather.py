"""Weather pipeline: parse saved weather archive responses, update the cache and fit the rain regression."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.operators import rain, tips
from tollgauge.operators.populations import filter_audit_year
from tollgauge.operators.relational import join_single_rows
from tollgauge.plans import stages
from tollgauge.sources.inputs import open_data
from tollgauge.sources.layouts import union_by_name
from tollgauge.sources.results import ResultStore
from tollgauge.sources.schemas import TABLE_SCHEMAS, create_null_df
from tollgauge.sources.weather_cache import merge_weather
from tollgauge.sources.weather_payloads import parse_weather_payloads
from tollgauge.workspace import materialize, generate_output_path, run_concurrently


def run_weather_stage(
    amounts: DataFrame,
    input_cache: DataFrame,
    readings: DataFrame,
    result_store: ResultStore,
) -> DataFrame:
    """Merge `input_cache` and the fetched `readings` into the stored cache, and write the economics results from it.

    `amounts` holds the toll year's `daily_amounts_spec` aggregates, and only that year's weather is used. Returns a
    one-row summary of the written results. Without weather data, `days` is 0 and the time series are still written.
    """
    weather = merge_weather(input_cache, readings, result_store.path).filter(
        year("date") == result_store.config.after_year
    )
    regression = stages.write_economics_results(amounts, weather, result_store)
    complete_days = rain.drop_incomplete_days(rain.join_weather(amounts, weather))
    return join_single_rows(
        result_store.scan_table("daily_trips").selectExpr("count(trips) AS daily_rows"),
        result_store.scan_table("monthly_tips").selectExpr(
            "count(avg_surcharge) AS tip_rows"
        ),
        complete_days.selectExpr(
            "count(*) AS days", "zeroifnull(sum(precipitation)) AS precipitation_mm"
        ),
        regression.select("correlation", "slope"),
    )


def fetched_weather_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the weather stage with no weather, with fetched weather, and with fetched weather merged into the input cache.

    The runs share one scan of the trips. Each writes its own cache and results under its `weather_source` directory.
    """
    if config.weather_store:
        raise ValueError(
            "fetched_weather_analysis builds its own caches, and takes no weather_store"
        )
    data = open_data(spark, data_dir, config)
    base_dir = output_dir or generate_output_path(spark, "weather")
    has_payloads = data.has("weather_payloads")
    payloads = (
        data.table("weather_payloads")
        if has_payloads
        else create_null_df(spark, TABLE_SCHEMAS["weather_payloads"])
    )
    amounts, readings = run_concurrently(
        spark,
        lambda: materialize(
            tips.daily_amounts_spec().of(filter_audit_year(data.trips(), config))
        ),
        lambda: materialize(parse_weather_payloads(payloads)),
    )
    input_cache = data.cached_weather()
    sources = {
        "none": (input_cache.limit(0), readings.limit(0)),
        "fetched": (input_cache.limit(0), readings),
        "merged": (input_cache, readings),
    }

    def run_for_source(source: str) -> DataFrame:
        summary = run_weather_stage(
            amounts,
            *sources[source],
            ResultStore(spark, f"{base_dir}/{source}", config),
        )
        return summary.select(lit(source).alias("weather_source"), "*")

    return union_by_name(
        run_concurrently(
            spark, *(partial(run_for_source, source) for source in sources)
        )
    )
