from datetime import date

import pytest

from tests.support import assert_rows, trip, write_tables
from tollgauge import AuditConfig, GhostLimits, open_data
from tollgauge.config import DEFAULT_ZONE_IDS
from tollgauge.plans import audit, volume


def test_json_overrides_only_specified_fields():
    config_json = '{"toll_start": "2025-02-01", "zone_ids": [7], "ghost": {"speed_mph": 80}, "donors": [[2024, 1]]}'
    assert AuditConfig.from_json(config_json) == AuditConfig(
        toll_start=date(2025, 2, 1),
        zone_ids=(7,),
        ghost=GhostLimits(speed_mph=80),
        donors=((2024, 1),),
    )


@pytest.mark.parametrize(
    "fields",
    [
        {"before_year": 2025},
        {"first_month": 4},
        {"imputed_month": 13},
        {"donors": ()},
        {"donors": ((2024, 1.5),)},
    ],
)
def test_rejects_invalid_parameters(fields):
    with pytest.raises(ValueError):
        AuditConfig(**fields)


def test_default_zone_matches_published_zone(spark, small_dir):
    assert open_data(spark, small_dir).zone.members == DEFAULT_ZONE_IDS


def test_audits_different_toll_with_custom_config(spark, tmp_path, output_dir):
    config = AuditConfig(
        toll_start=date(2031, 12, 2),
        zone_ids=(77,),
        before_year=2029,
        after_year=2031,
        first_month=12,
        last_month=12,
        ghost=GhostLimits(speed_mph=10),
    )
    pickups = [
        "2029-12-31 23:00",
        "2031-12-01",
        "2031-12-02",
        "2031-12-03",
        "2031-02-01",
        "2030-12-05",
    ]
    data_dir = write_tables(
        tmp_path, [trip(pickup, dropoff_loc=77) for pickup in pickups]
    )

    assert audit.toll_impact_summary(
        spark, data_dir, output_dir, config
    ).first().asDict(recursive=True) == {
        "revenue_2031": 5.0,
        "q1_2029_vol": 1,
        "q1_2031_vol": 3,
        "q1_pct_change": 200.0,
        "ghost_count": 4,
        "suspicious_vendors": [{"vendor_id": 1, "ghost_count": 4}],
    }
    assert_rows(
        volume.border_effect(spark, data_dir, config).select(
            "count_2029", "count_2031"
        ),
        [(1, 3)],
    )
