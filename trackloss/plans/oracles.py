"""Equivalent SQL for DuckDB, one statement per job, with the raw tables registered as views
under their names.  The statements live beside the code they check; this module only fills
in the ones built from others."""

from __future__ import annotations

from trackloss.operators import losses, modelling, quality, reports, timeseries
from trackloss.sources import catalog, telemetry

TIME_GRID_SQL = timeseries.TIME_GRID_SQL_TEMPLATE.format(telemetry=telemetry.TELEMETRY_INGEST_SQL)
DATA_EXTENT_SQL = timeseries.DATA_EXTENT_SQL_TEMPLATE.format(telemetry=telemetry.TELEMETRY_INGEST_SQL)
DAILY_OUTAGE_LOSS_SQL = reports.DAILY_OUTAGE_LOSS_SQL_TEMPLATE.format(outage=losses.OUTAGE_LOSS_SQL)
OUTAGE_SUMMARY_SQL = reports.OUTAGE_SUMMARY_SQL_TEMPLATE.format(daily=DAILY_OUTAGE_LOSS_SQL)

ORACLE_SQL = {
    "telemetry_ingest": telemetry.TELEMETRY_INGEST_SQL,
    "channel_names": telemetry.CHANNEL_NAMES_SQL,
    "weather_ingest": telemetry.WEATHER_INGEST_SQL,
    "quarantine_bad_readings": telemetry.QUARANTINE_SQL,
    "outage_profile": catalog.OUTAGE_PROFILE_SQL,
    "subunit_catalog": catalog.SUBUNIT_CATALOG_SQL,
    "plant_catalog": catalog.PLANT_CATALOG_SQL,
    "catalog_validation": catalog.CATALOG_VALIDATION_SQL,
    "reading_quality_report": quality.READING_QUALITY_REPORT_SQL,
    "late_arrival_report": quality.LATE_ARRIVAL_REPORT_SQL,
    "latest_reading_upsert": quality.LATEST_READING_UPSERT_SQL,
    "incremental_loss_refresh": quality.INCREMENTAL_LOSS_REFRESH_SQL,
    "time_grid": TIME_GRID_SQL,
    "data_extent": DATA_EXTENT_SQL,
    "predict_loss": losses.PREDICT_LOSS_SQL,
    "outage_loss": losses.OUTAGE_LOSS_SQL,
    "daily_outage_loss": DAILY_OUTAGE_LOSS_SQL,
    "outage_summary": OUTAGE_SUMMARY_SQL,
    "loss_by_csi_bin": reports.LOSS_BY_CSI_BIN_SQL,
    "loss_by_csi_quantile": reports.LOSS_BY_CSI_QUANTILE_SQL,
    "loss_at_csi_levels": reports.LOSS_AT_CSI_LEVELS_SQL,
    "iqr_filter": modelling.IQR_FILTER_SQL,
    "seasonal_split": modelling.SEASONAL_SPLIT_SQL,
    "equation_accuracy": modelling.EQUATION_ACCURACY_SQL,
}
