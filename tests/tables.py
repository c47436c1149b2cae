"""Small hand-made source tables for tests, shaped to the declared schemas."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from profilekit.sources.schemas import SCHEMAS, SOURCE_TABLES
from profilekit.sources.tables import SourceTables


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A source table holding ``rows``; columns not given are null."""
    schema = SCHEMAS[name]
    values = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(values, schema)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def golden_tables(spark: SparkSession, extra_history: list[dict] | None = None) -> SourceTables:
    """Six vehicles covering fan-out, other partners, missing clients, null keys and tie-breaks.

    All names, ids and documents are made up for the tests.
    """
    entities = [
        {"entityId": 1, "clientLoginId": 100, "simId": 10, "deviceUniqueId_fk": "dev_a", "status": 1, "makerDescription": "TATA MOTORS LTD", "updatedAt": 1704047400},
        {"entityId": 2, "clientLoginId": 100, "simId": 11, "deviceUniqueId_fk": "dev_b", "status": 0, "makerDescription": "M&M Ltd.", "updatedAt": 1704067200},
        {"entityId": 3, "clientLoginId": 200, "simId": None, "deviceUniqueId_fk": "dev_c", "status": 4, "makerDescription": "Motors India Pvt. Ltd.", "updatedAt": 0},
        {"entityId": 4, "clientLoginId": 200, "simId": 12, "deviceUniqueId_fk": None, "status": 2, "makerDescription": "JCB India Limited", "updatedAt": 1704047400},
        {"entityId": 5, "clientLoginId": 300, "simId": 10, "deviceUniqueId_fk": "dev_a", "status": 1, "makerDescription": "EICHER MOTORS", "updatedAt": 1735689600},
        {"entityId": 6, "clientLoginId": 400, "simId": 10, "deviceUniqueId_fk": "dev_a", "status": 1, "makerDescription": "Hundai", "updatedAt": 1704047400},
    ]
    history = [
        {"uniqueid": "dev_a", "updated_at": utc(2024, 1, 2), "created_at": utc(2024, 1, 1), "algo_params": '{"overallThreshold":8}'},
        {"uniqueid": "dev_a", "updated_at": utc(2024, 1, 2), "created_at": utc(2023, 12, 31), "algo_params": '{"overallThreshold":"7.5"}'},
        {"uniqueid": "dev_a", "updated_at": None, "created_at": utc(2023, 1, 1), "algo_params": '{"overallThreshold":99}'},
        {"uniqueid": "dev_b", "updated_at": utc(2024, 1, 3), "created_at": utc(2024, 1, 1), "algo_params": '{"other":1}'},
        {"uniqueid": "dev_b", "updated_at": utc(2024, 1, 1), "created_at": utc(2024, 1, 1), "algo_params": '{"overallThreshold":5}'},
        {"uniqueid": "dev_c", "updated_at": None, "created_at": None, "algo_params": '{"overallThreshold":0}'},
    ] + (extra_history or [])
    tables = {
        "entities": entities,
        "client_details": [
            {"id": 1, "loginId": 100, "partnerLoginId": 8148, "zonalManager": 1, "keyAccountManager": 2},
            {"id": 2, "loginId": 200, "partnerLoginId": 8148, "zonalManager": 99, "keyAccountManager": 3},
            {"id": 3, "loginId": 300, "partnerLoginId": 9999, "zonalManager": 1, "keyAccountManager": 2},
        ],
        "users": [{"id": 1, "username": "zm_one"}, {"id": 2, "username": "kam_two"}, {"id": 3, "username": "None"}],
        "sim_details": [{"id": 10, "serviceProviderId": 1}, {"id": 11, "serviceProviderId": 7}],
        "service_providers": [{"id": 1, "name": "TelcoA"}],
        "device_details": [{"id": 1, "uniqueDeviceId": "dev_a", "deviceModelId": 1}, {"id": 2, "uniqueDeviceId": "dev_b", "deviceModelId": 9}],
        "device_models": [{"id": 1, "model_name": "M-100"}],
        "fuel_calibration_detail": [
            {"id": 1, "vehicleId": 1, "calibration_filename": "tank.xlsx"},
            {"id": 2, "vehicleId": 2, "calibration_filename": "a.XLSX"},
            {"id": 3, "vehicleId": 2, "calibration_filename": "b.xlsx"},
            {"id": 4, "vehicleId": 3, "calibration_filename": "null"},
        ],
        "vehicle_algo_details": history,
    }
    return SourceTables(**{name: table(spark, name, tables[name]) for name in SOURCE_TABLES})


def write_tables(tables: SourceTables, folder: str) -> str:
    """Write the tables as a source folder (one Parquet dataset per table)."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
