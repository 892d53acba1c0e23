"""Jobs that link customers through the devices and IP addresses they log in from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import devices
from txnrisk.sources.tables import Tables


def shared_device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other customers who had used the same device or IP address as of each transaction."""
    tables = Tables(spark, data_dir)
    return devices.device_sharing_features(tables.transactions, tables.logins)


def device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings (connected components of customers sharing devices) and count each ring's customers with fraud."""
    tables = Tables(spark, data_dir)
    return devices.find_rings(tables.logins, tables.customers, tables.transactions)


def hops_to_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's distance in the shared-device graph to the nearest customer with fraud."""
    tables = Tables(spark, data_dir)
    return devices.distance_to_fraud(
        tables.logins, tables.customers, tables.transactions
    )
