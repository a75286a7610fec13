"""Session settings for large runs of these jobs."""

from __future__ import annotations

# Settings a cluster session should carry for the load and its reports:
# - adaptive execution re-plans joins from runtime sizes (broadcast only below the threshold),
#   coalesces small shuffle partitions and splits skewed ones;
# - the advisory partition size keeps shuffle partitions near 128 MB at any input size;
# - the main load's hot-key split covers keys above LoadOptions.hot_rows; AQE covers the rest.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "134217728",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "67108864",
    "spark.sql.files.maxPartitionBytes": "268435456",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply(builder):
    """Add CLUSTER_CONF to a SparkSession builder."""
    for k, v in CLUSTER_CONF.items():
        builder = builder.config(k, v)
    return builder
