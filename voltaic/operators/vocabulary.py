"""The common output vocabulary: measurement and field names.

Every collector speaks its own names; these tables map them onto the
fields of the ``server`` and ``facility`` measurements. The values must be
exactly these strings, because stored history and dashboards use them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERVER = "server"
FACILITY = "facility"
UNKNOWN_SERVER = "unknown_server"

# Identity tags stamped on every output point.
IDENTITY_TAGS = ["country_code", "facility_id", "rack_id", "server_id"]

# Host agents: (measurement, source field) -> server field.
HOST_FIELDS = {
    ("container_cpu_usage_seconds_total", "counter"): "cpu_busy_fraction",
    ("ipmi_sensor", "instantaneous_power_reading"): "server_energy_consumption_watts",
    ("ipmi_sensor", "fan"): "server_fan_speed_rpm",
    ("net", "bytes_sent"): "network_transmit_bytes",
    ("net", "bytes_recv"): "network_received_bytes",
    ("net", "packets_sent"): "network_transmit_packets",
    ("net", "packets_recv"): "network_received_packets",
    ("diskio", "writes"): "io_writes",
    ("diskio", "reads"): "io_reads",
    ("diskio", "write_bytes"): "io_bytes_written",
    ("diskio", "read_bytes"): "io_bytes_read",
    ("powerstat_package", "current_power_consumption_watts"): "cpu_energy_consumption_watts",
    ("powerstat_package", "current_dram_power_consumption_watts"): "dram_energy_consumption_watts",
    ("nvidia_smi", "power_draw"): "gpu_energy_consumption_watts",
    ("nvidia_smi", "fan_speed"): "gpu_fan_speed_rpm",
    ("nvidia_smi", "utilization_gpu"): "gpu_busy_fraction",
    ("cpu", "usage_active"): "cpu_busy_fraction",
}

# Remote exports: measurement -> server field (the sample field is "value").
REMOTE_FIELDS = {
    "ipmi_dcmi_power_consumption_watts": "server_energy_consumption_watts",
    "node_cpu_seconds_total": "cpu_busy_fraction",
    "ipmi_fan_speed_rpm": "server_fan_speed_rpm",
    "node_network_transmit_bytes_total": "network_transmit_bytes",
    "node_network_transmit_packets_total": "network_transmit_packets",
    "node_network_receive_bytes_total": "network_receive_bytes",
    "node_network_receive_packets_total": "network_receive_packets",
    "node_disk_read_bytes_total": "io_bytes_read",
    "node_disk_written_bytes_total": "io_bytes_written",
    "node_disk_reads_completed_total": "io_reads",
    "node_disk_writes_completed_total": "io_writes",
}

NETWORK_EXPORTS = [
    "node_network_transmit_bytes_total",
    "node_network_transmit_packets_total",
    "node_network_receive_bytes_total",
    "node_network_receive_packets_total",
]
DISK_BYTE_EXPORTS = ["node_disk_read_bytes_total", "node_disk_written_bytes_total"]
DISK_OP_EXPORTS = ["node_disk_reads_completed_total", "node_disk_writes_completed_total"]
POWER_EXPORT = "ipmi_dcmi_power_consumption_watts"
FAN_EXPORT = "ipmi_fan_speed_rpm"
CPU_EXPORT = "node_cpu_seconds_total"

# Keyed streams of the continuous queries: measurement -> key labels.
STREAM_KEYS = {
    POWER_EXPORT: ["instance"],
    CPU_EXPORT: ["instance", "cpu", "mode"],
    **{m: ["instance", "device"] for m in NETWORK_EXPORTS + DISK_BYTE_EXPORTS + DISK_OP_EXPORTS},
}

# Facility items: item-key suffix -> facility field (key is <prefix>_<suffix>).
FACILITY_ITEMS = {
    "Heat_Pump_Power": "heatpump_avg_watts",
    "Office_Power": "office_avg_watts",
    "Generators_Power": "total_generator_avg_watts",
    "Total_Grid_Power": "grid_transformers_avg_watts",
    "Power_PV": "onsite_renewable_energy_avg_watts",
    "Total_IT_Power_Basic_Res": "it_power_usage_level1_avg_watts",
    "Total_IT_Power_Intermediate_Res": "it_power_usage_level2_avg_watts",
    "PUE_Basic_Res": "pue_1_ratio",
    "PUE_Intermediate_Res": "pue_2_ratio",
}
# The power items among them (the PUE ratios are not power readings).
FACILITY_POWER_ITEMS = [s for s in FACILITY_ITEMS if not s.startswith("PUE_")]

# Grid histories: data type -> (value key in an entry, facility field).
GRID_FIELDS = {
    "carbon-intensity": ("carbonIntensity", "grid_emission_factor_grams"),
    "power-breakdown": ("renewablePercentage", "grid_renewable_percentage"),
}


def map_names(col: Column, mapping: dict[str, str]) -> Column:
    """CASE expression renaming values of ``col`` by ``mapping`` (else NULL)."""
    expr = None
    for src, dst in mapping.items():
        expr = F.when(col == F.lit(src), F.lit(dst)) if expr is None else expr.when(col == F.lit(src), F.lit(dst))
    return expr
