"""Schemas of the stored tables. Field names match those used by the meters, trucks and asset register."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
POINTS = ArrayType(ArrayType(DOUBLE))


def struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _non_nullable_struct(**fields: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, nullable=False)
            for name, data_type in fields.items()
        ]
    )


SUBSTATIONS = _non_nullable_struct(
    substation_id=STRING,
    substation_name=STRING,
    voltage_level=STRING,
    capacity_mva=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    commissioned_date=STRING,
)

FEEDERS = _non_nullable_struct(
    feeder_id=STRING,
    feeder_name=STRING,
    substation_id=STRING,
    voltage_level=STRING,
    max_load_kw=INT,
    length_miles=DOUBLE,
    conductor_type=STRING,
    protection_scheme=STRING,
    scada_monitored=BOOLEAN,
)

TRANSFORMERS = _non_nullable_struct(
    transformer_id=STRING,
    feeder_id=STRING,
    transformer_type=STRING,
    primary_voltage=INT,
    secondary_voltage=INT,
    kva_rating=INT,
    phase_config=STRING,
    install_date=STRING,
    manufacturer=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    load_tap_changer=BOOLEAN,
    temperature_monitoring=BOOLEAN,
)

METERS = _non_nullable_struct(
    meter_id=STRING,
    serial_number=STRING,
    manufacturer=STRING,
    model=STRING,
    meter_type=STRING,
    max_amps=INT,
    voltage=INT,
    phases=INT,
    install_date=STRING,
    firmware_version=STRING,
    communication_type=STRING,
    street_address=STRING,
    city=STRING,
    state=STRING,
    zip_code=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    customer_id=STRING,
    customer_type=STRING,
    service_class=STRING,
    accuracy_class=STRING,
    register_type=STRING,
    pulse_output=BOOLEAN,
    tamper_detection=BOOLEAN,
    power_quality_monitoring=BOOLEAN,
    load_profile_interval=INT,
    status=STRING,
    last_maintenance=STRING,
    transformer_id=STRING,
)

# Reading metrics that can be charted. Each one maps to one tag per meter.
METRICS = (
    "active_power_kw",
    "reactive_power_kvar",
    "apparent_power_kva",
    "current_amps",
    "voltage_volts",
    "power_factor",
    "frequency_hz",
    "thd_voltage_percent",
    "thd_current_percent",
    "energy_delivered_kwh",
    "energy_received_kwh",
    "energy_net_kwh",
    "battery_voltage",
    "internal_temperature_c",
)

READING_FLAGS = (
    "tamper_detected",
    "power_outage",
    "communication_error",
    "meter_error",
)

READING_PAYLOAD = dict(
    interval_minutes=DOUBLE,
    active_power_kw=DOUBLE,
    reactive_power_kvar=DOUBLE,
    apparent_power_kva=DOUBLE,
    current_amps=DOUBLE,
    voltage_volts=DOUBLE,
    power_factor=DOUBLE,
    frequency_hz=DOUBLE,
    thd_voltage_percent=DOUBLE,
    thd_current_percent=DOUBLE,
    energy_delivered_kwh=DOUBLE,
    energy_received_kwh=DOUBLE,
    energy_net_kwh=DOUBLE,
    cumulative_energy_kwh=DOUBLE,
    signal_strength_dbm=DOUBLE,
    battery_voltage=DOUBLE,
    internal_temperature_c=DOUBLE,
    **dict.fromkeys(READING_FLAGS, BOOLEAN),
    sequence_number=DOUBLE,
    data_quality=STRING,
    firmware_version=STRING,
)

METER_READINGS = struct(
    reading_id=LONG,
    meter_id=STRING,
    event_time=TIMESTAMP,
    enqueued_time=TIMESTAMP,
    processed_time=TIMESTAMP,
    source_system=STRING,
    **READING_PAYLOAD,
)

# Meter message types.
INTERVAL_READING = "interval_reading"
LAST_GASP = "last_gasp"
BATTERY_WARNING = "battery_warning"
OUTAGE_GASP = "outage_last_gasp"

_ALERT_COMMON = dict(
    alert_code=STRING,
    alert_description=STRING,
    priority=STRING,
    sequence_number=INT,
    firmware_version=STRING,
    battery_voltage=DOUBLE,
    signal_strength_dbm=INT,
    internal_temperature_c=DOUBLE,
)

PAYLOADS: dict[str, dict[str, DataType]] = {
    INTERVAL_READING: READING_PAYLOAD,
    LAST_GASP: dict(
        _ALERT_COMMON,
        failure_type=STRING,
        final_energy_reading_kwh=DOUBLE,
        error_codes=ArrayType(INT),
        retry_attempts=INT,
        last_successful_transmission=STRING,
        requires_investigation=BOOLEAN,
    ),
    BATTERY_WARNING: dict(
        _ALERT_COMMON, estimated_remaining_hours=INT, requires_maintenance=BOOLEAN
    ),
    OUTAGE_GASP: dict(
        _ALERT_COMMON,
        outage_id=STRING,
        outage_type=STRING,
        voltage_at_outage=DOUBLE,
        last_voltage_reading=DOUBLE,
        power_at_outage=DOUBLE,
        backup_power_available=BOOLEAN,
        estimated_backup_hours=INT,
        correlated_outage=BOOLEAN,
        automatic_restoration_expected=BOOLEAN,
    ),
}

ALERT_PAYLOAD = PAYLOADS[LAST_GASP] | PAYLOADS[BATTERY_WARNING] | PAYLOADS[OUTAGE_GASP]
ANY_PAYLOAD = ALERT_PAYLOAD | READING_PAYLOAD

METER_ALERTS = struct(
    alert_id=LONG,
    meter_id=STRING,
    event_time=TIMESTAMP,
    enqueued_time=TIMESTAMP,
    message_type=STRING,
    **ALERT_PAYLOAD,
)

OUTAGE_EVENTS = struct(
    outage_id=STRING, outage_type=STRING, start_time=TIMESTAMP, priority=STRING
)

# Numeric vehicle fields that are stored as strings, mapped to their logical types.
VEHICLE_TEXT_NUMBERS = dict(
    lat=DOUBLE,
    lon=DOUBLE,
    vehicle_speed=DOUBLE,
    engine_rpm=DOUBLE,
    transmission_gear_position=INT,
    accelerator_pedal_position=DOUBLE,
    brake_pedal_position=DOUBLE,
    engine_temp=DOUBLE,
    fuel_level=DOUBLE,
)

VEHICLE_TYPED_FIELDS = dict(
    odometer=DOUBLE,
    torque_at_transmission=DOUBLE,
    transmission_temp=DOUBLE,
    steering_wheel_angle=DOUBLE,
    gear_lever_position=INT,
    ignition_status=INT,
    headlamp_status=INT,
    high_beam_status=INT,
    windshield_wiper_status=INT,
    door_status=STRING,
    parking_brake_status=STRING,
)

VEHICLE_TELEMETRY = struct(
    telemetry_id=LONG,
    event_id=STRING,
    vehicle_id=STRING,
    journey_id=STRING,
    driver_id=ArrayType(STRING),
    event_category=INT,
    event_time=TIMESTAMP,
    enqueued_time=TIMESTAMP,
    tire_pressure=MapType(STRING, DOUBLE),
    **dict.fromkeys(VEHICLE_TEXT_NUMBERS, STRING),
    **VEHICLE_TYPED_FIELDS,
)

RAIN_ZONE = struct(
    geo_type=STRING,
    geom=struct(geo_type=STRING, coordinates=ArrayType(POINTS)),
    props=struct(
        intensity_level=STRING,
        color=STRING,
        zone_name=STRING,
        rainfall_rate_mm_per_hour=DOUBLE,
        storm_intensity=DOUBLE,
        frame_number=LONG,
        frame_time=STRING,
        center_lat=DOUBLE,
        center_lon=DOUBLE,
        storm_width_degrees=DOUBLE,
        storm_height_degrees=DOUBLE,
    ),
)

FRAME_CONTENT = dict(
    geo_type=STRING,
    props=struct(
        storm_system_id=STRING,
        frame_number=LONG,
        total_frames=LONG,
        frame_time=STRING,
        place=STRING,
        storm_phase=STRING,
        storm_center=struct(lat=DOUBLE, lon=DOUBLE),
        overall_intensity=DOUBLE,
    ),
    features=ArrayType(RAIN_ZONE),
)

WEATHER_FRAMES = struct(
    frame_id=LONG,
    **FRAME_CONTENT,
    bus_partition=LONG,
    enqueued_time=TIMESTAMP,
    processed_time=TIMESTAMP,
)

BUS_MESSAGES = struct(
    bus_offset=LONG,
    topic=STRING,
    bus_partition=LONG,
    partition_key=STRING,
    enqueued_time=TIMESTAMP,
    body=STRING,
)

ASSET_CHANGES = struct(
    change_id=LONG,
    asset_table=STRING,
    asset_id=STRING,
    action=STRING,
    effective_time=TIMESTAMP,
    enqueued_time=TIMESTAMP,
    fields=STRING,
)

TEXT_FILES = struct(file_name=STRING, file_text=STRING)

SCHEMAS = {
    "substations": SUBSTATIONS,
    "feeders": FEEDERS,
    "transformers": TRANSFORMERS,
    "meters": METERS,
    "meter_readings": METER_READINGS,
    "meter_alerts": METER_ALERTS,
    "outage_events": OUTAGE_EVENTS,
    "vehicle_telemetry": VEHICLE_TELEMETRY,
    "weather_frames": WEATHER_FRAMES,
    "bus_messages": BUS_MESSAGES,
    "asset_changes": ASSET_CHANGES,
    "route_files": TEXT_FILES,
    "line_files": TEXT_FILES,
}
