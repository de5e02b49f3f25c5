"""A small synthetic grid dataset with a high density of edge cases.

It covers boundary and tied timestamps, dangling foreign keys, duplicate rows, null fields, data skew (one hot
meter and one hot truck), and coordinates on both sides of the equator and the prime meridian. The malformed
JSON and the unparseable numbers are also synthetic.
"""

import json
import math
import random
from datetime import timedelta, timezone

from gridops.sources.schemas import METRICS, READING_FLAGS, VEHICLE_TEXT_NUMBERS
from tests.support import (
    make_alert,
    time_at,
    make_bus_message,
    frame,
    make_reading,
    make_truck_event,
    make_rain_zone,
)

_REGISTERED_METER_IDS = [f"M{number}" for number in range(22)] + [
    "m1",
    "M-é",
    "M\U0001f50c",
    "MＡ",
]
_REPORTING_METER_IDS = _REGISTERED_METER_IDS[2:] + [" M3", "stranger"]
_BOUNDARY_MINUTES = (-2880, -720, -120, -60, -30, -10, -5, -3, -2, 0)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **_generate_assets(rng),
        "meter_readings": _with_duplicates(rng, _readings(rng)),
        "meter_alerts": _with_duplicates(rng, _generate_alerts(rng)),
        "outage_events": [
            dict(
                outage_id=f"O{number}",
                outage_type="feeder_outage",
                start_time=time_at(-5 * number),
                priority="high",
            )
            for number in range(1, 12)
        ],
        "vehicle_telemetry": _with_duplicates(rng, _generate_truck_events(rng)),
        "weather_frames": _with_duplicates(rng, _generate_weather_frames(rng)),
        "bus_messages": _generate_bus_messages(rng),
        "route_files": _generate_route_files(rng),
        "line_files": _generate_line_files(rng),
    }


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 6)


def _maybe_null(rng, value, null_probability=0.15):
    return None if rng.random() < null_probability else value


def _random_coordinates(rng, spread=0.1):
    return [rng.uniform(-spread, spread), rng.uniform(-spread, spread)]


def _random_boundary_time(rng):
    return time_at(rng.choice(_BOUNDARY_MINUTES), rng.choice([0, 0, -1e-6, 1e-6]))


def _random_arrival_time(rng, event_time):
    return event_time + timedelta(
        seconds=rng.choice([1] * 12 + [200, 599, 600, 600.000001, -600, -601, 7200])
    )


def _generate_assets(rng):
    def make_asset(spread, **fields):
        return dict(
            zip(("longitude", "latitude"), _random_coordinates(rng, spread)), **fields
        )

    transformers = [
        make_asset(
            0.08,
            transformer_id=f"T{n}",
            feeder_id=f"F{n % 8}",
            kva_rating=rng.choice([0, 2, 50]),
        )
        for n in range(16)
    ]
    transformers[5] |= {"longitude": 179.9, "latitude": 80.0}
    transformers[3] |= {
        name: transformers[2][name] for name in ("longitude", "latitude")
    }
    meters = [
        make_asset(
            0.012,
            meter_id=meter_id,
            transformer_id=rng.choice(
                ["T0", "T0", "T0", "T1", "T2", "T3", "T5", "T7", "T8", "gone"]
            ),
            service_class=rng.choice(
                ["Residential", "Commercial", "Industrial", "residential"]
            ),
            meter_type=rng.choice(["residential", "commercial"]),
            city=rng.choice(["Ås", "ås", " Ås", ""]),
            communication_type=rng.choice(["RF Mesh", "Cellular", "PLC"]),
            voltage=rng.choice([240, 240, 480, 0]),
            phases=rng.choice([1, 3]),
        )
        for meter_id in _REGISTERED_METER_IDS
    ]
    meters[4] |= {name: meters[5][name] for name in ("longitude", "latitude")}
    return {
        "substations": [
            make_asset(1, substation_id=f"S{n}", substation_name="Same", capacity_mva=n)
            for n in range(3)
        ],
        "feeders": [
            dict(
                feeder_id=f"F{n}",
                feeder_name=f"Circuit {'AB'[n % 2]}",
                substation_id=f"S{n % 4}",
                max_load_kw=n,
            )
            for n in range(7)
        ],
        "transformers": transformers,
        "meters": meters,
    }


def _generate_payload(rng, minute):
    # Multiples of 1/64 sum exactly in floating point, so rounded sums do not depend on the order of addition.
    values = {
        name: _maybe_null(rng, rng.randint(-20, 300) / 64 * rng.choice([1] * 40 + [30]))
        for name in METRICS
    }
    values |= {flag: rng.choice([False] * 6 + [True, None]) for flag in READING_FLAGS}
    is_high_thd = minute % 37 < 25 and rng.random() < 0.98
    return values | {
        "active_power_kw": _maybe_null(
            rng, round(5 * math.sin(minute / 2) + rng.random(), 3)
        ),
        "thd_current_percent": _maybe_null(
            rng, 7.5 + rng.randint(1, 9) / 4 if is_high_thd else rng.choice([5.0, 7.5])
        ),
        "power_factor": rng.choice([0.5, 0.9, 1.0, 0.0, -0.0, 1.5, None]),
        "internal_temperature_c": 21.1,
        "battery_voltage": _maybe_null(rng, 3.05 - minute / 5000 + rng.random() / 8),
    }


def _readings(rng):
    rows = []
    for meter_id in _REPORTING_METER_IDS:
        start = rng.choice([-125, -125, -70, -20])
        minutes = [
            m
            for m in range(start, start + rng.choice([1, 2, 3, 60, 130, 130]))
            if rng.random() < 0.8
        ]
        times = [
            time_at(minute, rng.choice([0, 0, 30, 59.999999])) for minute in minutes
        ]
        if len(minutes) > 3:
            times += (
                [_random_boundary_time(rng) for _ in range(6)]
                + rng.sample(times, 3)
                + [time_at(-12_000_000), time_at(170)]
            )
        if meter_id == "M2":
            times += [time_at(seconds=-rng.randrange(7200)) for _ in range(700)]
        for time in times:
            labels = {
                "source_system": rng.choice(["mesh", "wired", None]),
                "firmware_version": rng.choice(["1", "2", None]),
            }
            payload = _generate_payload(rng, (time - time_at()) / timedelta(minutes=1))
            rows.append(
                make_reading(
                    meter_id,
                    time,
                    enqueued_time=_random_arrival_time(rng, time),
                    **labels,
                    **payload,
                )
            )
    return [*rows, make_reading("M1", time_at(-7))]


def _generate_alerts(rng):
    rows = []
    for outage_index in range(14):
        for meter_id in rng.sample(
            [*_REPORTING_METER_IDS, "M0"], rng.choice([0, 1, 1, 2, 2, 9])
        ):
            time = time_at(
                -5 * outage_index, rng.choice([-1, 0, 12.5, 30, 30.000001, 120])
            )
            rows.append(
                make_alert(
                    meter_id,
                    time,
                    outage_id=_maybe_null(rng, f"O{outage_index}"),
                    enqueued_time=_random_arrival_time(rng, time),
                )
            )
    for _ in range(70):
        alert_type = rng.choice(
            [
                "last_gasp",
                "battery_warning",
                "battery_warning",
                "outage_last_gasp",
                "Last_Gasp",
                None,
            ]
        )
        fields = {
            "failure_type": rng.choice(
                ["tamper_detection", "tamper_detection", "battery_failure", None]
            ),
            "error_codes": rng.choice([None, [], [7], [7, 7, None, 9]]),
            "battery_voltage": _maybe_null(rng, rng.random()),
            "estimated_remaining_hours": _maybe_null(rng, rng.randrange(9)),
            "priority": _maybe_null(rng, "high"),
        }
        rows.append(
            make_alert(
                rng.choice(_REPORTING_METER_IDS[:6] + _REPORTING_METER_IDS[-5:]),
                _random_boundary_time(rng),
                alert_type,
                **fields,
            )
        )
    return rows


def _random_numeric_string(rng, number):
    if rng.random() < 0.75:
        return rng.choice(["{}", " {} ", "{:+}"]).format(number)
    return rng.choice(
        [
            None,
            "",
            "n/a",
            "NaN",
            "Infinity",
            "1f",
            "0x10",
            "999.0",
            "99999999999",
            "-",
            "1 2",
        ]
    )


def _generate_truck_events(rng):
    rows = []
    for vehicle_id in ["Truck201"] * 6 + [
        "Truck2",
        "Truck3",
        "Truck4",
        "Truck5",
        "truck2",
        "Truck20",
    ]:
        for _ in range(30):
            time = (
                _random_boundary_time(rng)
                if rng.random() < 0.3
                else time_at(seconds=-10 * rng.randrange(400))
            )
            numeric_values = {name: rng.randrange(90) for name in VEHICLE_TEXT_NUMBERS}
            numeric_values["lat"], numeric_values["lon"] = _random_coordinates(rng)
            tire_pressures = [
                (tire, _maybe_null(rng, rng.uniform(30, 36)))
                for tire in rng.sample("1234567", rng.randrange(7))
            ]
            fields = {
                "journey_id": rng.choice(["a", "a", "b", None]),
                "driver_id": rng.choice([["crew-1"], ["crew-2"], [], [None], None]),
                "tire_pressure": _maybe_null(rng, tire_pressures),
                "odometer": _maybe_null(rng, rng.uniform(0, 100)),
            }
            numeric_strings = {
                name: _random_numeric_string(rng, number)
                for name, number in numeric_values.items()
            }
            rows.append(
                make_truck_event(
                    vehicle_id,
                    time,
                    enqueued_time=_random_arrival_time(rng, time),
                    **fields,
                    **numeric_strings,
                )
            )
    return [*rows, make_truck_event("TruckBlank", time_at(-1))]


def _random_polygon_ring(rng):
    (lon, lat), vertex_count = _random_coordinates(rng, 0.05), rng.choice(
        [2, 3, 7, 7, 12, 40]
    )
    angles = [rng.uniform(0, 2 * math.pi) for _ in range(vertex_count)]
    if rng.random() < 0.8:
        angles.sort()
    ring = [
        [
            lon + (radius := rng.uniform(0.03, 0.2)) * math.cos(a),
            lat + radius * math.sin(a),
        ]
        for a in angles
    ]
    return ring + ring[:1] if rng.random() < 0.5 else ring


def _random_timestamp_string(rng, time):
    variants = [
        time.isoformat(),
        time.replace(tzinfo=None).isoformat(),
        f"{time:%Y-%m-%dT%H:%M:%S.%f}Z",
    ]
    return rng.choice(
        [
            *variants,
            time.astimezone(
                timezone(timedelta(hours=rng.choice([-6, 5.5])))
            ).isoformat(),
        ]
    )


def _maybe_invalid_timestamp_string(rng, time):
    return (
        _random_timestamp_string(rng, time)
        if rng.random() < 0.9
        else rng.choice([None, "", "pending", "2024-02-30T00:00:00"])
    )


def _generate_weather_frames(rng):
    def make_zones(count):
        levels = ["light", "heavy", "extra_heavy", "Heavy", None]
        rates = [None, 2.0, 2.0, 35.5]
        return [
            make_rain_zone(
                _maybe_null(rng, _random_polygon_ring(rng)),
                rng.choice(rates),
                rng.choice(levels),
                rng.choice(["#123456", None]),
            )
            for _ in range(count)
        ]

    times = [time_at(seconds=-20 * rng.randrange(1, 200)) for _ in range(25)] + [
        time_at(-5),
        time_at(-10),
        time_at(-35),
        time_at(-65),
    ]
    rows = [
        frame(
            _maybe_invalid_timestamp_string(rng, time),
            _maybe_null(rng, make_zones(rng.randrange(5))),
            _random_arrival_time(rng, time),
        )
        for time in times
    ]
    return rows + [
        frame(_random_timestamp_string(rng, time_at()), make_zones(4)) for _ in range(2)
    ]


def _corrupt_json(rng, document):
    text = json.dumps(document, ensure_ascii=False)
    if rng.random() < 0.85:
        return text
    return rng.choice(
        [
            None,
            "",
            "keep-alive",
            "[]",
            "17",
            f"[{text}]",
            text[:-1],
            text[: len(text) // 2],
            text + "}",
        ]
    )


def _random_json_value(rng):
    return rng.choice(
        [rng.randrange(640) / 64] * 6
        + [3, None, "ERR", "12.5", True, [1], {"value": 1}]
    )


def _generate_bus_messages(rng):
    def make_meter_body(time):
        message_type = rng.choice(
            ["interval_reading"] * 6
            + ["last_gasp", "battery_warning", "outage_last_gasp", "ping", None]
        )
        fields = {
            "interval_reading": {
                **{name: _random_json_value(rng) for name in METRICS},
                "power_outage": rng.choice([True, False, "no"]),
            },
            "last_gasp": {
                "alert_code": "FAIL",
                "error_codes": rng.choice([[], [4, 4], None, "none"]),
            },
            "battery_warning": {
                "alert_code": "LOW",
                "battery_voltage": _random_json_value(rng),
            },
            "outage_last_gasp": {
                "outage_id": _maybe_null(rng, "O1"),
                "power_outage": _maybe_null(rng, True, 0.7),
            },
        }.get(message_type, {})
        common_fields = dict(
            meter_id=rng.choice([*_REPORTING_METER_IDS, "new", "", None]),
            timestamp=_maybe_invalid_timestamp_string(rng, time),
        )
        telemetry = _maybe_null(
            rng,
            {
                "größe": "x" * 50,
                **fields,
                **common_fields,
                "message_type": message_type,
            },
            0.05,
        )
        return {
            "messageId": rng.choice([f"id{rng.randrange(150)}"] * 9 + ["", None]),
            "telemetry": telemetry,
        }

    def make_vehicle_body(time):
        return {
            "EventID": _maybe_null(rng, f"id{rng.randrange(40)}"),
            "tire_pressure": _maybe_null(
                rng,
                {tire: _random_json_value(rng) for tire in rng.sample("1234567", 5)},
            ),
            **{
                name: _random_json_value(rng)
                for name in ("lat", "lon", "vehicle_speed", "fuel_level", "odometer")
            },
            "DriverID": rng.choice([["crew-1"], "crew-2", [], None, 5]),
            "VehicleID": rng.choice(["Truck2"] * 8 + ["", None]),
            "timestamp": _maybe_invalid_timestamp_string(rng, time),
        }

    def make_weather_body(time):
        def make_feature():
            geometry = _maybe_null(
                rng,
                {
                    "type": "Polygon",
                    "coordinates": [_random_polygon_ring(rng)][
                        : rng.choice([0, 1, 1, 1])
                    ],
                },
            )
            return {
                "geometry": geometry,
                "properties": _maybe_null(
                    rng, {"rainfall_rate_mm_per_hour": _random_json_value(rng)}
                ),
            }

        features = _maybe_null(rng, [make_feature() for _ in range(rng.randrange(4))])
        return {
            "features": features,
            "properties": {
                "timestamp": _maybe_invalid_timestamp_string(rng, time),
                "frame_number": 3,
            },
        }

    rows = []
    topic_specs = [
        ("meter", make_meter_body, 300),
        ("vehicle", make_vehicle_body, 60),
        ("weather", make_weather_body, 25),
    ]
    for topic, make_body, count in topic_specs:
        for _ in range(count):
            time = time_at(rng.choice([-50, -50.01, 3, 7.99, 8, 10, 10.01, 170]))
            rows.append(
                make_bus_message(
                    topic,
                    _corrupt_json(rng, make_body(time)),
                    time_at(rng.randrange(10)),
                )
            )
    return [*rows, make_bus_message("other", "{}")]


def _generate_route_files(rng):
    def make_route(route_id, point_count):
        points = [_random_coordinates(rng, 0.02) for _ in range(point_count)]
        dirty_points = points[:2] + points[1:2] + [[0.1], [None, 0.1]] + points[2:]
        return {"route_id": route_id, "points": dirty_points, "total_points": 9}

    first_json = json.dumps(
        [
            make_route("201", 3),
            make_route("2", 4),
            make_route("3", 5),
            make_route(None, 2),
            make_route("5", 2),
        ],
        indent=1,
    )
    second_json = json.dumps(
        [
            make_route("201", 2),
            make_route("3", 0),
            make_route("4", 1),
            make_route("201", 40),
            make_route("unused", 17),
        ]
    )
    file_texts = [
        first_json,
        json.dumps(second_json),
        first_json[:-9],
        "[]",
        json.dumps(make_route("2", 2)),
        json.dumps("no routes"),
        "",
    ]
    return [
        {"file_name": f"routes_{index}.json", "file_text": text}
        for index, text in enumerate(file_texts)
    ]


def _generate_line_files(rng):
    def make_line(point_count):
        return [_random_coordinates(rng, 0.5) for _ in range(point_count)]

    def make_feature(geometry_type, coordinates):
        properties = dict(
            OBJECTID=rng.randrange(9),
            TYPE=_maybe_null(rng, "AC"),
            VOLTAGE=rng.choice([69, 34.5, -1, None]),
        )
        return {
            "geometry": geometry_type
            and {"coordinates": coordinates, "type": geometry_type},
            "properties": _maybe_null(rng, properties),
        }

    features = [
        make_feature("Point", [0, 0]),
        make_feature(None, None),
        make_feature("MultiLineString", [make_line(1), make_line(3), make_line(2)]),
    ]
    features += [
        make_feature("LineString", make_line(point_count))
        for point_count in (1, 2, 2, 2, 2, 2, 2, 2, 3, 6)
    ]
    features += [
        make_feature("LineString", points)
        for points in ([[-3, 0.01], [3, 0.01]], [[0.01, 3], [0.01, -3]])
    ]
    geojson = json.dumps(
        {"type": "FeatureCollection", "features": features + features[-1:]}, indent=1
    )
    file_texts = [geojson, geojson[:-2], '{"features": []}', '{"features": 3}', "[]"]
    return [
        {"file_name": f"lines_{index}.geojson", "file_text": text}
        for index, text in enumerate(file_texts)
    ]
