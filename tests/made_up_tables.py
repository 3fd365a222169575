"""Small edge-case tables for tests. All values, including malformed CSV lines, are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from whytable.sources.tables import EXPORT_HEADER, FEATURES

FLAGS = [
    f"has_{concept}" for concept in "sofa lamp window door sink tap mirror pet".split()
]
START_TIME = datetime(2025, 1, 5, 12)

_ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "text": pa.string(),
    "time": pa.timestamp("us"),
}
_FEATURE_FIELDS = " ".join(f"{name}:int" for name in FEATURES)
_SCHEMAS = {
    "observations": f"id:long {_FEATURE_FIELDS} pred:int fp:int fn:int target:int",
    "observation_lines": "file_name:text line_no:long content:text",
    "concept_flags": f"id:long {' '.join(f'{name}:int' for name in FLAGS)} target:int",
    "prediction_log": "prediction_id:long photo_id:long model_version:text predicted_at:time"
    f" received_at:time {_FEATURE_FIELDS} sharpness:double size_kb:int pred:int",
    "annotations": "annotation_id:long photo_id:long label:int annotated_at:time note:text",
    "suggested_patterns": f"suggestion_id:long {_FEATURE_FIELDS} note:text",
    "deployed_patterns": f"pattern_id:long {_FEATURE_FIELDS} multiplier:double",
    "pattern_sets": f"set_name:text pattern_id:long {_FEATURE_FIELDS} multiplier:double",
    "pattern_edits": f"edit_id:long set_name:text pattern_id:long {_FEATURE_FIELDS} multiplier:double"
    " edited_at:time",
    "probe_rows": f"probe_id:long {_FEATURE_FIELDS}",
    "feature_codes": "feature:text code:long meaning:text",
    "customer": "c_custkey:long c_nationkey:int c_mktsegment:text",
    "orders": "o_orderkey:long o_custkey:long o_orderstatus:text o_orderdate:time"
    " o_orderpriority:text",
    "lineitem": "l_orderkey:long l_shipdate:time",
}
_CURATED_TABLES = [
    *(name for name in _SCHEMAS if "pattern" in name),
    "probe_rows",
    "feature_codes",
]


def write_awkward(folder):
    """Write tables with nulls, duplicates, ties, hot keys, unusual names and no root pattern."""
    return _write_tables(folder, _generate_edge_case_tables())


def write_empty(folder):
    """Write a dataset in which only the manually curated tables have rows."""
    tables = _generate_edge_case_tables()
    return _write_tables(folder, {name: tables[name] for name in _CURATED_TABLES})


def write_bare(folder):
    """Write a dataset with source data but empty curated tables, so no patterns are defined."""
    return _write_tables(
        folder, _generate_edge_case_tables() | dict.fromkeys(_CURATED_TABLES, [])
    )


def pattern(**constants):
    return tuple(constants.get(name) for name in FEATURES)


def _write_tables(folder, tables):
    for name, schema_spec in _SCHEMAS.items():
        fields = [field_spec.split(":") for field_spec in schema_spec.split()]
        schema = pa.schema(
            [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def _generate_edge_case_tables():
    rng = random.Random(7)
    return {
        "observations": _generate_observations(rng),
        "observation_lines": _generate_observation_lines(rng),
        "concept_flags": _generate_concept_flags(rng),
        **_generate_predictions_and_annotations(rng),
        **_patterns(rng),
        **_generate_shipment_tables(rng),
    }


def _features(rng, null_rate=0.06):
    site = rng.choice([1, 1, 2, 0, -4, rng.randrange(5, 40)])
    angle = rng.randrange(2)
    values = (site, rng.randrange(4), rng.randrange(3), rng.randrange(3), angle, angle)
    return tuple(None if rng.random() < null_rate else value for value in values)


def _sample_error(rng, values):
    site, camera, scene, lighting, *_ = values
    if site == -4 or (scene, lighting) == (2, 2):
        return int(site != -4)
    return int(rng.random() < (0.55 if camera == 1 else 0.15))


def _maybe_corrupt(rng, value):
    return rng.choice([None, 2, -1]) if rng.random() < 0.04 else value


def _generate_observations(rng):
    rows = [(2**62, *pattern(), 1, 1, 0, 1)]
    for row_id in rng.sample(range(-300, 2000), 700):
        values, pred = _features(rng), rng.randrange(2)
        is_error = _sample_error(rng, values)
        outcomes = (pred, is_error * pred, is_error * (1 - pred), is_error)
        rows.append(
            (row_id, *values, *(_maybe_corrupt(rng, outcome) for outcome in outcomes))
        )
    return rows


def _generate_observation_lines(rng):
    header = ",".join(EXPORT_HEADER)
    edge_case_lines = [
        "",
        "   ",
        "\t",
        header,
        header + ",extra",
        ",,,,,,,,",
        "7",
        "#8,1,1,1,1,1,1,1,1",
        "007,1,1,1,1,1,1,1,1",
        "7,1,1,1,1,1,1,x,0",
        "7,1,1,1,1,1,1,x,0",
        "x9,1,1,1,1,1,1,1,1",
        '"10","1","","1","1","1","1","1","0"',
        '11,"1,2",1,1,1,1,1,1,1',
        "12,01, 1,1 ,NA,１,1,1,1",
        "13,1,1,1,1,1,1,1,1.0",
        "14,1,1,1,1,1,1,1,yes",
        "15,1,1,1,1,1,1,1,1,",
        "16,-,1,1,1,1,1,1,0",
        "17,1234567890,1,1,1,1,1,1,0",
        f"18,{'é' * 3000},1,1,1,1,1,1,1",
        "-19,1,1,1,1,1,1,1,1",
        "1234567890123456789,1,1,1,1,1,1,1,1",
        "20,1 ,1,1,1,1,1,1,1",
    ]
    file_names = ["a.csv", "A.csv", "_hidden", "2024", "../up/é *%41+~.csv", ""]
    rows = [("only header.csv", 1, header)]
    for name in file_names:
        valid_records = [
            (rng.randrange(400), *(v := _features(rng)), 1, _sample_error(rng, v))
            for _ in range(60)
        ]
        lines = [
            ",".join("" if x is None else str(x) for x in record)
            for record in valid_records
        ]
        lines += edge_case_lines if name.endswith("csv") else []
        rng.shuffle(lines)
        rows += [
            (name, line_no, line)
            for line_no, line in enumerate([header, *lines], start=1)
        ]
    return rows


def _generate_concept_flags(rng):
    rows = []
    for row_id in range(600):
        flags = [int(rng.random() < 0.4) for _ in FLAGS]
        flags[5], flags[7] = flags[4], None
        is_error = int(
            rng.random() < (0.9 if flags[:4] == [1, 1, 0, 1] else 0.1 + 0.2 * flags[4])
        )
        rows.append(
            (
                row_id,
                _maybe_corrupt(rng, flags[0]),
                *flags[1:],
                _maybe_corrupt(rng, is_error),
            )
        )
    return rows


def _generate_predictions_and_annotations(rng):
    def sample_timestamp():
        return START_TIME + timedelta(
            hours=12 * rng.randrange(50), microseconds=-rng.randrange(2)
        )

    predictions, annotations = [], []
    for row_id in range(500):
        photo_id = 0 if row_id % 3 == 0 else rng.randrange(150)
        predicted_at = sample_timestamp()
        values = _features(rng)
        delay = timedelta(
            hours=rng.choice([0, 1, 24, 300]), microseconds=rng.randrange(2)
        )
        version = "" if row_id == 3 else rng.choice(["v1", "v1", "v2", "v2", "V1/β"])
        sharpness = rng.choice(
            [None, float("nan"), 0.5, 0.5, rng.random(), rng.random()]
        )
        size_kb = rng.choice([None, 10, 20, 20, 20, 20, 30])
        pred = _maybe_corrupt(rng, _sample_error(rng, values))
        predictions.append(
            (
                row_id,
                photo_id,
                version,
                predicted_at,
                predicted_at + delay,
                *values,
                sharpness,
                size_kb,
                pred,
            )
        )
    for row_id in range(300):
        label = _maybe_corrupt(rng, rng.randrange(2))
        annotations.append(
            (row_id, rng.choice([0, *range(170)]), label, sample_timestamp(), None)
        )
    annotations += [
        (1000 + label, 0, label, START_TIME + timedelta(days=40), "")
        for label in (0, 1, 2)
    ]
    return {
        "prediction_log": predictions + predictions[::9],
        "annotations": annotations + annotations[::7],
    }


def _patterns(rng):
    deployed = [
        (-3, *pattern(camera=1), 1.25),
        (2, *pattern(angle=1), -1.25),
        (10, *pattern(angle=1), -0.4),
        (11, *pattern(clutter=1, angle=1), 0.3),
        (12, *pattern(site=-4), -1100.0),
        (13, *pattern(site=2, scene=2), -1100.0),
        (14, *pattern(site=1, scene=2, lighting=2), 1100.0),
        (20, *pattern(camera=99), 2.0),
    ]
    set_rows = [
        (name, *row) for name in ("mixed", "Mixed", "../up é*", "") for row in deployed
    ]
    set_rows += [
        ("only root", 0, *pattern(), -2.0),
        ("nothing " * 30, 5, *pattern(site=999), 1.0),
    ]
    set_rows += [
        ("mixed", 15, *pattern(scene=2), 1100.0),
        ("mixed", 16, *pattern(site=0), 1100.0),
    ]
    set_rows += [("mixed", -1, *pattern(), 0.1), ("12", 0, *pattern(scene=0), 0.1)]
    edits = [
        (edit_id, rng.choice(["mixed", "MIXED", "new"]), rng.choice([2, 10, 77]))
        + _features(rng, 0.6)
        + (
            rng.choice([None, -1.25, rng.random()]),
            START_TIME + timedelta(days=rng.randrange(2)),
        )
        for edit_id in range(25)
    ]
    suggested = [
        pattern(),
        pattern(site=999),
        pattern(camera=1),
        *[pattern(scene=2)] * 30,
    ]
    suggested += [_features(rng, 0.6) for _ in range(60)]
    probes = [
        pattern(),
        pattern(site=999, scene=1),
        *[_features(rng, 0.2) for _ in range(12)] * 2,
    ]
    return {
        "deployed_patterns": deployed,
        "pattern_sets": set_rows,
        "pattern_edits": edits + edits[::4],
        "suggested_patterns": [
            (i, *values, None) for i, values in enumerate(suggested)
        ],
        "probe_rows": [(i, *values) for i, values in enumerate(probes)],
        "feature_codes": [
            ("camera", 1, ' "Café", wide\\ '),
            ("angle", 1, "from\nabove "),
            ("clutter", 1, ""),
            ("scene", 2, None),
            ("Site", 2, "another feature's code"),
        ],
    }


def _generate_shipment_tables(rng):
    customers = [
        (i, rng.choice([0, 1, None]), rng.choice(["a", "A", "é", ""]))
        for i in range(20)
    ]
    orders = []
    line_items = [(999, START_TIME), (1, None)]
    for order_key in range(120):
        order_date = (
            None if order_key == 7 else START_TIME - timedelta(days=rng.randrange(500))
        )
        priority = rng.choice(["high", "low", "it's ${x}", None])
        orders.append(
            (
                order_key,
                rng.choice([None, 0, 0, 0, *range(22)]),
                "O",
                order_date,
                priority,
            )
        )
        for _ in range(100 if order_key == 0 else 3):
            days_to_ship = rng.choice([10, 90, 91, 200 if priority == "low" else 20])
            line_items.append(
                (order_key, (order_date or START_TIME) + timedelta(days=days_to_ship))
            )
    return {"customer": customers, "orders": orders, "lineitem": line_items}
