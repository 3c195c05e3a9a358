"""Generate small synthetic datasets covering the edge-case values allowed by the schemas.

Each log is skewed, with a third of its rows on one hot key. IDs are sparse and include negative
values, and every dataset is written to multiple files in random row order.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DMY_DATES = [
    *(
        "1/2/2023",
        "01/02/2023",
        "15/6/2023",
        "31/12/2023",
        "29/02/2024",
        "1/1/2025",
        "05/03/2025",
        "31/12/2025",
    ),
    *("1/1/2026", "01/01/0001", "10/10/1582", "31/12/9999", "30/12/2011", "2/13/2025"),
    *(
        "29/02/2023",
        "31/04/2025",
        "0/1/2023",
        "1/1/0000",
        "1/1/23",
        "001/1/2023",
        "1/1/20230",
        "١/١/٢٠٢٣",
    ),
    *(
        " 1/2/2023",
        "1/2/2023 ",
        "1/2/2023\n",
        "1/2/2023 08:15",
        "2023-05-04",
        "1.2.2023",
        "soon",
        "",
        None,
    ),
]
ISO_DATES = [
    *(
        "2023-02-01",
        "2024-02-29",
        "2025-01-01",
        "2025-03-05",
        "2025-09-01",
        "2025-09-10",
        "2025-12-31",
        "2026-01-01",
    ),
    *(
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2025-02-29",
        "0000-01-01",
        "2025-3-5",
        "2025-03",
        "+2025-03-05",
    ),
    *(" 2025-03-05", "2025-03-05\n", "2025-03-05T00:00", "05/03/2025", "", None),
]
NAMES = [
    *(
        "alpha",
        "Alpha",
        " alpha",
        "beta",
        "gamma",
        "Unknown",
        "UNKNOWN",
        "NA",
        "NULL",
        "#tag",
        " ",
        "",
        None,
    ),
    *(
        'say "hi"',
        '"',
        "back\\slash\\",
        "a,b",
        "two\nlines",
        "cr\rlf\r\n",
        "\n",
        "\ufeffmark",
        "é",
        "e\u0301",
    ),
    *("\uff5e", "\U0001f600", "x" * 3000),
]
TYPES = [
    *(
        "spam",
        "SPAM",
        " Spam ",
        "\tspam\n",
        "\u3000spam\xa0",
        "\x85spam\u2028",
        "\u200bspam",
        "\x1fspam",
        "sp  am",
    ),
    *("Straße", "STRASSE", "nan", "unknown", "a,b", "异常", " ", "\t", "", None),
]
COUNTS = [0, 1, 1, 2, 5, 5, 9, -3, 2**53 + 1, None]
QUANTITIES = [
    0.0,
    -0.0,
    1.0,
    0.1,
    2.75,
    -2.75,
    0.5,
    1000.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
PRICES = [0.0, 0.25, 1.5, 20.0, -4.0, math.nan, math.inf, None]

HEADERS = {
    "sales": ["Date", "Product", "Quantity", "Price", "Total"],
    "incidents": ["Date", "System", "Incident_Type", "Count"],
    "delays": ["Date", "Corridor", "Delay_Type", "Minutes_Delayed"],
    "elsewhere": ["Date", "Corridor", "Delay_Type", "Minutes_Delayed"],
}
CELLS = [
    *(
        "7",
        "-7",
        "007",
        "2.9",
        "-0.5",
        '"3"',
        "1.",
        ".5",
        "+1",
        "1e3",
        " 1",
        "9223372036854775808",
        "1000000007.9",
    ),
    *(
        "",
        '""',
        "NA",
        '"N/A"',
        "NULL",
        "NaN",
        "None",
        "none",
        " NA",
        "1/2/2023",
        "2025-03-05",
        '"a,b"',
        '"a""b"',
        "é",
    ),
]
MALFORMED_CELLS = ['"open', 'mid"dle', '"a"b', ' "a"', '"a" ', '"""']


def write_edge_case_datasets(output_dir: Path, template_dir: Path) -> None:
    """Write all edge-case datasets, reusing the schemas and saved network weights from ``template_dir``."""
    rng = random.Random(7)
    datasets = {
        "sales_ledger": _generate_log_rows(
            rng,
            900,
            ("15/6/2023", "beta"),
            DMY_DATES,
            NAMES,
            QUANTITIES,
            PRICES,
            PRICES,
        ),
        "incident_log": _generate_log_rows(
            rng, 900, ("05/03/2025", "beta", "spam"), DMY_DATES, NAMES, TYPES, COUNTS
        ),
        "incident_updates": _generate_log_rows(
            rng, 600, ("5/3/2025", "beta", "SPAM"), DMY_DATES, NAMES, TYPES, COUNTS
        ),
        "delay_log": _generate_log_rows(
            rng, 900, ("2025-09-01", "beta", "spam"), ISO_DATES, NAMES, TYPES, COUNTS
        ),
        "delay_feed": _generate_feed_rows(rng),
        "csv_lines": _generate_csv_lines(rng),
        "corridor_days": _generate_readings(rng),
        "risk_samples": _generate_samples(
            rng,
            4,
            lambda x: [_generate_label(rng, x), _generate_label(rng, rng.gauss(0, 9))],
        ),
        "revenue_samples": _generate_samples(
            rng, 8, lambda x: [_generate_target(rng, 3 * x + 2)]
        ),
        "signal_samples": _generate_samples(
            rng, 10, lambda x: [_generate_target(rng, x), _generate_label(rng, x)]
        ),
    }
    for name, rows in datasets.items():
        rng.shuffle(rows)
        _write(
            output_dir,
            template_dir,
            name,
            [rows[partition_id::3] for partition_id in range(3)],
        )
    _copy_network_weights(output_dir, template_dir)


def write_empty_datasets(
    output_dir: Path, template_dir: Path, dataset_names: list[str]
) -> None:
    for name in dataset_names:
        if name != "start_weights":
            _write(output_dir, template_dir, name, [[]])
    _copy_network_weights(output_dir, template_dir)


def _write(
    output_dir: Path, template_dir: Path, name: str, partitions: list[list[tuple]]
) -> None:
    schema = pq.read_schema(template_dir / f"{name}.parquet")
    (output_dir / f"{name}.parquet").mkdir()
    for partition_id, rows in enumerate(partitions):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(
            table, output_dir / f"{name}.parquet" / f"part-{partition_id}.parquet"
        )


def _copy_network_weights(output_dir: Path, template_dir: Path) -> None:
    pq.write_table(
        pq.read_table(template_dir / "start_weights.parquet"),
        output_dir / "start_weights.parquet",
    )


def _generate_ids(rng: random.Random, count: int) -> list[int]:
    extreme_ids = [
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**62), 2**62) for _ in range(count // 3)),
    ]
    ids = extreme_ids + rng.sample(range(-100_000, 100_000), count - len(extreme_ids))
    return rng.sample(ids, count)


def _generate_log_rows(
    rng: random.Random, count: int, hot_key: tuple, *column_choices: list
) -> list[tuple]:
    rows = []
    for row_id in _generate_ids(rng, count):
        values = [
            rng.choice(choices[:8] if rng.random() < 0.5 else choices)
            for choices in column_choices
        ]
        if rng.random() < 1 / 3:
            values[: len(hot_key)] = hot_key
        rows.append((row_id, *values))
    return rows


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    timestamps = [
        datetime(2025, 9, 1) + timedelta(hours=12 * step) for step in range(60)
    ]
    timestamps += [
        datetime(1969, 7, 1),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 9, 8, 23, 59, 59),
        datetime(2099, 1, 1),
    ]
    messages = _generate_log_rows(
        rng, 500, ("2025-09-01", "beta", "SPAM"), ISO_DATES, NAMES, TYPES, COUNTS
    )
    return _add_duplicates(
        rng,
        [(message_id, rng.choice(timestamps), *rest) for message_id, *rest in messages],
    )


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for folder, columns in HEADERS.items():
        headers = {
            "plain": ",".join(columns),
            "marked and quoted+100%": "\ufeff"
            + ",".join(f'"{name}"' for name in columns),
            "reversed": ",".join(reversed(columns)),
            "wider": ",".join(["Note", *columns, columns[-1], ""]),
            "renamed": ",".join(["date", *columns[1:]]),
            "broken": '"' + ",".join(columns),
            "blank": "",
            "headless": None,
        }
        for variant, header in headers.items():
            data_lines = [
                _generate_csv_line(rng, len(columns))
                for _ in range(150 if variant == "plain" else 25)
            ]
            file_lines = [header, *data_lines, headers["plain"]]
            lines += [
                (f"{folder}/{variant}.csv", n, text)
                for n, text in enumerate(file_lines, start=1)
                if text is not None
            ]
        lines.append((f"{folder}/only_header.csv", 1, headers["plain"]))
        numeric_lines = [headers["plain"], "1,2.5,3,4", "-5,6,,7", "8,9,10"]
        lines += [
            (f"{folder}/numbers.csv", n, text)
            for n, text in enumerate(numeric_lines, start=1)
        ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_csv_line(rng: random.Random, num_cols: int) -> str:
    cells = rng.choices(
        CELLS,
        k=rng.choice(
            [
                0,
                1,
                num_cols - 1,
                num_cols,
                num_cols,
                num_cols,
                num_cols,
                num_cols + 1,
                num_cols + 4,
            ]
        ),
    )
    if cells and rng.random() < 0.15:
        cells[rng.randrange(len(cells))] = rng.choice(MALFORMED_CELLS)
    return ",".join(cells)


def _generate_readings(rng: random.Random) -> list[tuple]:
    dates = [
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 6, 1),
        date(2025, 12, 31),
        date(1, 1, 1),
        None,
    ]
    rows = []
    for index, reading_id in enumerate(_generate_ids(rng, 500)):
        speed = rng.gauss(32, 8)
        incidents = rng.randrange(5)
        rain = rng.expovariate(0.3)
        metrics = [speed, incidents, rain, rng.uniform(0, 10)]
        if index % 10 == 9:
            metrics[rng.choice([0, 2, 3])] = rng.choice([None, math.nan, math.inf])
        if index % 50 == 7:
            metrics[1] = None
        label = _generate_label(rng, (30 - speed) / 8 + incidents / 2 + rain / 5 - 2)
        rows.append((reading_id, rng.choice(dates), rng.choice(NAMES), *metrics, label))
    return _add_duplicates(rng, rows)


def _generate_samples(rng: random.Random, num_features: int, target_fn) -> list[tuple]:
    rows = []
    for sample_id in _generate_ids(rng, 500):
        features = [rng.gauss(0, 1) for _ in range(num_features)]
        targets = target_fn(features[0] - features[1] / 2)
        invalid_vectors = [
            None,
            [],
            features[1:],
            [*features, 1.0],
            *([*features[1:], x] for x in (None, math.nan, -math.inf)),
        ]
        rows.append(
            (
                sample_id,
                rng.choice(invalid_vectors) if rng.random() < 0.15 else features,
                *targets,
            )
        )
    return rows


def _generate_label(rng: random.Random, score: float) -> int | None:
    return (
        rng.choice([None, -1, 2])
        if rng.random() < 0.1
        else int(score + rng.gauss(0, 1) > 0)
    )


def _generate_target(rng: random.Random, value: float) -> float | None:
    return (
        rng.choice([None, math.nan, math.inf])
        if rng.random() < 0.1
        else value + rng.gauss(0, 1)
    )
