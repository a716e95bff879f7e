"""Synthetic input tables designed to produce ties, zero sums and missing weeks.

Values are sampled from small sets of edge cases, so keys often collide and sums often cancel out.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ROW_COUNTS = {
    "product_feed": 400,
    "transaction_feed": 400,
    "category_feed": 4000,
    "weekly_demand": 5000,
    "planner_forecasts": 3000,
    "holiday_calendar": 40,
    "economic_signals": 200,
}
NULL_FRACTION = 0.08
STRING_VALUES = ["", "a", "A", "a ", "nan", "ﬁ", "😀"]
NUMERIC_VALUES = [-2, -1, 0, 0, 1, 2, 10]
SPECIAL_VALUES = {
    "retailer_id": [-1, 2, 2, 2, 10],
    "object_id": [0, 0, 0, 9, 10],
    "upc": ["010", " 10 ", "0", "2", "1 0", "", "\t2"],
    "transactiondate": [20231231, 20240101, 20240107, 20240229, 20230229, 240101, 0],
    "filedate": [0, 20231231, 20240101, 99999999],
    "signal_name": ["price_index", "jobless_rate", "Price_Index"],
    "prediction": [-1.0, 0.0, 0.5, 2.0, float("nan")],
}


def write_edge_case_tables(template_dir: str, output_dir: Path, seed: int) -> None:
    """Write edge-case tables to ``output_dir`` using the table schemas in ``template_dir``."""
    rng = random.Random(seed)
    weeks = [week for week in range(170) if week not in (3, 90, 163)]
    dates = [
        date(2020, 12, 21) + timedelta(day, weeks=week)
        for week in weeks
        for day in (0, 0, 6)
    ]

    def get_candidate_values(field: pa.Field) -> list:
        if field.name in SPECIAL_VALUES:
            return SPECIAL_VALUES[field.name]
        if pa.types.is_decimal(field.type):
            return [
                Decimal(number).scaleb(-field.type.scale) for number in NUMERIC_VALUES
            ]
        if pa.types.is_date(field.type):
            return dates
        return NUMERIC_VALUES if pa.types.is_integer(field.type) else STRING_VALUES

    def generate_column(field: pa.Field, num_rows: int) -> list:
        values = rng.choices(get_candidate_values(field), k=num_rows)
        return [None if rng.random() < NULL_FRACTION else value for value in values]

    for name, num_rows in ROW_COUNTS.items():
        schema = pq.read_schema(Path(template_dir, f"{name}.parquet"))
        table = pa.table(
            {field.name: generate_column(field, num_rows) for field in schema},
            schema=schema,
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    csv_lines_file = "product_csv_lines.parquet"
    (output_dir / csv_lines_file).write_bytes(
        Path(template_dir, csv_lines_file).read_bytes()
    )
