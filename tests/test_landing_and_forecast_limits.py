"""Very long fields, lines with trailing text, and late trend changes, on made-up values."""

import numpy as np

from fleetlens.operators.forecast import fit_seasonal
from fleetlens.sources.landing import REPAIR_JSON, csv_line_ok, parse_json_lines


def test_long_quoted_field_is_one_field(spark):
    note = "long, \"\"quoted\"\" note " * 6000
    rows = spark.createDataFrame([(f'a,"{note}",b',), (f'a,"{note},b',), ('"",,x',)], "body string")
    assert [r[0] for r in rows.select(csv_line_ok(rows.body, 3)).collect()] == [True, False, True]


def test_json_line_must_hold_one_object_only(spark):
    bodies = ['{"repair_id":"R1"}', ' {"repair_id":"R1"} ', '{"repair_id":"R1"} garbage', '{"repair_id":"R1"}{"repair_id":"R2"}',
              '{"repair_id":"R1"},{"repair_id":"R2"}', '{"repair_id":"R1"}]', '{"repair_id":"R1"}}', '[1]', '{"repair_id":', None]
    schema = "record_id long, file_name string, line_no int, landed_at timestamp, body string"
    lines = spark.createDataFrame([(i, "f", i, None, body) for i, body in enumerate(bodies)], schema)
    parsed = parse_json_lines(lines, REPAIR_JSON).orderBy("record_id").collect()
    assert [r._ok for r in parsed] == [True, True] + [False] * 8


def test_forecast_follows_a_late_trend_change():
    months = np.arange(24000, 24060)
    values = np.where(months < 24040, months - 24000.0 + 100, 140 - 3.0 * (months - 24040) + 40)
    future = np.arange(24060, 24063)
    forecast, low, high = fit_seasonal(months, values, future)
    true = 180 - 3.0 * (future - 24040)
    assert np.all(np.abs(forecast - true) < 12)
