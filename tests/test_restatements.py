"""Restated sales figures against computing the figures anew for every day on which data landed."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from provena import jobs
from provena.plans import clean, kpis, marts, restatements, staging
from provena.plans.warehouse import Warehouse
from provena.sources.schemas import OUTLET_CDC, POS_LINES

D = dt.date
FIGURE = ("channel", "business_date")


def line(txn, outlet, sold, qty, landed, file="f", price=10.0):
    row = dict.fromkeys(POS_LINES.names) | {
        "txn_id": txn, "txn_line_no": 1, "outlet_code": outlet, "sku_code": "s", "event_ts": sold, "qty": qty, "unit_price": price, "source_file": file, "ingest_date": landed,
    }
    return tuple(row.values())


def record(outlet, op, at, seq, channel, landed):
    row = dict.fromkeys(OUTLET_CDC.names) | {"outlet_code": outlet, "__op": op, "__op_ts": at, "__seq": seq, "channel": channel, "extract_date": landed}
    return tuple(row.values())


def as_known(pos, outlets):
    sales = marts.sales_with_outlets(staging.stage_pos_lines(pos), clean.outlet_history(outlets))
    found = sales.groupBy(sales["channel_master"].alias("channel"), "business_date").agg(kpis.gross_sales_inr().alias("gross"), F.count("*"))
    return {(row[0], row[1]): (row[2], row[3]) for row in found.collect()}


def expected(pos, outlets, days):
    before, changes = {}, []
    for day in days:
        now = as_known(pos.where(pos["ingest_date"] <= day), outlets.where(outlets["extract_date"] <= day))
        for figure in before.keys() | now.keys():
            old, new = before.get(figure, (None, 0)), now.get(figure, (None, 0))
            if old != new:
                changes.append((day, *figure, old[0], new[0], old[1], new[1]))
        before = now
    return changes


def log(pos, outlets):
    return [tuple(row) for row in restatements.sales_restatement_log(staging.conform_pos_lines(pos), outlets).collect()]


def test_a_late_line_and_a_late_outlet_record(spark):
    pos = spark.createDataFrame([line("a", "o", "2025-01-02T06:00:00Z", 2, D(2025, 1, 2)), line("b", "o", "2025-01-02T07:00:00Z", 1, D(2025, 1, 4))], POS_LINES)
    outlets = spark.createDataFrame([record("o", "I", "2025-01-01T00:00:00Z", 1, "GT", D(2025, 1, 1)), record("o", "U", "2025-01-02T05:00:00Z", 2, "MT", D(2025, 1, 3))], OUTLET_CDC)
    day = D(2025, 1, 2)
    assert sorted(log(pos, outlets)) == [
        (D(2025, 1, 2), "GT", day, None, 20.0, 0, 1), (D(2025, 1, 3), "GT", day, 20.0, None, 1, 0),
        (D(2025, 1, 3), "MT", day, None, 20.0, 0, 1), (D(2025, 1, 4), "MT", day, 20.0, 30.0, 1, 2),
    ]


def test_equals_figures_of_every_day(spark):
    # Made-up feeds: lines sent again with other values, unreadable times, deletes, revivals and equal commit times.
    draw = random.Random(4)
    day = lambda: D(2025, 1, draw.randint(1, 6))
    at = lambda: draw.choice([f"2025-01-0{draw.randint(1, 6)}T{draw.randint(0, 23):02}:00:00Z"] * 15 + ["unreadable"])
    lines = [line(f"t{draw.randint(1, 40)}", draw.choice("opqx"), at(), draw.choice([1, 2, 3, None]), day(), draw.choice("fgh")) for _ in range(90)]
    records = [record(draw.choice("opq"), draw.choice("IUUUD"), at(), seq, draw.choice(["GT", "MT", None]), day()) for seq in range(40)]
    pos, outlets = spark.createDataFrame(lines, POS_LINES).cache(), spark.createDataFrame(records, OUTLET_CDC).cache()
    key = lambda row: tuple(map(str, row))
    assert sorted(log(pos, outlets), key=key) == sorted(expected(pos, outlets, [D(2025, 1, k) for k in range(1, 7)]), key=key)


def test_last_values_are_the_figures_of_today(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = sorted(jobs.sales_restatement_log(spark, root).collect(), key=lambda r: (str(r.channel), str(r.business_date), r.known_on))
    last = {}
    for figure, changes in itertools.groupby(rows, key=lambda r: (r.channel, r.business_date)):
        changes = list(changes)
        assert changes[0].lines_before == 0 and all((a.gross_after_inr, a.lines_after) == (b.gross_before_inr, b.lines_before) for a, b in itertools.pairwise(changes))
        if changes[-1].lines_after:
            last[figure] = (changes[-1].gross_after_inr, changes[-1].lines_after)
    sales = kpis.gross_sales_by_channel(Warehouse(spark, root).sales_with_outlets, D(1900, 1, 1), D(2999, 1, 1)).collect()
    assert {k: v for k, v in last.items() if k[1]} == {(r.channel, r.business_date): (r.gross_sales_inr, r.line_count) for r in sales}
