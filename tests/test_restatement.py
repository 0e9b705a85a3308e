import calendar
import datetime as dt
import random
from decimal import Decimal

from arledger.operators.restatement import month_end_restatement

FIELDS = "record_number long, as_of_date date, total_due_base decimal(18,2), filename string, uploadtime timestamp, line_no long"


def by_hand(rows):
    """Every month end with every invoice, one after the other."""
    rows = [r for r in rows if r[0] is not None and r[1] is not None]
    first, last = min(r[1] for r in rows), max(r[1] for r in rows)
    out, year, month = [], first.year, first.month
    while (year, month) <= (last.year, last.month):
        end = dt.date(year, month, calendar.monthrange(year, month)[1])
        report = dt.datetime.combine(end + dt.timedelta(7), dt.time())
        sides = []
        for seen in ([r for r in rows if r[4] < report], rows):
            best = {}
            for r in sorted((r for r in seen if r[1] <= end), key=lambda r: (r[1], r[4], r[3], r[5])):
                best[r[0]] = r[2] or Decimal(0)
            sides.append(best)
        old, new = sides
        a, b = sum(old.values(), Decimal(0)), sum(new.values(), Decimal(0))
        out.append((end, a, b, b - a, sum(old.get(k, 0) != new.get(k, 0) for k in {*old, *new})))
        year, month = year + month // 12, month % 12 + 1
    return out


def test_restated_balances_equal_a_count_by_hand(spark):
    # made-up records: late and early files, equal dates, nulls, and uploads right at a report's time
    draw, rows = random.Random(5), []
    for file in range(40):
        day = dt.date(2023, 1, 1) + dt.timedelta(draw.randrange(400))
        uploaded = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=draw.choice([0, 3, 7, 40, 200]), seconds=draw.choice([-1, 0, 1]))
        for line in range(1, 15):
            dated = day.replace(day=draw.choice([1, 28])) - dt.timedelta(draw.choice([0, 1, 31]))
            due = draw.choice([None, Decimal("0.00"), Decimal(draw.randrange(-500, 9_000)) / 100])
            rows.append((draw.choice([None, *range(1, 12)]), draw.choice([dated, dated, dated, None]), due, f"f{file % 7}/{file}.json", uploaded, line))
    for end, report in ((dt.date(2023, 6, 30), dt.datetime(2023, 7, 7)), (dt.date(2023, 7, 31), dt.datetime(2023, 8, 6, 23, 59, 59))):
        rows.append((99, end, Decimal(7), "edge.json", report, 1))
    got = month_end_restatement(spark.createDataFrame(rows, FIELDS)).orderBy("eom_date").collect()
    assert [tuple(r) for r in got] == by_hand(rows)
    assert any(r.n_changed for r in got)


def test_without_records_there_are_no_months(spark):
    assert month_end_restatement(spark.createDataFrame([(None, None, None, "a.json", None, 1)], FIELDS)).collect() == []
