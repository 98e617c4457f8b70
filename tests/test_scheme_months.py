"""The refreshed scheme-month table: late arrivals, repeated refreshes, and runs that broke off. Rows are made up."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from fundlake.plans.scheme_months import refresh_scheme_months, scheme_months

TX = "amfi_code long, transaction_date date, transaction_type string, amount_inr decimal(18,2), received_at timestamp"
NAV = "amfi_code long, nav_date date, nav decimal(12,4)"


def day(month, n):
    return dt.date(2025, month, n)


def test_refresh_adds_what_arrived_and_nothing_twice(spark):
    def sent(code, date, kind, amount, received):
        return code, date, kind, Decimal(amount), dt.datetime(2025, received, 15)

    rows = [
        sent(1, day(1, 3), "SIP", 100, 2), sent(1, day(1, 3), "SIP", 100, 2), sent(2, day(2, 1), "Switch", 9, 2),
        sent(1, day(1, 9), "Redemption", 30, 6), sent(3, day(4, 1), "Lumpsum", 7, 6),
    ]
    transactions = spark.createDataFrame(rows, TX)
    history = spark.createDataFrame([(1, day(1, 30), Decimal(10)), (1, day(1, 8), Decimal(9)), (2, day(12, 31), Decimal(5))], NAV)
    feed = spark.createDataFrame([(1, day(1, 30), Decimal(99)), (2, day(2, 27), Decimal(4))], NAV)
    want = [
        (1, day(1, 1), 3, Decimal(200), Decimal(30), Decimal(10)),
        (2, day(2, 1), 1, Decimal(0), Decimal(0), Decimal(4)),
        (3, day(4, 1), 1, Decimal(7), Decimal(0), None),
    ]
    for cutoff in ("2025-01-01", "2025-04-01", "2026-01-01"):
        target = tempfile.mkdtemp(prefix="fundlake-test-")
        refresh_scheme_months(transactions, history, target, "2025-11-30", received_before=cutoff)
        for _ in range(2):
            os.makedirs(f"{target}/batch-broken", exist_ok=True)
            refresh_scheme_months(transactions, feed, target, "2025-11-30")
            assert sorted(map(tuple, scheme_months(spark, target).collect())) == want
