"""Rebooking rates against plain Python over the same bookings."""

import datetime as dt
from collections import defaultdict

from blotter.plans import jail

YEAR = dt.timedelta(days=365)


def test_equals_plain_python(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        rows = jail.with_booking_times(jail.bookings(spark, folder)).select("MNI_No", "booked_in", "released").collect()
        latest = max(r.booked_in for r in rows if r.booked_in)
        known = [((r.MNI_No or "").strip(), r.booked_in, r.released) for r in rows if (r.MNI_No or "").strip() and r.booked_in]
        booked = defaultdict(list)
        for person, start, _ in known:
            booked[person].append(start)
        counts = defaultdict(lambda: [0, 0])
        for person, start, end in known:
            if end and end >= start and end <= latest - YEAR:
                counts[end.year][0] += 1
                counts[end.year][1] += any(end < again <= end + YEAR for again in booked[person])
        got = {r.year: [r.releases, r.rebooked] for r in jail.rebooking_rates(spark, folder).collect()}
        assert got == dict(counts) and sum(n for _, n in got.values()) > 0
