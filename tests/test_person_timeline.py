"""The timeline of each person against plain Python over the same tables."""

import datetime as dt
import os
from collections import defaultdict

from blotter.plans import jail
from blotter.plans.people import person_timeline


def test_equals_plain_python(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        calls, events = {}, defaultdict(set)
        for r in spark.read.parquet(os.path.join(folder, "dispatch_calls.parquet")).select("Dis_ID", "CFS_DateTimeJanet").collect():
            try:
                at = dt.datetime.fromisoformat((r[1] or "").strip())
            except ValueError:
                continue
            calls[r.Dis_ID] = min(at, calls.get(r.Dis_ID, at))
        for r in spark.read.parquet(os.path.join(folder, "dispatch_persons.parquet")).select("MNI_No", "Dis_ID").collect():
            if r.Dis_ID in calls:
                events[(r.MNI_No or "").strip()].add((calls[r.Dis_ID], "call", r.Dis_ID))
        stays = jail.with_booking_times(spark.read.parquet(os.path.join(folder, "jail_bookings.parquet")))
        for r in stays.select("MNI_No", "Jail_ID", "booked_in", "released").collect():
            events[(r.MNI_No or "").strip()] |= {(at, kind, r.Jail_ID) for at, kind in ((r.booked_in, "booked"), (r.released, "released")) if at}
        events.pop("", None)
        want = set()
        for person, own in events.items():
            last = None
            for n, (at, kind, ref) in enumerate(sorted(own), 1):
                want.add((person, kind, ref, at, n, last and round((at - last).total_seconds() / 3600, 6)))
                last = at
        got = [(r.mni, r.kind, r.ref, r.at, r.nth, None if r.gap_hours is None else round(r.gap_hours, 6)) for r in person_timeline(spark, folder).collect()]
        assert len(got) == len(want) and set(got) == want
