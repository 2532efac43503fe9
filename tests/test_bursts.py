"""Bursts on the stream against one pass over all postings, with late rows and a restart."""

from __future__ import annotations

import random
from datetime import timedelta

from chirpline.streaming import bursts as B
from chirpline.streaming.sources import read_feed_stream
from tests.test_streaming import ONCE, T0, add_file, run


def plain(rows):
    times = {}
    for msg, _, created, author, *_ in rows:
        if created:
            times.setdefault(author, set()).add((created, msg))
    found = set()
    for author, posted in times.items():
        run_ = []
        for at, _ in [*sorted(posted), (None, None)]:
            if run_ and (at is None or at - run_[-1] > timedelta(minutes=1)):
                if len(run_) > 1:
                    found.add((author, run_[0], run_[-1], len(run_)))
                run_ = []
            run_.append(at)
    return found


def test_equals_one_pass_over_all_postings(spark, scratch):
    draw = random.Random(2)
    rows = []
    for i in range(600):
        at = T0 + timedelta(seconds=15 * draw.randrange(2400))
        rows.append((i, at + timedelta(hours=draw.choice((0, 0, 0, 40))), at if i % 50 else None, draw.choice((1, 1, 1, 2, 3)), "en", None, "x"))
    rows += [(r[0], r[1] + timedelta(hours=1), *r[2:]) for r in rows[::9]] + rows[::7]
    rows += [(9000, T0, T0, 8, "en", None, ""), (9001, T0, T0 + timedelta(minutes=1), 8, "en", None, None)]
    rows.sort(key=lambda r: r[1])
    for part in range(3):
        add_file(spark, f"{scratch}/in", rows[part::3] if part < 2 else rows[2::3] + rows[:40])
        stream = read_feed_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
        run(B.start_bursts(stream, f"{scratch}/table", f"{scratch}/ckpt", trigger=ONCE))
    found = [tuple(r) for r in B.read_bursts(spark, f"{scratch}/table").select("author_id", "burst_start", "burst_end", "n_messages").collect()]
    expected = plain(rows)
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 20
