"""Screening of landed flights against a plain version."""

import math
import re
import tempfile
from collections import Counter
from datetime import date

from contrail.operators.quarantine import quarantine
from contrail.schemas import FLIGHT_FIELDS
from contrail.sources.files import read_landing, table_path


def _valid(text) -> bool:
    try:
        return bool(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "") and date.fromisoformat(text))
    except ValueError:
        return False


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_every_row_goes_one_way(spark, odd_dir):
    landing = read_landing(spark, table_path(odd_dir, "flight_landing"))
    seen, passed, aside = Counter(), Counter(), Counter()
    for r in landing.select(*FLIGHT_FIELDS).collect():
        delay = r.DEP_DELAY
        faults = {"BAD_DATE": not _valid(r.FL_DATE), "NO_AIRLINE": r.AIRLINE_CODE is None, "NO_ORIGIN": r.ORIGIN is None, "NO_DEST": r.DEST is None,
                  "BAD_DELAY": delay is not None and not math.isnan(delay) and not -30 <= delay <= 1800, "REPEATED": seen[_key(r)] > 0}
        seen[_key(r)] += 1
        reasons = ",".join(name for name, bad in faults.items() if bad)
        (aside if reasons else passed)[(*_key(r), reasons) if reasons else _key(r)] += 1
    sound, other = quarantine(landing, tempfile.mkdtemp(prefix="quarantine-") + "/t")
    assert Counter(map(_key, sound.collect())) == passed and Counter(map(_key, other.collect())) == aside and len(aside) > 5
    again, none = quarantine(sound, tempfile.mkdtemp(prefix="quarantine-") + "/t")
    assert none.isEmpty() and again.count() == sound.count()
