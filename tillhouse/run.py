"""A pipeline run: one id and one run time shared by every table it writes."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """Run identity. ``ts`` is naive UTC; it is stamped as a literal, so every
    row and table of the run carries exactly the same value even when parts of
    the plan are recomputed."""

    ts: dt.datetime = field(default_factory=_now)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def ts_col(self) -> Column:
        return F.lit(self.ts).cast("timestamp")
