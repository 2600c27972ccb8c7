"""tillhouse: a retail warehouse and analytics engine built on Spark DataFrames.

The package loads till (POS), web-order, CRM and ERP feeds, splits them into
clean and quarantined rows, keeps a type 2 customer history and a type 1
product dimension, builds a deduplicated sales fact with point-in-time
customer keys, audits data quality and answers sales questions.

Layout:

* ``functions``  column expressions (blank tests, exact money sums, keys)
* ``operators``  generic DataFrame operators (rule split, latest-per-key,
  type 2 history, as-of lookup, merge)
* ``sources``    landing-file parsers and load bookkeeping
* ``plans``      the retail pipeline and reports composed from the above
* ``streaming``  Structured Streaming versions of the POS path
"""

from tillhouse.session import get_session, use_utc
from tillhouse.tables import Inputs, Warehouse

__all__ = ["get_session", "use_utc", "Inputs", "Warehouse"]
