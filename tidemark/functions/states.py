"""US state names: postal codes, canonical names and the normalisation rule."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 50 US states and the District of Columbia: postal code and canonical name.
STATE_NAMES_BY_CODE = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "DC": "Washington, D.C.",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}

# The 50 state names, without the District; the profiling domain of valid states.
STATE_NAMES = sorted(n for c, n in STATE_NAMES_BY_CODE.items() if c != "DC")

UNKNOWN = "unknown"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only; other characters are kept as they are.

    ``lower`` would also fold non-ASCII letters (the Kelvin sign becomes ``k``),
    which would accept values the rule treats as misspelled.
    """
    return F.translate(col, _UPPER, _LOWER)


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for x in itertools.chain.from_iterable(pairs)])


def canonical_state(col: Column | str, default: str = UNKNOWN) -> Column:
    """Map a raw state value to its canonical name.

    An exact postal code gives its name (``DC`` gives ``Washington, D.C.``); else
    a value equal to one of the 51 names ignoring ASCII letter case gives that
    name; else ``default``. Nothing is trimmed, and NULL gives ``default``. The
    lookups are literal maps, so the rule stays a native expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    by_code = _literal_map(STATE_NAMES_BY_CODE.items())
    by_folded_name = _literal_map((n.lower(), n) for n in STATE_NAMES_BY_CODE.values())
    return F.coalesce(
        F.try_element_at(by_code, c),
        F.try_element_at(by_folded_name, ascii_lower(c)),
        F.lit(default),
    )


def is_valid_state_name(col: Column | str) -> Column:
    """True when the value is exactly one of the 50 state names."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(STATE_NAMES)
