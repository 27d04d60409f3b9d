"""Keyword patterns for classifying phrases by offence.

Each pattern is a regex matched against whole words of an upper-case, unaccented phrase. Regexes
joined by a plus sign must all match, in any order. A pattern prefixed with ``!`` excludes its offence.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    get,
    lit,
    when,
)

OffencePatterns = Mapping[str, Sequence[str]]

SPEEDING = "SPEEDING"

# Mentioning speed does not imply speeding, so a speed term must occur with an excess term.
_SPEED_TERMS = (
    r"SPEEDS?|SPD|VELOCI\w+|PACE|MPH|KPH|KM H|(POSTED|SIGNED|ZONE) (LIMIT|MAX\w*)"
)
_EXCESS_TERMS = (
    r"EXCE\w+|OVER|ABOVE|BEYOND|GREATER|MORE THAN|HIGH\w*|UNSAFE|UNLAWFUL|UNREASONABLE|IMPRUDENT"
    r"|DANGEROUS|CONTROL|REDUCE|VIOLAT\w+|DISOBEY\w*|LIMITS?|CONTEST|EXHIBITION"
)

# Listed in priority order: the first matching offence is used.
OFFENCE_PATTERNS = {
    SPEEDING: [
        r"\w*SPEEDING|SPDG|^(SPEED|SPD)$|RACING|TOO (FAST|QUICKLY)|FASTER",
        f"{_SPEED_TERMS} + {_EXCESS_TERMS}",
        r"!MINIMUM|BELOW|SLOW(LY|ER)?|IMPED\w+|WEIGHT|HEIGHT|PARK\w*",
    ],
    "DRINK DRIVING": [
        "DRINKING",
        "DRUNK",
        "INTOXICAT.*",
        "DUI",
        "DWI",
        "BREATH TEST",
        "INFLUENCE",
    ],
    "OPEN CONTAINER": ["OPEN (BOTTLE|CONTAINER)"],
    "NO INSURANCE": [
        "INSURANCE",
        "UNINSURED",
        "INS",
        "OF COVER",
        "FINANCIAL RESP.*",
        "SEGURO",
    ],
    "REGISTRATION": ["PLATES?", "REGISTRATION", "UNREGISTERED", "REG"],
    "NO VALID LICENCE": [
        "(UN)?LICEN[CS]ED?|LIC|DL|LICENCIA",
        "WHILE|PRIVILEGES? + BARRED|SUSPENDED|REVOKED|DISQUALIFIED",
    ],
    "LEAVING THE SCENE": ["SCENE", "HIT AND RUN", "STOP AND (HELP|RENDER)"],
    "FAILURE TO GIVE WAY": ["GIVE WAY", "YIELD", "RIGHT OF WAY"],
    "SIGNAL OR SIGN IGNORED": ["RED (SIGNAL|LIGHT)", "STOP (LINE|SIGN)", "SENAL"],
    "FOLLOWING TOO CLOSELY": ["TAILGATING", "TOO CLOSE(LY)?", "GAP", "DISTANCE"],
    "LANE VIOLATION": ["LANES?", "WRONG (SIDE|WAY)"],
    "PHONE USE": ["PHONE", "TEXTING", "TYPING"],
    "CARELESS DRIVING": ["DUE CARE", "CARELESS", "RECKLESS"],
}


def _any_matches(phrase_col: str, patterns: Iterable[str]) -> Column:
    def matches(pattern: str) -> Column:
        conditions = (
            col(phrase_col).rlike(rf"\b({part})\b") for part in pattern.split(" + ")
        )
        return reduce(operator.and_, conditions)

    return reduce(operator.or_, map(matches, patterns), lit(False))


def _matching_offences(phrase_col: str, cues: OffencePatterns, vetoes: bool) -> Column:
    def select_patterns(patterns: Sequence[str]) -> list[str]:
        return [p.removeprefix("!") for p in patterns if p.startswith("!") == vetoes]

    matches = (
        when(_any_matches(phrase_col, select_patterns(patterns)), name)
        for name, patterns in cues.items()
    )
    return array_compact(array(*matches).cast("array<string>"))


def excluded_offences(phrase_col: str, cues: OffencePatterns) -> Column:
    """Return the offences whose exclusion patterns match the phrase."""
    return _matching_offences(phrase_col, cues, vetoes=True)


def match_offence(phrase_col: str, cues: OffencePatterns) -> Column:
    """Return the first offence that matches the phrase and is not excluded, or null."""
    matches = _matching_offences(phrase_col, cues, vetoes=False)
    return get(array_except(matches, excluded_offences(phrase_col, cues)), 0)
